import os
from pathlib import Path

import pytest

# Python tasks of a session import the library from the source tree.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH", "")])


@pytest.fixture()
def documents(spark):
    """Makes a documents table whose extra columns have names that operators use themselves."""

    def make(rows):
        schema = "doc_id long, text string, source string, id long, size string, kept string, node string"
        return spark.createDataFrame([(i, text, source, i, "x", "y", "z") for i, text, source in rows], schema)

    return make
