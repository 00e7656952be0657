"""DuckDB SQL that states what the queries return, used as an independent check.

Each ``<query>.sql`` file beside the query modules reads the crash tables as views named after them
(``us_crashes`` and so on) and computes the query's result from scratch with DuckDB's own parsers,
aggregates and window functions.
"""

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map of query name to its SQL text."""
    out = {}
    for entry in resources.files("crashscope.plans").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
