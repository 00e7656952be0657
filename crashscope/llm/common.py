"""Shared helpers: texts as bytes in Python tasks, the schemas of such tasks, and buckets of candidates."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASCII_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def utf8(column: pa.Array) -> list[bytes]:
    """The strings of an Arrow column as UTF-8 bytes; null counts as the empty text."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [text or b"" for text in column.cast(kind).to_pylist()]


def field(df: DataFrame, column: str, name: str | None = None) -> str:
    """``name type`` of a column, for the schema of a Python stage that passes the column through."""
    return f"`{name or column}` {df.schema[column].dataType.simpleString()}"


def shared_buckets(keyed: DataFrame, member: str) -> DataFrame:
    """The rows of ``keyed`` whose ``bucket`` has another row, with the smallest ``member`` of the bucket as ``least``.

    Spark doesn't know how many buckets a member was entered in, takes both sides for small and would
    gather millions of rows in the driver to broadcast them. The hint has both sides shuffled.
    """
    shared = keyed.groupBy("bucket").agg(F.min(member).alias("least"), F.count("*").alias("n")).where("n > 1")
    return keyed.join(shared.drop("n").hint("merge"), "bucket")
