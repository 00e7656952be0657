"""Table shape, extents and per-column profiles, each computed in one pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``rows`` (repeated rows counted) and ``columns``."""
    return df.agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "columns", F.lit(len(df.columns)).cast("bigint")
    )


def extent(df: DataFrame, column: str) -> DataFrame:
    """One row: smallest and largest non-null value of a column (both NULL when there is none)."""
    return df.agg(F.min(column).alias("min_value"), F.max(column).alias("max_value"))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: type name, count of non-null values and the table's row count.

    All counts come from a single aggregate over the table, which is then unpivoted; blanks and empty
    strings count as present.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(c)).alias(f"__nn_{i}") for i, c in enumerate(df.columns)],
    )
    types = {name: dtype for name, dtype in df.dtypes}
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(types[c]).alias("data_type"),
            F.col(f"__nn_{i}").alias("non_null"),
        )
        for i, c in enumerate(df.columns)
    ]
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.inline(F.array(*rows)),
        F.col("__rows").alias("row_count"),
    )
