"""Places and running totals of rows in an order, for groups of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashscope.operators.lineage import kept


def numbered(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``df`` with each row's ``place`` in its group, from 0 on, and the group's ``size``.

    Rows are dealt to tasks by ranges of group and order, so a large group spans many tasks. Each task
    counts on from its first row, and a table with one row per group and task tells how many rows of
    the group come before.
    """
    keys = [group, *order]
    laid = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id())
    laid = kept(laid, "ordered").withColumn("_part", F.shiftright("_row", 33))
    whole, earlier = Window.partitionBy(group), Window.partitionBy(group).orderBy("_part")
    runs = laid.groupBy(group, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n")).select(
        group, "_part", (F.sum("_n").over(earlier) - F.col("_n") - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("size"))
    return laid.join(runs, [group, "_part"]).select(*df.columns, (F.col("_row") + F.col("_shift")).alias("place"), "size")


def running(df: DataFrame, group: str, totals: dict[str, Column], block: int = 1 << 16) -> DataFrame:
    """``df``, which has a ``place``, with running ``totals`` over its group up to and including each row.

    A group is summed in blocks of places; only blocks after the first are shifted by what comes before.
    """
    number = F.floor(F.col("place") / block).alias("_block")
    within = Window.partitionBy(group, "_block").orderBy("place")
    rows = df.select("*", number).select("*", *[F.sum(value).over(within).alias(name) for name, value in totals.items()])
    blocks = df.groupBy(group, number).agg(*[F.sum(value).alias(f"_{name}") for name, value in totals.items()])
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select(group, "_block", *[F.sum(f"_{name}").over(earlier).alias(f"_{name}") for name in totals]).where("_block > 0")
    return rows.join(before, [group, "_block"], "left").select(
        *df.columns, *[(F.col(name) + F.coalesce(f"_{name}", F.lit(0))).cast(rows.schema[name].dataType).alias(name) for name in totals])
