"""Reproducible samples and ordered subsets, computed without moving a whole group to one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_group(df: DataFrame, group: str, k: int, seed: int = 0, cap: int | None = None):
    """At most ``k`` rows of every group (a short group comes back whole), chosen by a seeded hash.

    Each row's sort key is a hash of the seed and all its values, with the values themselves as the
    tie-break, so the same seed picks the same rows however the input is split or ordered.

    The selection is an exact two-level top-k. The first level keeps ``k`` rows per group within
    each input partition (a partial limit runs before its shuffle, and the (group, partition)
    pairs spread over all shuffle partitions); the second keeps ``k`` per group. A group holding a
    third of the table therefore never sends more than (shuffle partitions x ``k``) rows to its
    final task, however many input splits the table has.
    """
    cols = df.columns
    order = [F.col("_key")] + [F.asc_nulls_first(c) for c in cols]
    keyed = df.withColumn("_key", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]))
    keyed = keyed.withColumn("_split", F.spark_partition_id())
    per_split = Window.partitionBy(group, "_split").orderBy(*order)
    level1 = keyed.withColumn("_n", F.row_number().over(per_split)).where(F.col("_n") <= k)
    per_group = Window.partitionBy(group).orderBy(*order)
    picked = (
        level1.drop("_n", "_split")
        .withColumn("_n", F.row_number().over(per_group))
        .where(F.col("_n") <= k)
        .drop("_n")
    )
    if cap is not None:
        picked = picked.orderBy(F.asc_nulls_first(group), *order).limit(cap)
    return picked.drop("_key")


def sample_fraction(df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """A Bernoulli sample of about ``fraction`` of the rows (each partition sampled independently)."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def first_rows(df: DataFrame, n: int, ts: str, tie: str) -> DataFrame:
    """The first ``n`` rows ordered by ``ts`` (NULL last) then ``tie``, or all rows when fewer.

    The rows come back unsorted. Counts per day, and then per second of one day, tell in which second
    the n-th row falls. All earlier rows are kept where they are, and only that second's rows (or the
    rows without ``ts``) are sorted to find the last ones. Seconds are counted from the day's start, so
    a wall-clock ``ts`` gives the same rows in every time zone.
    """
    day, second = F.to_date(ts), F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    last_day, before = _group_of_row(df, day, n)
    if before is None:
        return df
    if last_day is None:
        earlier, edge = F.col(ts).isNotNull(), F.col(ts).isNull()
    else:
        on_last_day = day == F.lit(last_day)
        last_second, within = _group_of_row(df.where(on_last_day), second, n - before)
        before += within
        earlier = (day < F.lit(last_day)) | (on_last_day & (second < last_second))
        edge = on_last_day & (second == last_second)
    rest = df.where(edge).orderBy(F.asc_nulls_last(ts), F.asc_nulls_first(tie)).limit(n - before)
    return df.where(earlier).unionAll(rest)


def _group_of_row(df: DataFrame, group, n: int) -> tuple:
    """The group (NULL last) that holds the n-th row, and how many rows come before it."""
    upto = Window.orderBy(F.asc_nulls_last("group")).rowsBetween(Window.unboundedPreceding, 0)
    sizes = df.groupBy(group.alias("group")).agg(F.count(F.lit(1)).alias("size"))
    reached = sizes.withColumn("upto", F.sum("size").over(upto)).where(F.col("upto") >= n)
    row = reached.orderBy("upto").first()
    return (row["group"], row["upto"] - row["size"]) if row else (None, None)
