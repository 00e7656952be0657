"""Count, rank and top-k transforms.

Every count is a hash aggregate with a partial (map-side) step, so a hot key -- one state holding a
third of all rows -- is reduced inside each input partition before the shuffle. Ranking always works
on counted rows, never on the fact table. Ties are broken deterministically: count descending, then
the keys ascending with NULL first, unless the caller passes another order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashscope.operators.lineage import materialize

COUNT = "crash_count"


def _names(cols) -> list:
    if cols is None:
        return []
    if isinstance(cols, (str, Column)):
        return [cols]
    return list(cols)


def count_by(df: DataFrame, *keys, drop_nulls: Sequence[str] = ()) -> DataFrame:
    """Rows per key combination, as ``(*keys, crash_count)``; NULL is a group unless dropped."""
    for key in drop_nulls:
        df = df.where(F.col(key).isNotNull())
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(COUNT))


def default_order(keys) -> list:
    return [F.desc(COUNT)] + [
        F.asc_nulls_first(k) if isinstance(k, str) else k for k in _names(keys)
    ]


def top_counts(counts: DataFrame, k: int, keys, per=(), order=None) -> DataFrame:
    """The ``k`` rows with the largest count overall, or within each group of ``per``.

    Without ``per`` this is an ordered limit (a partial top-k in every partition, then one merge of
    at most ``k`` rows per partition). With ``per`` it is a row-number window with a limit filter,
    which Spark plans with a partial per-group limit before the shuffle, so a group never ships more
    than ``k`` rows from any partition.
    """
    order = order or default_order(keys)
    per = _names(per)
    if not per:
        return counts.orderBy(*order).limit(k)
    w = Window.partitionBy(*per).orderBy(*order)
    return counts.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= k).drop("_n")


def number_within(counts: DataFrame, per, keys, name: str = "rank", order=None) -> DataFrame:
    """Number every row 1, 2, 3, ... within its group, busiest first, with no cut-off."""
    order = order or default_order(keys)
    w = Window.partitionBy(*_names(per)).orderBy(*order)
    return counts.withColumn(name, F.row_number().over(w))


def rank_by_count(counts: DataFrame, per=(), name: str = "rank") -> DataFrame:
    """Competition rank: 1 + the number of rows of the same group with a strictly larger count.

    Ranks are computed on the distinct count values -- at most one row per value, far fewer than
    the keys -- and joined back, so no single task ever has to hold every key of a large group.
    """
    per = _names(per)
    levels = counts.groupBy(*per, COUNT).agg(F.count(F.lit(1)).alias("_keys"))
    above = Window.partitionBy(*per).orderBy(F.desc(COUNT)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    levels = levels.withColumn(
        name, (F.lit(1) + F.coalesce(F.sum("_keys").over(above), F.lit(0))).cast("int")
    ).drop("_keys")
    keys = [*per, COUNT]
    levels = levels.select(*[F.col(k).alias(f"_{i}") for i, k in enumerate(keys)], name)
    same = [counts[k].eqNullSafe(levels[f"_{i}"]) for i, k in enumerate(keys)]
    return counts.join(levels, on=same).select(*keys, *[c for c in counts.columns if c not in keys], name)


def keep_top_keys(counts: DataFrame, key: str, k: int, per=()) -> DataFrame:
    """Keep every row of the ``k`` keys with the largest total count (per group of ``per``).

    Totals are summed over the other grouping columns (typically the year), so this differs from a
    per-year top-k. The chosen keys number at most ``k`` per group; they join back as a broadcast
    semi-join. The counts are materialized first, because they are read twice.
    """
    per = _names(per)
    counts = materialize(counts)
    totals = counts.groupBy(*per, key).agg(F.sum(COUNT).alias("_total"))
    order = [F.desc("_total"), F.asc_nulls_first(key)]
    if per:
        w = Window.partitionBy(*per).orderBy(*order)
        chosen = totals.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= k)
    else:
        chosen = totals.orderBy(*order).limit(k)
    chosen = chosen.select(*per, key)
    cond = [counts[c].eqNullSafe(chosen[c]) for c in [*per, key]]
    return counts.join(F.broadcast(chosen), on=cond, how="left_semi")


def fill_grid(counts: DataFrame, grid: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row of ``grid`` (the expected key combinations) with its count, 0 where none."""
    found = counts.select(*[F.col(k).alias(f"_{i}") for i, k in enumerate(keys)], F.col(COUNT).alias("_count"))
    same = [F.col(k).eqNullSafe(F.col(f"_{i}")) for i, k in enumerate(keys)]
    joined = grid.join(found, on=same, how="left")
    return joined.select(*keys, F.coalesce(F.col("_count"), F.lit(0)).alias(COUNT))
