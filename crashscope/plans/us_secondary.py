"""Crashes that follow another one close by."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashscope.functions.dates import wall_clock_number
from crashscope.sources.readers import load_us

#: Side of a map cell in reaches, and length of a time slot in periods. In larger ones fewer crashes
#: lie so close to the edge that they are entered in the next one too, but more are compared.
CELL_REACHES, SLOT_PERIODS = 10, 6


def _interval(value: Column, width: float) -> Column:
    """Number of the interval of ``width`` that holds ``value``."""
    return F.floor(value / width).cast("long")


def _entered(crashes: DataFrame, degrees: float, period: int) -> DataFrame:
    """``crashes`` (``lat``, ``lng``, ``since``) in each ``row``, ``column`` and ``slot`` where a crash may follow them."""
    reach, width = 1.01 * degrees, CELL_REACHES * degrees
    lat, lng, since = F.col("lat"), F.col("lng"), F.col("since")
    spans = {"row": (lat - reach, lat + reach, width), "column": (lng - reach, lng + reach, width), "slot": (since, since + period, SLOT_PERIODS * period)}
    for name, (start, end, size) in spans.items():
        crashes = crashes.select("*", F.explode(F.sequence(_interval(start, size), _interval(end, size))).alias(name))
    return crashes


def secondary_crashes(spark: SparkSession, source_dir: str, minutes: int = 60, degrees: float = 0.01) -> DataFrame:
    """Crashes per state, and how many of them follow another crash within ``minutes`` and ``degrees``.

    Earlier crashes at one place and time are merged first, then entered in every map cell and time slot
    that they reach. A later crash looks in its own cell and slot only, and one hit is enough, so no
    pairs are listed. Spark doesn't know in how many cells crashes are entered and would take them for few
    enough to broadcast, so a hint has both sides shuffled.
    """
    us = load_us(spark, source_dir).where("start_ts is not null and start_lat is not null and start_lng is not null")
    crashes = us.select("id", "state", "start_lat", "start_lng", wall_clock_number("start_ts").cast("decimal(18,6)").alias("at"))
    width, period = CELL_REACHES * degrees, 60 * minutes

    before = crashes.groupBy(F.col("start_lat").alias("lat"), F.col("start_lng").alias("lng"), F.col("at").alias("since")).agg(
        F.min("id").alias("least_id"), F.max("id").alias("greatest_id"))
    before = _entered(before, degrees, period)
    placed = crashes.select("*", _interval(F.col("start_lat"), width).alias("own_row"), _interval(F.col("start_lng"), width).alias("own_column"),
                            _interval(F.col("at"), SLOT_PERIODS * period).alias("own_slot"))
    follows = (
        (F.col("own_row") == F.col("row")) & (F.col("own_column") == F.col("column")) & (F.col("own_slot") == F.col("slot"))
        & (F.col("at") > F.col("since")) & (F.col("at") - F.col("since") <= period)
        & (F.abs(F.col("start_lat") - F.col("lat")) <= degrees) & (F.abs(F.col("start_lng") - F.col("lng")) <= degrees)
        & ((F.col("id") != F.col("least_id")) | (F.col("id") != F.col("greatest_id"))))
    secondary = placed.join(before.hint("merge"), follows, "left_semi")
    counts = crashes.groupBy("state").agg(F.count("*").alias("crashes"), F.lit(0).cast("long").alias("followers")).unionByName(
        secondary.groupBy("state").agg(F.lit(0).cast("long").alias("crashes"), F.count("*").alias("followers")))
    return counts.groupBy("state").agg(F.sum("crashes").alias("crash_count"), F.sum("followers").alias("secondary_count"))
