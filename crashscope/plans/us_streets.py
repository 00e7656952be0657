"""Bursts of crashes in one city, and how many different streets see crashes over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashscope.functions.dates import wall_clock_number
from crashscope.operators.counting import COUNT
from crashscope.operators.lineage import kept
from crashscope.sources.readers import load_us

CITY = ["state", "city"]


def crash_bursts(spark: SparkSession, source_dir: str, minutes: int = 30, least: int = 2) -> DataFrame:
    """Runs of at least ``least`` crashes in one city in which none starts more than ``minutes`` after the one before.

    They show when a city's patrols and tow trucks are wanted in several places at once.

    Crashes that start within one period of ``minutes`` always belong together, so they are merged into
    one row first. What is then put in order has at most one row per period of the calendar for a city,
    however many crashes it has. Repeated rows of a crash count once.
    """
    gap = 60 * minutes
    crashes = load_us(spark, source_dir).where("city is not null and start_ts is not null").select(*CITY, "id", "start_ts").distinct()
    at = wall_clock_number("start_ts")
    periods = crashes.groupBy(*CITY, F.floor(at / gap).alias("period")).agg(
        F.min("start_ts").alias("first_start"), F.max("start_ts").alias("last_start"), F.count("*").alias("n"))
    in_order = Window.partitionBy(*CITY).orderBy("period")
    pause = wall_clock_number("first_start") - F.lag(wall_clock_number("last_start")).over(in_order)
    begun = periods.withColumn("begins", F.coalesce((pause > gap).cast("int"), F.lit(1)))
    runs = begun.withColumn("run", F.sum("begins").over(in_order)).groupBy(*CITY, "run").agg(
        F.min("first_start").alias("first_start"), F.max("last_start").alias("last_start"), F.sum("n").alias(COUNT))
    return runs.where(F.col(COUNT) >= least).drop("run")


def street_sketches(crashes: DataFrame, precision: int = 14) -> DataFrame:
    """``(state, month, streets)``: a sketch of the different streets with crashes, per state and month.

    Sketches of any months can be merged, so a stored table of them answers for every span of time
    without reading the crashes again. A sketch takes at most ``2 ** precision`` bytes and its estimate
    has a standard error of about ``1.04 / sqrt(2 ** precision)``, which is 0.8% at 14.
    """
    dated = crashes.where("street is not null and start_ts is not null")
    return dated.groupBy("state", F.trunc("start_ts", "month").alias("month")).agg(F.hll_sketch_agg("street", precision).alias("streets"))


def distinct_streets(spark: SparkSession, source_dir: str, months: int = 12) -> DataFrame:
    """Estimated number of different streets with crashes, per state: in each month, and in the ``months`` up to it."""
    sketches = kept(street_sketches(load_us(spark, source_dir)), "streets")
    spans = sketches.select("state", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(months - 1)), lambda later: F.add_months("month", later))).alias("month"), "streets")
    merged = spans.groupBy("state", "month").agg(F.hll_sketch_estimate(F.hll_union_agg("streets")).alias("streets_in_span"))
    return sketches.join(merged, ["state", "month"]).select(
        "state", "month", F.hll_sketch_estimate("streets").alias("streets_in_month"), "streets_in_span")
