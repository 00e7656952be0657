"""US crashes with gaps in their weather readings filled from earlier reports of the same airport."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashscope.functions.dates import parse_wall_clock_seconds
from crashscope.operators.lineage import kept
from crashscope.sources.readers import read_table

READINGS = ["temperature", "wind_chill", "humidity_percent", "pressure_in", "visibility_mi",
            "wind_direction", "wind_speed", "precipitation", "weather_condition"]


def _latest(column: Column, window) -> Column:
    return F.last(column, ignorenulls=True).over(window)


def latest_readings(reports: DataFrame, station: str, at: str, readings: list[str]) -> DataFrame:
    """For every station and time in ``reports``, each reading's latest value so far as ``(at, value)``.

    Different values of one time give the smallest. Reports are first merged by time, then followed
    through each day by itself, and a table with one row a day carries the last values over to later
    days. So a busy station is worked on by many tasks, each with no more rows than a day has seconds.
    """
    merged = reports.where(F.col(station).isNotNull() & F.col(at).isNotNull()).groupBy(station, at).agg(*[F.min(c).alias(c) for c in readings])
    merged = merged.select(station, at, F.to_date(at).alias("_day"), *[
        F.when(F.col(c).isNotNull(), F.struct(F.col(at).alias("at"), F.col(c).alias("value"))).alias(c) for c in readings])
    merged = kept(merged, "reports")
    days = merged.groupBy(station, "_day").agg(*[F.max(c).alias(c) for c in readings])
    earlier = Window.partitionBy(station).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(station, "_day", *[_latest(F.col(c), earlier).alias(f"_{c}") for c in readings])
    so_far = Window.partitionBy(station, "_day").orderBy(at)
    followed = merged.select(station, "_day", at, *[_latest(F.col(c), so_far).alias(c) for c in readings])
    return followed.join(carried, [station, "_day"]).select(station, at, *[F.coalesce(c, f"_{c}").alias(c) for c in readings])


def weather_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every US crash with its weather, missing readings taken from the airport's latest earlier report.

    ``oldest_used`` tells how old the oldest reading is that was filled in. Crashes without an airport
    or a readable report time stay as they are and fill no gaps.
    """
    crashes = read_table(spark, source_dir, "us_crashes").select(
        "id", "airport_code", parse_wall_clock_seconds("weather_timestamp").alias("report_time"), *READINGS)
    latest = latest_readings(crashes, "airport_code", "report_time", READINGS)
    latest = latest.select("airport_code", "report_time", *[F.col(c).alias(f"_{c}") for c in READINGS])
    used = [F.when(F.col(c).isNull(), F.col(f"_{c}.at")) for c in READINGS]
    return crashes.join(latest, ["airport_code", "report_time"], "left").select(
        "id", "airport_code", "report_time", *[F.coalesce(c, f"_{c}.value").alias(c) for c in READINGS], F.least(*used).alias("oldest_used"))
