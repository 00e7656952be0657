"""Chicago police crash log: counts by year, weekday, hour, month and crash attributes.

Two notions of "dated 2016 to 2023" exist. The *text* range compares characters 7-10 of crash_date
as a string (what a SQL ``substring`` does, malformed dates included); the *parsed* range requires a
valid ``MM/dd/yyyy hh:mm:ss AM`` time whose calendar year is 2016-2023. Hour, weekday number and
month stay as the source stored them, not re-derived from the date.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashscope.functions.dates import (
    month_name_of,
    parse_12h_timestamp,
    weekday_name,
    year_text,
    year_text_between,
)
from crashscope.operators.counting import COUNT, count_by, top_counts
from crashscope.sources.readers import read_table

FIRST_YEAR, LAST_YEAR = 2016, 2023
BREAKDOWN_ATTRIBUTES = [
    "weather_condition", "crash_type", "road_defect", "most_severe_injury",
    "prim_contributory_cause",
]
TOP10_ATTRIBUTES = ["roadway_surface_cond", "prim_contributory_cause"]


def chicago_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "chicago_crashes")


def in_text_range() -> F.Column:
    return year_text_between("crash_date", str(FIRST_YEAR), str(LAST_YEAR))


def parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows with ``crash_ts`` (NULL when the date text is not a valid 12-hour time) and ``year``."""
    return chicago_table(spark, source_dir).withColumn(
        "crash_ts", parse_12h_timestamp("crash_date")
    ).withColumn("year", F.year("crash_ts"))


def parsed_in_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return parsed(spark, source_dir).where(F.col("year").between(FIRST_YEAR, LAST_YEAR))


def attribute_values(df: DataFrame, attributes) -> DataFrame:
    """Long form ``(attribute, value)`` of several string columns, NULL values left out."""
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value"))
                      for a in attributes])
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull())


def by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per year text (kept as a string) for text years 2016-2023, in year order."""
    rows = chicago_table(spark, source_dir).where(in_text_range()).select(
        year_text("crash_date").alias("year")
    )
    return count_by(rows, "year").orderBy("year")


def by_weekday_number(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per stored weekday number (1 = Sunday) for text years 2016-2023."""
    rows = chicago_table(spark, source_dir).where(in_text_range()).select(
        F.col("crash_day_of_week").alias("day_of_week")
    )
    return count_by(rows, "day_of_week").orderBy(F.desc(COUNT), "day_of_week")


def by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per stored hour of day over all rows."""
    rows = chicago_table(spark, source_dir).select(F.col("crash_hour").alias("hour_of_day"))
    return count_by(rows, "hour_of_day").orderBy(F.desc(COUNT), "hour_of_day")


def breakdowns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per non-null value of weather, crash type, road defect, injury and cause."""
    return count_by(attribute_values(chicago_table(spark, source_dir), BREAKDOWN_ATTRIBUTES),
                    "attribute", "value")


def top10_by_attribute(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent road-surface conditions and primary causes."""
    counts = count_by(attribute_values(chicago_table(spark, source_dir), TOP10_ATTRIBUTES),
                      "attribute", "value")
    return top_counts(counts, k, ["value"], per=["attribute"])


def year_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last calendar year among valid crash times."""
    return parsed(spark, source_dir).agg(
        F.min("year").alias("min_year"), F.max("year").alias("max_year")
    )


def by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per weekday name of the parsed crash time, years 2016-2023."""
    rows = parsed_in_range(spark, source_dir).select(weekday_name("crash_ts").alias("day_of_week"))
    return count_by(rows, "day_of_week").orderBy(F.desc(COUNT), "day_of_week")


def year_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per parsed year 2016-2023, busiest first."""
    return count_by(parsed_in_range(spark, source_dir), "year").orderBy(F.desc(COUNT), "year")


def year_ranking_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per parsed year over all years, busiest first (unparsed dates left out)."""
    rows = parsed(spark, source_dir).where(F.col("year").isNotNull())
    return count_by(rows, "year").orderBy(F.desc(COUNT), "year")


def by_hour_in_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per stored hour for crashes with a parsed year 2016-2023."""
    rows = parsed_in_range(spark, source_dir).select(F.col("crash_hour").alias("hour_of_day"))
    return count_by(rows, "hour_of_day").orderBy(F.desc(COUNT), "hour_of_day")


def by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per stored month with its name, parsed years 2016-2023, in calendar order."""
    rows = parsed_in_range(spark, source_dir).select(F.col("crash_month").alias("month"))
    return count_by(rows, "month").select(
        "month", month_name_of("month").alias("month_name"), COUNT
    ).orderBy("month")


def by_attribute(spark: SparkSession, source_dir: str, attribute: str, k: int | None = None):
    """Crash count per non-null value of one attribute, busiest first; top ``k`` when given."""
    counts = count_by(chicago_table(spark, source_dir), attribute, drop_nulls=[attribute])
    if k is not None:
        return top_counts(counts, k, [attribute])
    return counts.orderBy(F.desc(COUNT), attribute)


def by_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per weather condition, all years."""
    return by_attribute(spark, source_dir, "weather_condition")


def by_crash_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per crash type, all years."""
    return by_attribute(spark, source_dir, "crash_type")


def by_road_defect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per road defect, all years."""
    return by_attribute(spark, source_dir, "road_defect")


def by_injury(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per most severe injury, all years."""
    return by_attribute(spark, source_dir, "most_severe_injury")


def by_cause(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per primary contributory cause, all years."""
    return by_attribute(spark, source_dir, "prim_contributory_cause")


def top_surfaces(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most frequent road-surface conditions."""
    return by_attribute(spark, source_dir, "roadway_surface_cond", k=10)


def top_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most frequent primary contributory causes."""
    return by_attribute(spark, source_dir, "prim_contributory_cause", k=10)
