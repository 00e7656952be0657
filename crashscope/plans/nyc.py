"""New York City collisions: counts by year, weekday, hour, borough, vehicle and casualties.

As for Chicago, the *text* year range compares characters 7-10 of crash_date as a string (so
``1/5/2020`` falls out and ``02/30/2019`` stays in), while the *parsed* range requires a valid
``M/d/yyyy`` date in 2016-2023.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashscope.functions.dates import (
    clock_hour,
    month_name_of,
    parse_mdy_date,
    weekday_name,
    year_text,
    year_text_between,
)
from crashscope.operators.counting import COUNT, count_by, top_counts
from crashscope.plans.chicago import attribute_values
from crashscope.sources.readers import read_table

FIRST_YEAR, LAST_YEAR = 2016, 2023
TOP10_ATTRIBUTES = ["contributing_factor_vehicle_1", "vehicle_type_code_1"]


def nyc_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "nyc_crashes")


def in_text_range() -> F.Column:
    return year_text_between("crash_date", str(FIRST_YEAR), str(LAST_YEAR))


def text_ranged(spark: SparkSession, source_dir: str) -> DataFrame:
    return nyc_table(spark, source_dir).where(in_text_range())


def parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    return nyc_table(spark, source_dir).withColumn(
        "crash_day", parse_mdy_date("crash_date")
    ).withColumn("year", F.year("crash_day"))


def parsed_in_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return parsed(spark, source_dir).where(F.col("year").between(FIRST_YEAR, LAST_YEAR))


def pedestrian_sum() -> F.Column:
    """Pedestrians injured plus killed; a row with either missing adds nothing (NULL)."""
    return F.sum(F.col("number_of_pedestrians_injured") + F.col("number_of_pedestrians_killed"))


def by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per year text (a string) for text years 2016-2023, in year order."""
    rows = text_ranged(spark, source_dir).select(year_text("crash_date").alias("year"))
    return count_by(rows, "year").orderBy("year")


def by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per weekday name of the parsed date, for text years 2016-2023 (NULL kept)."""
    rows = text_ranged(spark, source_dir).select(
        weekday_name(parse_mdy_date("crash_date")).alias("day_of_week")
    )
    return count_by(rows, "day_of_week").orderBy(F.desc(COUNT), "day_of_week")


def by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per hour of crash_time, for text years 2016-2023 (NULL hour kept)."""
    rows = text_ranged(spark, source_dir).select(clock_hour("crash_time").alias("hour_of_day"))
    return count_by(rows, "hour_of_day").orderBy(F.desc(COUNT), "hour_of_day")


def by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per borough as written, labelled in lower case (one label may repeat)."""
    rows = text_ranged(spark, source_dir).where(F.col("borough").isNotNull())
    return count_by(rows, "borough").select(F.lower("borough").alias("borough"), COUNT).orderBy(
        F.desc(COUNT), "borough"
    )


def pedestrian_casualties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pedestrians injured plus killed per year text, for text years 2016-2023."""
    rows = text_ranged(spark, source_dir).withColumn("year", year_text("crash_date"))
    return rows.groupBy("year").agg(pedestrian_sum().alias("pedestrian_casualties")).orderBy("year")


def by_vehicle_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per lower-cased first vehicle type (blanks kept), text years 2016-2023."""
    rows = text_ranged(spark, source_dir).where(F.col("vehicle_type_code_1").isNotNull()).select(
        F.lower("vehicle_type_code_1").alias("vehicle_type")
    )
    return count_by(rows, "vehicle_type").orderBy(F.desc(COUNT), "vehicle_type")


def top10_by_attribute(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent first-vehicle factors and first vehicle types, as written."""
    counts = count_by(attribute_values(nyc_table(spark, source_dir), TOP10_ATTRIBUTES),
                      "attribute", "value")
    return top_counts(counts, k, ["value"], per=["attribute"])


def year_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last calendar year among valid crash dates."""
    return parsed(spark, source_dir).agg(
        F.min("year").alias("min_year"), F.max("year").alias("max_year")
    )


def year_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per parsed year 2016-2023, busiest first."""
    return count_by(parsed_in_range(spark, source_dir), "year").orderBy(F.desc(COUNT), "year")


def year_ranking_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per parsed year over all years, busiest first."""
    rows = parsed(spark, source_dir).where(F.col("year").isNotNull())
    return count_by(rows, "year").orderBy(F.desc(COUNT), "year")


def by_weekday_parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per weekday name, parsed dates 2016-2023."""
    rows = parsed_in_range(spark, source_dir).select(weekday_name("crash_day").alias("day_of_week"))
    return count_by(rows, "day_of_week").orderBy(F.desc(COUNT), "day_of_week")


def by_hour_parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per hour of crash_time, parsed dates 2016-2023, NULL hours left out."""
    rows = parsed_in_range(spark, source_dir).select(clock_hour("crash_time").alias("hour_of_day"))
    rows = rows.where(F.col("hour_of_day").isNotNull())
    return count_by(rows, "hour_of_day").orderBy(F.desc(COUNT), "hour_of_day")


def by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per month with its name, parsed dates 2016-2023, in calendar order."""
    rows = parsed_in_range(spark, source_dir).select(F.month("crash_day").alias("month"))
    return count_by(rows, "month").select(
        "month", month_name_of("month").alias("month_name"), COUNT
    ).orderBy("month")


def _top_of(spark: SparkSession, source_dir: str, attribute: str, k: int = 10) -> DataFrame:
    counts = count_by(nyc_table(spark, source_dir), attribute, drop_nulls=[attribute])
    return top_counts(counts, k, [attribute])


def top_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most frequent first-vehicle contributing factors, as written, all years."""
    return _top_of(spark, source_dir, "contributing_factor_vehicle_1")


def top_vehicle_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most frequent first vehicle types, case kept, all years."""
    return _top_of(spark, source_dir, "vehicle_type_code_1")
