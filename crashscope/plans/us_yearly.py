"""US crash counts broken down by year.

The year is the calendar year of the wall-clock start time; rows whose start does not parse form a
NULL year of their own. All years are answered by one grouped query, never by a loop over years.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashscope.functions.binning import temp_range_five_degree
from crashscope.functions.predicates import snowy, snowy_or_blizzard
from crashscope.operators.counting import COUNT, count_by, number_within, top_counts
from crashscope.plans.us import interstate_counts, start_year, us_table, weather_filter_counts

YEARLY_WEATHER_FILTERS = [
    ("heavy_rain", lambda w: w == "Heavy Rain"),
    ("snow", snowy),
    ("mostly_cloudy", lambda w: w == "Mostly Cloudy"),
]


def with_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return us_table(spark, source_dir).withColumn("year", start_year())


def _by_year(df: DataFrame, *keys) -> DataFrame:
    return count_by(df, "year", *keys).orderBy(
        F.asc_nulls_first("year"), F.desc(COUNT), *[F.asc_nulls_first(k) for k in keys]
    )


def weather_with_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per (year, weather condition); missing weather is a group of its own."""
    return _by_year(with_year(spark, source_dir), "weather_condition")


def state_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state numbered 1, 2, 3, ... within its year by crash count (ties by state name)."""
    counts = count_by(with_year(spark, source_dir), "year", "state")
    return number_within(counts, "year", ["state"]).select("year", "state", "rank", COUNT)


def temp_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per (year, five-degree range from -20 to 110; all else 'Above 110 (Too Hot)')."""
    us = with_year(spark, source_dir).withColumn(
        "temp_range", temp_range_five_degree("temperature")
    )
    return _by_year(us, "temp_range")


def weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per (year, weather condition), rows without weather left out."""
    us = with_year(spark, source_dir).where(F.col("weather_condition").isNotNull())
    return _by_year(us, "weather_condition")


def states_by_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per (weather filter, year, state) for heavy rain, snow and mostly cloudy."""
    counts = weather_filter_counts(
        with_year(spark, source_dir), YEARLY_WEATHER_FILTERS, keys=("year", "state")
    )
    return counts.select("weather_filter", "year", "state", COUNT)


def co_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per (year, weather condition) in Colorado."""
    us = with_year(spark, source_dir).where(
        (F.col("state") == "CO") & F.col("weather_condition").isNotNull()
    )
    return _by_year(us, "weather_condition")


def co_i70_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per (year, weather condition) in Colorado on I-70."""
    us = with_year(spark, source_dir).where(
        (F.col("state") == "CO")
        & F.col("description").contains("I-70")
        & F.col("weather_condition").isNotNull()
    )
    return _by_year(us, "weather_condition")


def interstates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per (year, interstate token as written)."""
    return interstate_counts(with_year(spark, source_dir), "year")


def interstates_snow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per (year, interstate token) in snow or blizzard weather."""
    us = with_year(spark, source_dir).where(snowy_or_blizzard("weather_condition"))
    return interstate_counts(us, "year")


def counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per year, earliest year first."""
    return _by_year(with_year(spark, source_dir))


def top_interstates(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` interstate tokens, as written, with the most crashes within each year."""
    return top_counts(interstates(spark, source_dir), k, ["interstate"], per=["year"])


def top_temp_ranges(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` five-degree temperature ranges with the most crashes within each year."""
    return top_counts(temp_ranges(spark, source_dir), k, ["temp_range"], per=["year"])


def states_on_route(spark: SparkSession, source_dir: str, route: str = "I-95", k: int = 5):
    """The first ``k`` (year, state) counts on one route: earliest year, then busiest state.

    The route is matched as literal text, so ``%`` or ``_`` in it are ordinary characters.
    """
    us = with_year(spark, source_dir).where(F.col("description").contains(F.lit(route)))
    counts = count_by(us, "year", "state")
    return counts.orderBy(F.asc_nulls_first("year"), F.desc(COUNT), F.asc_nulls_first("state")).limit(k)


def _states_by_year_where(spark, source_dir, condition) -> DataFrame:
    return _by_year(with_year(spark, source_dir).where(condition), "state")


def states_heavy_rain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per (year, state) in weather exactly 'Heavy Rain'."""
    return _states_by_year_where(spark, source_dir, F.col("weather_condition") == "Heavy Rain")


def states_snow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per (year, state) in weather containing 'Snow'."""
    return _states_by_year_where(spark, source_dir, snowy("weather_condition"))


def states_mostly_cloudy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per (year, state) in weather exactly 'Mostly Cloudy'."""
    return _states_by_year_where(spark, source_dir, F.col("weather_condition") == "Mostly Cloudy")
