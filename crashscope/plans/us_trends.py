"""Per-year trends of the US export: bins, weather, states, calendar and hotspots.

These analyses drop rows whose start time does not parse (no NULL year) and drop NULL grouping keys.
Data-driven temperature bins are cut from the whole table's range: one scan builds a small histogram
of exact values, whose extent feeds scalar subqueries; the year-by-bin grid (every year paired with
every bin, empty pairs counted 0) is generated from the distinct years, not by a cross join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashscope.functions.binning import (
    TEMP_BANDS,
    equal_width_bin,
    equal_width_label,
    temp_band,
    temp_band_order,
)
from crashscope.functions.dates import month_name, parse_wall_clock, weekday_name
from crashscope.operators.counting import COUNT, count_by, fill_grid, keep_top_keys, top_counts
from crashscope.operators.lineage import materialize
from crashscope.plans.us import start_year, us_table

WIDTH = 5.0
TREND_CONDITIONS = ["Heavy Rain", "Light Snow", "Snow", "Mostly Cloudy"]


def dated(spark: SparkSession, source_dir: str) -> DataFrame:
    """The US export with ``start_ts`` and ``year``, rows with an unparseable start left out."""
    us = us_table(spark, source_dir)
    start = parse_wall_clock("start_time")
    return us.withColumn("start_ts", start).withColumn("year", F.year("start_ts")).where(
        F.col("year").isNotNull()
    )


def valid_year_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per year, counting only rows whose start time parses; busiest first."""
    return count_by(dated(spark, source_dir), "year").orderBy(F.desc(COUNT), "year")


# ---- data-driven temperature bins ---------------------------------------------------------------


def temperature_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per (year, exact temperature) over the whole table, NULL year and NULL value kept.

    Temperatures take a few thousand distinct values, so this one scan shrinks the table to a small
    histogram (materialized); the extent, the bins and the year grid are all computed from it.
    """
    us = us_table(spark, source_dir).select(start_year().alias("year"), "temperature")
    return materialize(count_by(us, "year", "temperature"))


def bin_scalars(table: DataFrame, column: str, width: float = WIDTH):
    """Scalar subqueries for the lowest value and the number of ``width`` bins of a column."""
    ext = table.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    lo = ext.select("lo").scalar()
    n = ext.select(F.ceil((F.col("hi") - F.col("lo")) / F.lit(width))).scalar()
    return lo, n


def _bins(n):
    """Array 1..n, empty when n < 1 or NULL (``sequence(1, 0)`` would count down)."""
    return F.when(n >= 1, F.sequence(F.lit(1), n.cast("int")))


def yearly_temp_bin_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts per (year, temperature bin) over the full year-by-bin grid, empty pairs 0.

    Bins are cut from the whole table's range (rows of every year, parseable or not).
    """
    hist = temperature_histogram(spark, source_dir)
    lo, n = bin_scalars(hist, "temperature")
    dated_hist = hist.where(F.col("year").isNotNull())
    binned = dated_hist.select(
        "year", equal_width_bin("temperature", lo, n, WIDTH).alias("bin"), COUNT
    ).where(F.col("bin").isNotNull())
    counts = binned.groupBy("year", "bin").agg(F.sum(COUNT).alias(COUNT))
    grid = dated_hist.select("year").distinct().select("year", F.explode(_bins(n)).alias("bin"))
    return fill_grid(counts, grid, ["year", "bin"]).withColumn(
        "temp_range", equal_width_label("bin", lo, WIDTH)
    )


def top10_temp_bins_per_year(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` data-driven five-degree bins with the most crashes in each year."""
    counts = yearly_temp_bin_counts(spark, source_dir)
    order = [F.desc(COUNT), F.asc("bin")]
    return top_counts(counts, k, ["bin"], per=["year"], order=order).select(
        "year", "temp_range", COUNT
    )


def temp_bin_trend(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    """Yearly counts (zeros included) of the ``k`` bins with the most crashes over all years."""
    counts = yearly_temp_bin_counts(spark, source_dir)
    totals = counts.groupBy("bin").agg(F.sum(COUNT).alias("_t"))
    chosen = totals.orderBy(F.desc("_t"), "bin").limit(k).select("bin")
    return counts.join(F.broadcast(chosen), "bin", "left_semi").select("year", "temp_range", COUNT)


def top_temp_bins(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` data-driven bins with the most crashes over the whole table (empty bins count 0)."""
    hist = temperature_histogram(spark, source_dir)
    lo, n = bin_scalars(hist, "temperature")
    binned = hist.select(equal_width_bin("temperature", lo, n, WIDTH).alias("bin"), COUNT)
    counts = binned.where(F.col("bin").isNotNull()).groupBy("bin").agg(F.sum(COUNT).alias(COUNT))
    grid = hist.sparkSession.range(1).select(F.explode(_bins(n)).alias("bin"))
    filled = fill_grid(counts, grid, ["bin"])
    return filled.orderBy(F.desc(COUNT), "bin").limit(k).select(
        equal_width_label("bin", lo, WIDTH).alias("temp_range"), COUNT
    )


def wind_bins(spark: SparkSession, source_dir: str, width: float = WIDTH) -> DataFrame:
    """Crash counts in ``width`` bins of wind chill and of wind speed, each cut from its own range.

    One scan builds a histogram of exact values per measure; extents (one row per measure) and
    bins are computed from it.
    """
    us = us_table(spark, source_dir)
    measures = ["wind_chill", "wind_speed"]
    long = us.select(
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v"))
                           for m in measures]))
    ).where(F.col("v").isNotNull())
    hist = materialize(count_by(long, "measure", "v"))
    ext = hist.groupBy("measure").agg(F.min("v").alias("lo"), F.max("v").alias("hi")).select(
        "measure", "lo", F.ceil((F.col("hi") - F.col("lo")) / F.lit(width)).alias("n")
    )
    binned = hist.join(F.broadcast(ext), "measure").select(
        "measure", "lo", equal_width_bin("v", "lo", "n", width).alias("bin"), COUNT
    ).where(F.col("bin").isNotNull())
    counts = binned.groupBy("measure", "lo", "bin").agg(F.sum(COUNT).alias(COUNT))
    return counts.select(
        "measure", equal_width_label("bin", "lo", width).alias("value_range"), COUNT
    )


# ---- weather, bands, states ---------------------------------------------------------------------


def _year_weather(spark, source_dir):
    rows = dated(spark, source_dir).where(F.col("weather_condition").isNotNull())
    return count_by(rows, "year", "weather_condition")


def top10_weather_per_year(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` weather conditions with the most crashes in each year."""
    return top_counts(_year_weather(spark, source_dir), k, ["weather_condition"], per=["year"])


def top5_weather_per_year(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` weather conditions with the most crashes in each year."""
    return top_counts(_year_weather(spark, source_dir), k, ["weather_condition"], per=["year"])


def weather_trend(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    """Yearly counts of the ``k`` weather conditions with the most crashes over all years."""
    return keep_top_keys(_year_weather(spark, source_dir), "weather_condition", k)


def top_temp_bands_per_year(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` of the six named bands with the most crashes in each year (empty bands count 0)."""
    rows = dated(spark, source_dir).select("year", temp_band("temperature").alias("temperature_range"))
    # Rows without a band stay in these counts, which also tell the years; so the source is read once.
    counts = materialize(count_by(rows, "year", "temperature_range"))
    bands = F.array(*[F.lit(b) for b in TEMP_BANDS])
    grid = counts.select("year").distinct().select("year", F.explode(bands).alias("temperature_range"))
    filled = fill_grid(counts, grid, ["year", "temperature_range"])
    order = [F.desc(COUNT), temp_band_order("temperature_range")]
    return top_counts(filled, k, ["temperature_range"], per=["year"], order=order)


def state_trend(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    """Yearly counts of the ``k`` states with the most crashes over all years."""
    counts = count_by(dated(spark, source_dir), "year", "state")
    return keep_top_keys(counts, "state", k).orderBy("state", F.desc(COUNT), "year")


def state_trend_by_weather(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    """For each exact condition, yearly counts of the ``k`` states with the most crashes in it."""
    rows = dated(spark, source_dir).where(F.col("weather_condition").isin(TREND_CONDITIONS))
    counts = count_by(rows, "weather_condition", "year", "state")
    return keep_top_keys(counts, "state", k, per=["weather_condition"])


# ---- calendar -----------------------------------------------------------------------------------


def weekdays_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash count per (year, weekday name), busiest first within each year."""
    rows = dated(spark, source_dir).select("year", weekday_name("start_ts").alias("day_of_week"))
    return count_by(rows, "year", "day_of_week").orderBy("year", F.desc(COUNT), "day_of_week")


def top_hours_per_year(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` start hours with the most crashes in each year."""
    rows = dated(spark, source_dir).select("year", F.hour("start_ts").alias("hour"))
    return top_counts(count_by(rows, "year", "hour"), k, ["hour"], per=["year"])


def top_months_per_year(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` month numbers with the most crashes in each year."""
    rows = dated(spark, source_dir).select("year", F.month("start_ts").alias("month"))
    return top_counts(count_by(rows, "year", "month"), k, ["month"], per=["year"])


def top_month_names_per_year(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` month names with the most crashes in each year (ties by name)."""
    rows = dated(spark, source_dir).select("year", month_name("start_ts").alias("month_name"))
    return top_counts(count_by(rows, "year", "month_name"), k, ["month_name"], per=["year"])


# ---- hotspots -----------------------------------------------------------------------------------


def _coordinate_top(rows: DataFrame, group: str, k: int) -> DataFrame:
    rows = rows.where(F.col("start_lat").isNotNull() & F.col("start_lng").isNotNull())
    counts = count_by(rows, group, "year", "start_lat", "start_lng")
    order = [F.desc(COUNT), F.asc("start_lat"), F.asc("start_lng")]
    return top_counts(counts, k, ["start_lat", "start_lng"], per=[group, "year"], order=order)


def coordinate_hotspots(spark: SparkSession, source_dir: str, states=("CO", "CA"), k: int = 10):
    """The ``k`` exact start coordinates with the most crashes per (state, year)."""
    rows = dated(spark, source_dir).where(F.col("state").isin(list(states)))
    return _coordinate_top(rows, "state", k).select(
        "state", "year", "start_lat", "start_lng", COUNT
    )


def city_hotspots(spark: SparkSession, source_dir: str, state: str = "CO",
                  cities=("Fort Collins", "Boulder"), k: int = 10) -> DataFrame:
    """The ``k`` exact start coordinates with the most crashes per (city, year) in given cities."""
    rows = dated(spark, source_dir).where(
        (F.col("state") == state) & F.col("city").isin(list(cities))
    )
    return _coordinate_top(rows, "city", k).select("city", "year", "start_lat", "start_lng", COUNT)


def ca_top_descriptions(spark: SparkSession, source_dir: str, state: str = "CA", k: int = 10):
    """The ``k`` most repeated description texts per year in one state."""
    rows = dated(spark, source_dir).where(
        (F.col("state") == state) & F.col("description").isNotNull()
    )
    counts = count_by(rows, "year", "description")
    return top_counts(counts, k, ["description"], per=["year"]).select("year", "description", COUNT)


def state_trend_in(spark: SparkSession, source_dir: str, condition: str, k: int = 15) -> DataFrame:
    """Yearly counts of the ``k`` states with the most crashes in one exact weather condition."""
    rows = dated(spark, source_dir).where(F.col("weather_condition") == condition)
    return keep_top_keys(count_by(rows, "year", "state"), "state", k)


def state_trend_heavy_rain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly counts of the fifteen states with the most crashes in 'Heavy Rain'."""
    return state_trend_in(spark, source_dir, "Heavy Rain")


def state_trend_light_snow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly counts of the fifteen states with the most crashes in 'Light Snow'."""
    return state_trend_in(spark, source_dir, "Light Snow")


def state_trend_snow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly counts of the fifteen states with the most crashes in exactly 'Snow'."""
    return state_trend_in(spark, source_dir, "Snow")


def state_trend_mostly_cloudy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly counts of the fifteen states with the most crashes in 'Mostly Cloudy'."""
    return state_trend_in(spark, source_dir, "Mostly Cloudy")


def co_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten exact start coordinates with the most crashes per year in Colorado."""
    return coordinate_hotspots(spark, source_dir, states=("CO",)).drop("state")


def ca_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten exact start coordinates with the most crashes per year in California."""
    return coordinate_hotspots(spark, source_dir, states=("CA",)).drop("state")
