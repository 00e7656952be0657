"""Jobs across deliveries and sources: one crash table, what a delivery changed, and unreadable times."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashscope.functions.dates import (
    clock_hour,
    parse_12h_timestamp,
    parse_mdy_date,
    parse_wall_clock,
    weekday_name,
)
from crashscope.session import fresh_dir
from crashscope.sources.readers import load_chicago, load_nyc, read_table, with_start
from crashscope.sources.schemas import US_COLUMNS

SOURCES = ["us", "chicago", "nyc"]

#: The id of each table, and the parsers of its time columns.
TIME_COLUMNS = {
    "us_crashes": ("id", {"start_time": parse_wall_clock}),
    "us_crash_delivery": ("id", {"start_time": parse_wall_clock}),
    "chicago_crashes": ("crash_record_id", {"crash_date": parse_12h_timestamp}),
    "nyc_crashes": ("collision_id", {"crash_date": parse_mdy_date, "crash_time": clock_hour}),
}


def _crashes(df: DataFrame, source: str, ident: str, day, hour, lat: str, lng: str, casualties: Column) -> DataFrame:
    return df.select(
        F.lit(source).alias("source"), F.col(ident).cast("string").alias("crash_id"), F.to_date(day).alias("crash_day"),
        F.col(hour).alias("crash_hour") if isinstance(hour, str) else hour.alias("crash_hour"),
        F.col(lat).alias("latitude"), F.col(lng).alias("longitude"), casualties.cast("double").alias("casualties"))


def current_rows(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The loaded US, Chicago and New York rows that stand after all deliveries.

    A delivered US crash replaces the rows stored under its id, amended Chicago records replace the
    ones they amend, and New York crashes that differ in their number only are one crash, under the
    smallest number.
    """
    delivered = read_table(spark, source_dir, "us_crash_delivery")
    stored = read_table(spark, source_dir, "us_crashes")
    us = with_start(stored.join(delivered.select("id"), "id", "left_anti").unionByName(delivered))

    chicago = load_chicago(spark, source_dir)
    amended = F.col("report_type").eqNullSafe("AMENDED")
    replaced = chicago.where(amended).select("crash_record_id")
    chicago = chicago.where(amended).unionByName(chicago.where(~amended).join(replaced, "crash_record_id", "left_anti"))

    nyc = load_nyc(spark, source_dir)
    nyc = nyc.groupBy([c for c in nyc.columns if c != "collision_id"]).agg(F.min("collision_id").alias("collision_id"))
    return us, chicago, nyc


def crash_master(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """All crashes of the four deliveries in one stored table, corrected and without repeats.

    It holds what :func:`current_rows` keeps. The table is written to ``path``, a new folder by default,
    and read back.
    """
    us, chicago, nyc = current_rows(spark, source_dir)
    parts = [
        _crashes(us, "us", "id", "start_ts", F.hour("start_ts"), "start_lat", "start_lng", F.lit(None)),
        _crashes(chicago, "chicago", "crash_record_id", "crash_ts", "crash_hour", "latitude", "longitude", F.col("injuries_total")),
        _crashes(nyc, "nyc", "collision_id", "crash_day", "hour_of_day", "latitude", "longitude",
                 F.col("number_of_persons_injured") + F.col("number_of_persons_killed")),
    ]
    master = reduce(DataFrame.unionByName, parts).distinct()
    path = path or fresh_dir(spark, "crash-master")
    master.write.parquet(path)
    return spark.read.schema(master.schema).parquet(path)


def source_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each source's share of crashes by year, month, weekday and hour, over 2016 to 2023."""
    crashes = crash_master(spark, source_dir).where(F.year("crash_day").between(2016, 2023))
    sections = {"year": F.year("crash_day"), "month": F.month("crash_day"), "weekday": weekday_name("crash_day"),
                "hour": F.col("crash_hour")}
    items = F.array(*[F.struct(F.lit(name).alias("section"), value.cast("string").alias("item")) for name, value in sections.items()])
    counts = crashes.select("source", F.inline(items)).where("item is not null").groupBy("section", "item").agg(
        *[F.count_if(F.col("source") == source).alias(source) for source in SOURCES])
    section = Window.partitionBy("section")
    return counts.select("section", "item", *[
        F.try_divide(F.col(source), F.sum(source).over(section)).alias(f"{source}_share") for source in SOURCES])


def delivery_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each delivered US crash is new, corrected or unchanged, and the columns that were corrected.

    Every row is taken apart into its values, which are matched by id, column and value, so an id with
    very many rows is summed before it meets in one place. Value 0 is the row as a whole.
    """
    delivered = read_table(spark, source_dir, "us_crash_delivery")
    stored = read_table(spark, source_dir, "us_crashes").join(delivered.select("id"), "id", "left_semi")
    values = [F.to_json(F.struct(*US_COLUMNS)), *[F.col(c).cast("string") for c in US_COLUMNS]]
    values = F.array(*[F.struct(F.lit(i).alias("place"), value.alias("value")) for i, value in enumerate(values)])
    each = delivered.select("id", F.lit(True).alias("delivered"), F.inline(values)).unionByName(
        stored.select("id", F.lit(False).alias("delivered"), F.inline(values)))
    matched = each.groupBy("id", "place", "value").agg(
        F.bool_and("delivered").alias("unmatched"), F.bool_or(~F.col("delivered")).alias("stored"))
    found = matched.groupBy("id").agg(
        F.bool_or("stored").alias("known"), F.array_sort(F.collect_set(F.when(F.col("unmatched"), F.col("place")))).alias("places"))
    names = F.transform(F.filter("places", lambda p: p > 0), lambda p: F.get(F.array(*map(F.lit, US_COLUMNS)), p - 1))
    change = F.when(~F.col("known"), "new").when(F.array_contains("places", 0), "corrected").otherwise("unchanged")
    return found.select("id", change.alias("change"), F.when(F.col("known"), F.array_join(names, ",")).alias("changed_columns"))


def unreadable_times(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The dates and times that loading turns into null, with the number of rows that hold each.

    The affected rows are written whole to ``<root>/<table>``, by default under a new folder, and the
    list is made from what was written.
    """
    root = root or fresh_dir(spark, "quarantine")
    found = []
    for table, (ident, parsers) in TIME_COLUMNS.items():
        rows = read_table(spark, source_dir, table)
        bad = {name: F.col(name).isNotNull() & parse(name).isNull() for name, parse in parsers.items()}
        rows.where(reduce(Column.__or__, bad.values())).write.parquet(f"{root}/{table}")
        values = F.array(*[F.struct(F.lit(name).alias("column_name"), F.when(is_bad, F.col(name)).alias("value"))
                           for name, is_bad in bad.items()])
        found.append(spark.read.schema(rows.schema).parquet(f"{root}/{table}").select(
            F.lit(table).alias("table_name"), F.col(ident).cast("string").alias("record_id"), F.inline(values)))
    return reduce(DataFrame.unionByName, found).where("value is not null").groupBy(
        "table_name", "record_id", "column_name", "value").agg(F.count("*").alias("row_count"))
