"""Readers for the crash logs, as delivered (CSV) or as stored (Parquet).

A *source folder* holds one Parquet dataset per table, named ``<table>.parquet`` (``us_crashes``,
``us_crash_delivery``, ``chicago_crashes``, ``nyc_crashes``). CSV readers bind the declared schema by
position, skip the header and, in Spark's PERMISSIVE mode, turn a bad value into NULL instead of
failing. The ``with_*`` functions add the typed time columns that most queries group by.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashscope.functions.dates import (
    clock_hour,
    parse_12h_timestamp,
    parse_mdy_date,
    parse_wall_clock,
)
from crashscope.sources.schemas import (
    CHICAGO_SCHEMA,
    NYC_SCHEMA,
    US_SCHEMA,
    US_UNIT_HEADERS,
)

TABLE_SCHEMAS = {
    "us_crashes": US_SCHEMA,
    "us_crash_delivery": US_SCHEMA,
    "chicago_crashes": CHICAGO_SCHEMA,
    "nyc_crashes": NYC_SCHEMA,
}


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one crash table of a source folder with its declared schema (no inference pass)."""
    reader = spark.read
    if table in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[table])
    return reader.parquet(table_path(source_dir, table))


def register_tables(spark: SparkSession, source_dir: str, tables=None) -> list:
    """Expose the crash tables of a source folder to SQL as temporary views named after them.

    The typed time columns are added, so ``spark.sql("SELECT year, count(*) FROM us_crashes
    GROUP BY year")`` works directly. Returns the registered view names.
    """
    loaders = {
        "us_crashes": lambda: with_start(read_table(spark, source_dir, "us_crashes")),
        "us_crash_delivery": lambda: with_start(read_table(spark, source_dir, "us_crash_delivery")),
        "chicago_crashes": lambda: with_chicago_time(read_table(spark, source_dir, "chicago_crashes")),
        "nyc_crashes": lambda: with_nyc_time(read_table(spark, source_dir, "nyc_crashes")),
    }
    names = list(tables or loaders)
    for name in names:
        loaders[name]().createOrReplaceTempView(name)
    return names


def write_table(df: DataFrame, source_dir: str, table: str, compression: str = "snappy") -> str:
    """Write a table into a source folder as ``<table>.parquet`` (replacing it); returns the path.

    Converting a CSV delivery once lets every later query read only the columns it needs.
    """
    path = table_path(source_dir, table)
    df.write.mode("overwrite").option("compression", compression).parquet(path)
    return path


def _read_csv(spark, path, schema, options):
    opts = {"header": "true", "mode": "PERMISSIVE", "quote": '"', "escape": '"'}
    opts.update({k: str(v) for k, v in options.items()})
    return spark.read.schema(schema).options(**opts).csv(path)


def read_us_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """The US export CSV: 46 fields by position, so ``Temperature(F)`` arrives as ``temperature``."""
    return _read_csv(spark, path, US_SCHEMA, options)


def read_chicago_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """The Chicago log CSV: 48 fields by position; quoted values keep their commas."""
    return _read_csv(spark, path, CHICAGO_SCHEMA, options)


def read_nyc_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """The NYC CSV: 29 fields by position, so the spaced header ``CRASH DATE`` becomes crash_date."""
    return _read_csv(spark, path, NYC_SCHEMA, options)


def read_csv_inferred(spark: SparkSession, path: str, **options) -> DataFrame:
    """Any CSV with names from its header and inferred types, renamed by :func:`plain_names`.

    Inference costs an extra pass over the file; the typed readers above avoid it.
    """
    opts = {"header": "true", "inferSchema": "true", "mode": "PERMISSIVE"}
    opts.update({k: str(v) for k, v in options.items()})
    return plain_names(spark.read.options(**opts).csv(path))


def plain_name(header: str) -> str:
    """Lower-snake-case name of a header: unit-bearing US headers map to their plain names."""
    if header in US_UNIT_HEADERS:
        return US_UNIT_HEADERS[header]
    return re.sub(r"[^0-9a-z]+", "_", header.strip().lower()).strip("_")


def plain_names(df: DataFrame) -> DataFrame:
    """Rename every column to its plain lower-snake-case name."""
    return df.withColumnsRenamed({c: plain_name(c) for c in df.columns if plain_name(c) != c})


def with_start(us: DataFrame) -> DataFrame:
    """Add ``start_ts`` (wall-clock TIMESTAMP_NTZ of start_time, NULL when unparseable) and ``year``."""
    start = parse_wall_clock("start_time")
    return us.withColumn("start_ts", start).withColumn("year", F.year("start_ts"))


def with_chicago_time(chicago: DataFrame) -> DataFrame:
    """Add ``crash_ts`` (12-hour crash_date text as TIMESTAMP_NTZ) and its calendar ``year``."""
    return chicago.withColumn("crash_ts", parse_12h_timestamp("crash_date")).withColumn(
        "year", F.year("crash_ts")
    )


def with_nyc_time(nyc: DataFrame) -> DataFrame:
    """Add ``crash_day`` (DATE), ``hour_of_day`` (0-23 from crash_time) and ``year``."""
    return nyc.withColumns(
        {"crash_day": parse_mdy_date("crash_date"), "hour_of_day": clock_hour("crash_time")}
    ).withColumn("year", F.year("crash_day"))


def load_us(spark: SparkSession, source_dir: str, table: str = "us_crashes") -> DataFrame:
    """The US export (or a delivery of the same layout) with ``start_ts`` and ``year``."""
    return with_start(read_table(spark, source_dir, table))


def load_chicago(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Chicago log with ``crash_ts`` and ``year``."""
    return with_chicago_time(read_table(spark, source_dir, "chicago_crashes"))


def load_nyc(spark: SparkSession, source_dir: str) -> DataFrame:
    """The NYC log with ``crash_day``, ``hour_of_day`` and ``year``."""
    return with_nyc_time(read_table(spark, source_dir, "nyc_crashes"))
