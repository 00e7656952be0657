"""A year-partitioned Parquet store of the loaded US table.

Layout: ``<root>/data/version=<id>/year=<yyyy>/part-*.parquet`` (gzip), with rows whose start time
doesn't parse in the NULL year. ``<root>/manifest`` tells which version holds each stored year. A write
puts its years in a new version and then adds one small file to the manifest, so a job that stops at
any point leaves the store as it was, and years that a write doesn't touch keep their files. Replaced
files stay until someone clears versions that the manifest no longer names. One job writes at a time.
"""

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampNTZType

from crashscope.sources.schemas import US_SCHEMA

STORED_SCHEMA = StructType(
    list(US_SCHEMA.fields)
    + [StructField("start_ts", TimestampNTZType(), True), StructField("year", IntegerType(), True)]
)
STORED_COLUMNS = [f.name for f in STORED_SCHEMA.fields]
MANIFEST_SCHEMA = "change int, year int, version string"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _manifest(spark: SparkSession, root: str) -> tuple[int, dict]:
    """Number of the last change and the version of each stored year; no years for a new store."""
    try:
        rows = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/manifest")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    last = rows.agg(F.max("change")).first()[0] or 0
    current = rows.where((F.col("change") == last) & F.col("version").isNotNull()).collect()
    return last, {row["year"]: row["version"] for row in current}


def _write_version(df: DataFrame, root: str, compression: str) -> dict:
    """Write ``df`` as a new version, which no reader sees yet; return the version of each of its years.

    REBALANCE clusters rows by year before the write, so each year's rows go to few tasks and files,
    while adaptive execution splits an oversized year and merges small ones. Sorting each task's rows by
    state gives row groups narrow state ranges, which filters on the state skip.
    """
    version = uuid.uuid4().hex[:12]
    path = f"{root}/data/version={version}"
    ordered = df.select(*STORED_COLUMNS).hint("rebalance", "year").sortWithinPartitions("year", "state")
    ordered.write.partitionBy("year").option("compression", compression).parquet(path)
    years = df.sparkSession.read.schema(STORED_SCHEMA).parquet(path).select("year").distinct().collect()
    return {row["year"]: version for row in years}


def _publish(spark: SparkSession, root: str, change: int, versions: dict) -> None:
    """Make ``versions`` the store's contents, by one new file."""
    rows = [(change, year, version) for year, version in versions.items()] or [(change, None, None)]
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/manifest")


def write_by_year(df: DataFrame, root: str, compression: str = "gzip") -> None:
    """Write the years present in ``df`` in place of stored ones (other stored years stay untouched)."""
    change, versions = _manifest(df.sparkSession, root)
    _publish(df.sparkSession, root, change + 1, versions | _write_version(df, root, compression))


def read_store(spark: SparkSession, root: str, years=None) -> DataFrame:
    """The store's rows; with ``years`` only those years' folders are listed and read."""
    _, versions = _manifest(spark, root)
    chosen = {y: v for y, v in versions.items() if years is None or y in years}
    if not chosen:
        return spark.createDataFrame([], STORED_SCHEMA)
    paths = [f"{root}/data/version={v}/year={NULL_PARTITION if y is None else y}" for y, v in chosen.items()]
    stored = spark.read.schema(STORED_SCHEMA).option("basePath", f"{root}/data").parquet(*paths)
    if years is not None:
        stored = stored.where(F.col("year").isin([y for y in chosen if y is not None]) | (F.col("year").isNull() if None in chosen else F.lit(False)))
    return stored.select(*STORED_COLUMNS)


def stored_years(spark: SparkSession, root: str) -> list:
    """The years present in the store (``None`` for the NULL year, last); empty when absent."""
    return sorted(_manifest(spark, root)[1], key=lambda y: (y is None, y))


def missing_years_only(df: DataFrame, years: list) -> DataFrame:
    """Rows of ``df`` whose year (NULL compared as a value) is not among ``years``."""
    known = [y for y in years if y is not None]
    keep = ~F.col("year").isin(known) if known else F.lit(True)
    if any(y is None for y in years):
        return df.where(F.col("year").isNotNull() & keep)
    return df.where(F.col("year").isNull() | keep)


def append_missing_years(spark: SparkSession, df: DataFrame, root: str,
                         compression: str = "gzip") -> list:
    """Store only the years of ``df`` that the store lacks; return the years that were stored before.

    Rows of stored years are ignored, even where they would correct stored rows (see
    :func:`refresh_years` for that). Running it again adds nothing.
    """
    before = stored_years(spark, root)
    missing = missing_years_only(df, before)
    if not missing.isEmpty():
        write_by_year(missing, root, compression)
    return before


def refresh_years(spark: SparkSession, delivery: DataFrame, root: str, compression: str = "gzip") -> None:
    """Replace stored rows by a delivery of corrected and new crashes.

    Exact repeats in the delivery collapse to one row; every stored row whose id is delivered is
    removed, also when its crash has moved to another year; all other stored rows stay. Only the years
    that the delivery touches -- its own and those holding replaced ids -- are read and rewritten.
    Running it again gives the same contents.
    """
    delivered = delivery.select(*STORED_COLUMNS).dropDuplicates()
    ids = delivered.select("id").distinct()
    replaced = read_store(spark, root).select("id", "year").join(ids, "id", "left_semi").select("year")
    touched = {row["year"] for row in delivered.select("year").union(replaced).distinct().collect()}
    stay = read_store(spark, root, years=touched).join(ids, "id", "left_anti")
    change, versions = _manifest(spark, root)
    written = _write_version(stay.unionByName(delivered), root, compression)
    _publish(spark, root, change + 1, {y: v for y, v in versions.items() if y not in touched} | written)
