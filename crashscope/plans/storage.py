"""Jobs that keep the US export in the year-partitioned store.

Each job writes under a fresh folder of the session's checkpoint root unless a ``root`` is given,
and returns the store's contents read back lazily.
"""

from pyspark.sql import DataFrame, SparkSession

from crashscope.session import fresh_dir
from crashscope.sources import store
from crashscope.sources.readers import load_us


def store_us_by_year(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store the loaded US table as gzip Parquet partitioned by year and read it back unchanged."""
    root = root or fresh_dir(spark, "us-store")
    store.write_by_year(load_us(spark, source_dir), root)
    return store.read_store(spark, root)


def append_missing_years(spark: SparkSession, source_dir: str, root: str | None = None):
    """Store the US export, then add only the years a later delivery brings that are not stored."""
    root = root or fresh_dir(spark, "us-store")
    store.append_missing_years(spark, load_us(spark, source_dir), root)
    store.append_missing_years(spark, load_us(spark, source_dir, "us_crash_delivery"), root)
    return store.read_store(spark, root)


def read_stored_years(spark: SparkSession, source_dir: str, years=(2018, 2022),
                      root: str | None = None) -> DataFrame:
    """Store the US export, then read back only the chosen years (partition pruning)."""
    root = root or fresh_dir(spark, "us-store")
    store.write_by_year(load_us(spark, source_dir), root)
    return store.read_store(spark, root, years=list(years))


def refresh_stored_years(spark: SparkSession, source_dir: str, root: str | None = None):
    """Store the US export, then rewrite the years a delivery touches with its corrected rows."""
    root = root or fresh_dir(spark, "us-store")
    store.write_by_year(load_us(spark, source_dir), root)
    delivery = load_us(spark, source_dir, "us_crash_delivery")
    store.refresh_years(spark, delivery, root)
    return store.read_store(spark, root)
