"""Loading, combining, profiling and sampling whole crash tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashscope.operators.counting import COUNT
from crashscope.operators.profiling import column_profile as profile_of
from crashscope.operators.sampling import first_rows, sample_fraction, sample_per_group
from crashscope.sources.readers import load_chicago, load_nyc, load_us, read_table, table_path
from crashscope.sources.schemas import US_COLUMNS

CRASH_TABLES = ["us_crashes", "us_crash_delivery", "chicago_crashes", "nyc_crashes"]


def load_us_crashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The US export with its 46 columns plus the wall-clock ``start_ts`` and its ``year``."""
    return load_us(spark, source_dir)


def load_chicago_crashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Chicago log with its 48 columns plus ``crash_ts`` and ``year``."""
    return load_chicago(spark, source_dir)


def load_nyc_crashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The NYC log with its 29 columns plus ``crash_day``, ``hour_of_day`` and ``year``."""
    return load_nyc(spark, source_dir)


def combined_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The US export and its later delivery as one table, every row of both kept."""
    main = read_table(spark, source_dir, "us_crashes")
    later = read_table(spark, source_dir, "us_crash_delivery")
    return main.unionByName(later)


def column_profile(spark: SparkSession, source_dir: str, tables=CRASH_TABLES) -> DataFrame:
    """Type, non-null count and row count of every stored column of the crash tables (one pass each)."""
    parts = [profile_of(spark.read.parquet(table_path(source_dir, t)), t) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sample_per_year(spark: SparkSession, source_dir: str, k: int = 100, seed: int = 0,
                    cap: int = 500_000) -> DataFrame:
    """A reproducible sample of at most ``k`` US crashes per year (NULL year is a stratum)."""
    return sample_per_group(load_us(spark, source_dir), "year", k, seed=seed, cap=cap)


def working_subset(spark: SparkSession, source_dir: str, n: int = 500_000) -> DataFrame:
    """The first ``n`` US crashes by start time (unparseable starts last), then id."""
    us = load_us(spark, source_dir)
    return first_rows(us, n, "start_ts", "id").select(*US_COLUMNS)


def sample_estimates(spark: SparkSession, source_dir: str, fraction: float = 0.01,
                     seed: int = 0) -> DataFrame:
    """Crashes per year estimated from a Bernoulli sample of about ``fraction`` of the rows."""
    sample = sample_fraction(load_us(spark, source_dir), fraction, seed).where(
        F.col("year").isNotNull()
    )
    counts = sample.groupBy("year").agg(F.count(F.lit(1)).alias(COUNT))
    return counts.select(
        "year", F.round(F.col(COUNT) / F.lit(fraction)).cast("bigint").alias("est_crash_count")
    )
