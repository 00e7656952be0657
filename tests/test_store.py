"""The year store: round trip, appending only missing years, refresh, pruning, interruption."""

import collections

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from crashscope.sources import load_us
from crashscope.sources import store


# A failed job surfaces as a converted Spark error, or as a raw Java error when several stages
# fail at once.
JOB_FAILURE = (PySparkException, Py4JJavaError)


def _bag(df):
    return collections.Counter(map(tuple, df.collect()))


def test_round_trip_keeps_rows_types_and_null_year(spark, scratch, sf001):
    loaded = load_us(spark, sf001)
    root = f"{scratch}/store"
    store.write_by_year(loaded, root)
    back = store.read_store(spark, root)
    assert back.schema == store.STORED_SCHEMA
    assert back.dtypes == loaded.dtypes
    assert _bag(back) == _bag(loaded)
    assert back.where(F.col("year").isNull()).count() == loaded.where(F.col("year").isNull()).count() > 0


def test_read_years_prunes_partitions(spark, scratch, sf001):
    root = f"{scratch}/store"
    store.write_by_year(load_us(spark, sf001), root)
    chosen = store.read_store(spark, root, years=[2018, 2022])
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "year" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert {r["year"] for r in chosen.select("year").distinct().collect()} == {2018, 2022}
    expected = load_us(spark, sf001).where(F.col("year").isin(2018, 2022))
    assert _bag(chosen) == _bag(expected)


def test_append_adds_only_missing_years_and_is_idempotent(spark, scratch, sf001):
    root = f"{scratch}/store"
    main = load_us(spark, sf001)
    later = load_us(spark, sf001, "us_crash_delivery")
    assert store.append_missing_years(spark, main, root) == []
    before = sorted(store.stored_years(spark, root), key=lambda y: (y is None, y))
    store.append_missing_years(spark, later, root)
    once = _bag(store.read_store(spark, root))
    store.append_missing_years(spark, later, root)
    assert _bag(store.read_store(spark, root)) == once
    added = store.missing_years_only(later, before)
    assert once == _bag(main) + _bag(added)
    assert {r["year"] for r in added.select("year").distinct().collect()} == {2023}


def test_failed_append_leaves_store_unchanged_and_rerun_completes(spark, scratch, sf001):
    root = f"{scratch}/store"
    main = load_us(spark, sf001)
    later = load_us(spark, sf001, "us_crash_delivery")
    store.append_missing_years(spark, main, root)
    stored = _bag(store.read_store(spark, root))
    victim = later.where(F.col("year") == 2023).select("id").first()["id"]
    # A write whose task fails part way, standing in for a job stopped mid-run.
    failing = later.withColumn(
        "source", F.when(F.col("id") == victim, F.raise_error(F.lit("stopped"))).otherwise(F.col("source"))
    )
    with pytest.raises(JOB_FAILURE):
        store.append_missing_years(spark, failing, root)
    assert _bag(store.read_store(spark, root)) == stored
    store.append_missing_years(spark, later, root)
    assert _bag(store.read_store(spark, root)) == stored + _bag(later.where(F.col("year") == 2023))


def test_refresh_replaces_delivered_ids_and_is_idempotent(spark, scratch, sf001):
    root = f"{scratch}/store"
    main = load_us(spark, sf001)
    later = load_us(spark, sf001, "us_crash_delivery")
    store.write_by_year(main, root)
    store.refresh_years(spark, later, root)
    once = _bag(store.read_store(spark, root))
    delivered_ids = {r["id"] for r in later.select("id").distinct().collect()}
    expected = collections.Counter(
        {r: c for r, c in _bag(main).items() if r[0] not in delivered_ids}
    ) + collections.Counter(set(map(tuple, later.collect())))
    assert once == expected
    store.refresh_years(spark, later, root)
    assert _bag(store.read_store(spark, root)) == once


def test_refresh_leaves_untouched_years_files_alone(spark, scratch, sf001):
    import os

    root = f"{scratch}/store"
    main = load_us(spark, sf001)
    store.write_by_year(main, root)

    def year_files():
        out = {}
        for d, _, files in os.walk(root):
            for f in files:
                if f.endswith(".parquet"):
                    path = os.path.join(d, f)
                    out[path] = os.stat(path).st_mtime_ns
        return out

    before = year_files()
    new_only = load_us(spark, sf001, "us_crash_delivery").where(F.col("year") == 2023)
    store.refresh_years(spark, new_only, root)
    after = year_files()
    untouched = {p: t for p, t in before.items() if "/year=2023/" not in p}
    assert untouched and all(after.get(p) == t for p, t in untouched.items())
    assert any("/year=2023/" in p for p in after)


def test_failed_refresh_leaves_store_unchanged(spark, scratch, sf001):
    root = f"{scratch}/store"
    store.write_by_year(load_us(spark, sf001), root)
    stored = _bag(store.read_store(spark, root))
    later = load_us(spark, sf001, "us_crash_delivery")
    victim = later.select("id").first()["id"]
    # A delivery whose write fails part way, standing in for a job stopped mid-run.
    failing = later.withColumn(
        "source", F.when(F.col("id") == victim, F.raise_error(F.lit("stopped"))).otherwise(F.col("source"))
    )
    with pytest.raises(JOB_FAILURE):
        store.refresh_years(spark, failing, root)
    assert _bag(store.read_store(spark, root)) == stored


def test_refresh_moves_a_crash_to_another_year(spark, scratch, sf001):
    root = f"{scratch}/store"
    main = load_us(spark, sf001).where(F.col("year") == 2021).limit(3)
    alone = main.limit(1).withColumn("id", F.lit("moved")).withColumn("year", F.lit(2020))
    store.write_by_year(main.unionByName(alone), root)
    store.refresh_years(spark, alone.withColumn("year", F.lit(2021)), root)
    assert store.stored_years(spark, root) == [2021]
    assert store.read_store(spark, root).where("id = 'moved'").count() == 1


def test_a_version_that_was_not_published_is_not_seen(spark, scratch, sf001):
    root = f"{scratch}/store"
    main = load_us(spark, sf001).where(F.col("year") == 2020)
    store.write_by_year(main, root)
    store._write_version(main.limit(1), root, "gzip")  # a job that stops before it publishes
    assert _bag(store.read_store(spark, root)) == _bag(main)
