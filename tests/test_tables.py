"""Whole-table jobs checked against brute force over the same Parquet files."""

import collections
import datetime
import os

import pyarrow.parquet as pq
from crashscope.plans import reports, tables
from crashscope.functions import parse_wall_clock
from crashscope.sources import load_us
from crashscope.sources.schemas import US_COLUMNS


def test_column_profile_matches_parquet_counts(spark, sf001):
    got = {(r["table_name"], r["column_name"]): r for r in tables.column_profile(spark, sf001).collect()}
    for table in tables.CRASH_TABLES:
        arrow = pq.read_table(os.path.join(sf001, f"{table}.parquet"))
        for name in arrow.column_names:
            row = got[(table, name)]
            assert row["non_null"] == arrow.num_rows - arrow.column(name).null_count
            assert row["row_count"] == arrow.num_rows
    assert got[("nyc_crashes", "collision_id")]["data_type"] == "bigint"
    assert got[("us_crashes", "amenity")]["data_type"] == "boolean"


def test_sample_per_year_sizes_and_membership(spark, sf001):
    sample = tables.sample_per_year(spark, sf001)
    loaded = load_us(spark, sf001)
    sizes = {r["year"]: r["count"] for r in loaded.groupBy("year").count().collect()}
    got = collections.Counter(r["year"] for r in sample.select("year").collect())
    assert got == {y: min(100, n) for y, n in sizes.items()}
    source = collections.Counter(map(tuple, loaded.collect()))
    picked = collections.Counter(map(tuple, sample.collect()))
    assert all(source[r] >= c for r, c in picked.items())
    again = collections.Counter(map(tuple, tables.sample_per_year(spark, sf001).collect()))
    assert again == picked


def test_working_subset_cut_matches_sorting(spark, sf001):
    def key(ts, ident):
        return (ts is None, ts or datetime.datetime.min, ident)

    loaded = load_us(spark, sf001)
    ordered = sorted(key(r["start_ts"], r["id"]) for r in loaded.select("start_ts", "id").collect())
    for n in [1, 2500, 8999, 20000]:
        subset = tables.working_subset(spark, sf001, n=n)
        assert subset.columns == US_COLUMNS
        got = collections.Counter(
            key(r["ts"], r["id"])
            for r in subset.select(parse_wall_clock("start_time").alias("ts"), "id").collect()
        )
        assert got == collections.Counter(ordered[:n]), n


def test_yearly_report_rerun_reuses_the_store(spark, scratch, sf001):
    root = f"{scratch}/store"
    first = sorted(map(tuple, reports.report_us_yearly(spark, sf001, root=root).collect()), key=str)
    files = sorted(os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs if f.endswith(".parquet"))
    stamps = [os.stat(f).st_mtime_ns for f in files]
    second = sorted(map(tuple, reports.report_us_yearly(spark, sf001, root=root).collect()), key=str)
    assert first == second
    files_after = sorted(os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs if f.endswith(".parquet"))
    assert files_after == files and [os.stat(f).st_mtime_ns for f in files] == stamps
