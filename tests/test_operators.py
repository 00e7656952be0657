"""Counting, ranking, grid, profile and sampling operators against brute-force answers."""

import collections
import random

import pytest
from pyspark.sql import functions as F

from crashscope.functions.binning import equal_width_bin, equal_width_label
from crashscope.operators import (
    column_profile,
    count_by,
    fill_grid,
    first_rows,
    keep_top_keys,
    number_within,
    rank_by_count,
    sample_per_group,
    top_counts,
)


def _counts(spark, pairs):
    return spark.createDataFrame(pairs, "state string, crash_count bigint")


def test_rank_shares_ties_and_skips(spark):
    counts = _counts(spark, [("CA", 3), ("FL", 2), ("TX", 2), ("NY", 1)])
    got = {r["state"]: r["rank"] for r in rank_by_count(counts).collect()}
    assert got == {"CA": 1, "FL": 2, "TX": 2, "NY": 4}


def test_rank_within_groups_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(g, f"k{i}", rng.randint(1, 6)) for g in "ab" for i in range(40)]
    df = spark.createDataFrame(rows, "g string, state string, crash_count bigint")
    got = {(r["g"], r["state"]): r["rank"] for r in rank_by_count(df, per=["g"]).collect()}
    for g, k, c in rows:
        expected = 1 + sum(1 for g2, _, c2 in rows if g2 == g and c2 > c)
        assert got[(g, k)] == expected


def test_top_counts_breaks_ties_by_key(spark):
    counts = _counts(spark, [("CA", 3), ("TX", 2), ("FL", 2), ("NY", 1), (None, 2)])
    got = [tuple(r) for r in top_counts(counts, 3, ["state"]).collect()]
    assert got == [("CA", 3), (None, 2), ("FL", 2)]
    per = spark.createDataFrame(
        [(1, "CA", 5), (1, "TX", 5), (1, "FL", 1), (2, "NY", 2)],
        "severity int, state string, crash_count bigint",
    )
    kept = top_counts(per, 1, ["state"], per=["severity"]).collect()
    assert sorted(tuple(r) for r in kept) == [(1, "CA", 5), (2, "NY", 2)]


def test_keep_top_keys_uses_totals_not_per_year(spark):
    counts = spark.createDataFrame(
        [(2020, "CA", 9), (2020, "TX", 1), (2021, "CA", 1), (2021, "TX", 2)],
        "year int, state string, crash_count bigint",
    )
    kept = keep_top_keys(counts, "state", 1).collect()
    assert sorted(tuple(r) for r in kept) == [(2020, "CA", 9), (2021, "CA", 1)]
    per_year = top_counts(counts, 1, ["state"], per=["year"]).collect()
    assert sorted(tuple(r) for r in per_year) == [(2020, "CA", 9), (2021, "TX", 2)]


def test_number_within_has_no_cutoff(spark):
    counts = spark.createDataFrame(
        [(2020, "CA", 3), (2020, "TX", 3), (2020, "NY", 1)], "year int, state string, crash_count bigint"
    )
    got = {r["state"]: r["rank"] for r in number_within(counts, "year", ["state"]).collect()}
    assert got == {"CA": 1, "TX": 2, "NY": 3}


def test_fill_grid_counts_missing_pairs_as_zero(spark):
    counts = spark.createDataFrame([(2020, 1, 4)], "year int, bin int, crash_count bigint")
    grid = spark.createDataFrame([(2020, 1), (2020, 2), (2021, 1)], "year int, bin int")
    got = sorted(tuple(r) for r in fill_grid(counts, grid, ["year", "bin"]).collect())
    assert got == [(2020, 1, 4), (2020, 2, 0), (2021, 1, 0)]


def test_equal_width_bins_of_a_small_column(spark):
    # The column 1, 1, 3, 6, 12, NULL has edges 1, 6, 11, 16; both 1s and the NULL get no bin.
    df = spark.createDataFrame([(v,) for v in [1.0, 1.0, 3.0, 6.0, 12.0, None]], "t double")
    ext = df.agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
    lo = ext.select("lo").scalar()
    n = ext.select(F.ceil((F.col("hi") - F.col("lo")) / 5)).scalar()
    binned = df.select(equal_width_bin("t", lo, n).alias("bin"))
    counts = count_by(binned.where(F.col("bin").isNotNull()), "bin")
    labelled = counts.select(equal_width_label("bin", lo).alias("range"), "crash_count")
    assert sorted(tuple(r) for r in labelled.collect()) == [("(1.0, 6.0]", 2), ("(11.0, 16.0]", 1)]


def test_equal_width_bins_respect_exact_edges(spark):
    # Values a rounding division could push across an edge; compare with the edge definition.
    lo_value = -22.7
    values = [lo_value + 5 * i + d for i in range(0, 30) for d in (0.0, 1e-9, -1e-9, 2.5)]
    df = spark.createDataFrame([(v,) for v in values], "t double")
    n = 30
    got = [r[0] for r in df.select(equal_width_bin("t", F.lit(lo_value), F.lit(n))).collect()]
    for v, b in zip(values, got):
        expected = None
        for i in range(1, n + 1):
            if lo_value + 5.0 * (i - 1) < v <= lo_value + 5.0 * i:
                expected = i
        assert b == expected, v


def test_column_profile_matches_brute_force(spark):
    rows = [("a", 1, None), ("", None, 2.0), (None, 3, 4.0), ("a", 1, None)]
    df = spark.createDataFrame(rows, "s string, i int, d double")
    got = {r["column_name"]: tuple(r) for r in column_profile(df, "t").collect()}
    assert got["s"] == ("t", "s", "string", 3, 4)
    assert got["i"] == ("t", "i", "int", 3, 4)
    assert got["d"] == ("t", "d", "double", 2, 4)


def test_sample_per_group_is_exact_and_stable(spark):
    rows = [("big", i, f"r{i % 170}") for i in range(250)] + [("small", i, "x") for i in range(40)]
    rows += [(None, i, "n") for i in range(3)]
    rows += [("big", 7, "r7")] * 2  # repeated rows count as separate rows
    df = spark.createDataFrame(rows, "g string, v int, s string")
    a = sample_per_group(df, "g", 100, seed=0)
    b = sample_per_group(df.repartition(7).orderBy(F.rand(5)), "g", 100, seed=0)
    ra, rb = sorted(map(tuple, a.collect()), key=str), sorted(map(tuple, b.collect()), key=str)
    assert ra == rb
    per = collections.Counter(r[0] for r in ra)
    assert per == {"big": 100, "small": 40, None: 3}
    source = collections.Counter(map(tuple, rows))
    assert all(collections.Counter(ra)[r] <= source[r] for r in set(ra))
    capped = sample_per_group(df, "g", 100, seed=0, cap=50).collect()
    assert len(capped) == 50
    other = sorted(map(tuple, sample_per_group(df, "g", 100, seed=1).collect()), key=str)
    assert other != ra


def test_first_rows_matches_sorting(spark):
    rng = random.Random(11)
    base = [
        (f"id{rng.randint(0, 999):03d}", None if rng.random() < 0.1 else
         f"2020-0{rng.randint(1, 3)}-{rng.randint(10, 28)} 0{rng.randint(0, 9)}:00:00")
        for _ in range(400)
    ]
    df = spark.createDataFrame(base, "id string, t string").withColumn("ts", F.col("t").try_cast("timestamp_ntz"))
    for n in [1, 57, 200, 399, 400, 1000]:
        got = [(r["id"], r["t"]) for r in first_rows(df, n, "ts", "id").collect()]
        expected = sorted(base, key=lambda r: (r[1] is None, r[1] or "", r[0]))[:n]
        # rows tied on (ts, id) are identical here, so the multisets must match exactly
        assert sorted(got, key=str) == sorted(expected, key=str), n


def test_rank_within_groups_keeps_the_null_group(spark):
    from crashscope.operators.counting import rank_by_count

    rows = [(None, "a", 3), (None, "b", 3), (None, "c", 1), (2020, "a", 2)]
    ranked = rank_by_count(spark.createDataFrame(rows, "year int, state string, crash_count bigint"), per=["year"])
    found = {(r["year"], r["state"]): r["rank"] for r in ranked.collect()}
    assert found == {(None, "a"): 1, (None, "b"): 1, (None, "c"): 3, (2020, "a"): 1}


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago", "Asia/Kolkata"])
def test_first_rows_in_any_time_zone(spark, zone):
    # 02:00 to 03:00 on 2022-03-13 doesn't exist in Chicago.
    times = ["2022-03-12 23:59:59", "2022-03-13 01:59:59", "2022-03-13 02:30:00.5", "2022-03-13 02:30:00.25", "2022-03-13 03:30:00", "2022-03-14 00:00:00"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*times, None])], "id int, text string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        started = rows.withColumn("ts", F.col("text").cast("timestamp_ntz"))
        found = [sorted(r.id for r in first_rows(started, n, "ts", "id").collect()) for n in range(1, 8)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    order = [0, 1, 3, 2, 4, 5, 6]
    assert found == [sorted(order[:n]) for n in range(1, 8)]
