"""Counting and ranking operators against a pure-Python brute force on random tables."""

import collections
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from crashscope.functions.binning import equal_width_bin
from crashscope.operators import count_by, keep_top_keys, rank_by_count, top_counts

KEYS = st.one_of(st.none(), st.sampled_from(["CA", "CO", "TX", "ny", "NY", "WA "]))
GROUPS = st.one_of(st.none(), st.integers(min_value=2016, max_value=2019))
TABLES = st.lists(st.tuples(GROUPS, KEYS), min_size=1, max_size=60)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _sort_key(v):
    return (v is not None, v if v is not None else "")


def _frame(spark, rows):
    return spark.createDataFrame(rows, "year int, state string")


@SETTINGS
@given(rows=TABLES, k=st.integers(min_value=1, max_value=4))
def test_top_counts_per_group(spark, rows, k):
    counts = count_by(_frame(spark, rows), "year", "state")
    got = sorted(map(tuple, top_counts(counts, k, ["state"], per=["year"]).collect()),
                 key=lambda r: (_sort_key(r[0]), _sort_key(r[1])))
    tally = collections.Counter(rows)
    expected = []
    for year in {y for y, _ in rows}:
        mine = [(s, c) for (y, s), c in tally.items() if y == year]
        mine.sort(key=lambda sc: (-sc[1], _sort_key(sc[0])))
        expected += [(year, s, c) for s, c in mine[:k]]
    expected.sort(key=lambda r: (_sort_key(r[0]), _sort_key(r[1])))
    assert got == expected


@SETTINGS
@given(rows=TABLES)
def test_rank_by_count(spark, rows):
    counts = count_by(_frame(spark, rows), "state")
    got = {r["state"]: r["rank"] for r in rank_by_count(counts).collect()}
    tally = collections.Counter(s for _, s in rows)
    assert got == {s: 1 + sum(1 for c2 in tally.values() if c2 > c) for s, c in tally.items()}


@SETTINGS
@given(rows=TABLES, k=st.integers(min_value=1, max_value=3))
def test_keep_top_keys(spark, rows, k):
    counts = count_by(_frame(spark, rows), "year", "state")
    got = collections.Counter(map(tuple, keep_top_keys(counts, "state", k).collect()))
    totals = collections.Counter(s for _, s in rows)
    chosen = sorted(totals, key=lambda s: (-totals[s], _sort_key(s)))[:k]
    tally = collections.Counter(rows)
    assert got == collections.Counter({(y, s, c): 1 for (y, s), c in tally.items() if s in chosen})


@SETTINGS
@given(
    values=st.lists(st.floats(min_value=-60, max_value=130, allow_nan=False, width=64), min_size=2,
                    max_size=40),
)
def test_equal_width_bins_follow_their_edges(spark, values):
    lo, hi = min(values), max(values)
    n = math.ceil((hi - lo) / 5.0)
    df = spark.createDataFrame([(v,) for v in values], "t double")
    got = [r[0] for r in df.select(equal_width_bin("t", F.lit(lo), F.lit(n))).collect()]
    for v, b in zip(values, got):
        expected = next((i for i in range(1, n + 1) if lo + 5.0 * (i - 1) < v <= lo + 5.0 * i), None)
        assert b == expected, (v, lo, n)
