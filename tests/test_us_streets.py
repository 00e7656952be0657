"""Bursts of crashes and sketches of streets against plain loops."""

import datetime
from collections import defaultdict

import pytest

from crashscope.plans.us_streets import crash_bursts, distinct_streets
from crashscope.sources.readers import load_us
from crashscope.sources.schemas import US_SCHEMA


@pytest.fixture()
def us_table(spark, scratch):
    def make(rows):
        full = [tuple(row.get(name) for name in US_SCHEMA.names) for row in rows]
        spark.createDataFrame(full, US_SCHEMA).write.parquet(f"{scratch}/us_crashes.parquet")
        return scratch

    return make


def test_bursts_chain_over_periods_and_end_after_a_longer_gap(spark, us_table):
    starts = {"a": "08:00:00", "b": "08:29:59", "c": "08:59:59", "d": "09:30:00", "e": "09:30:00", "f": "23:50:00"}
    rows = [{"id": i, "state": "CO", "city": "Pueblo", "start_time": f"2020-03-08 {t}"} for i, t in starts.items()]
    rows += [rows[0], {"id": "g", "state": "CO", "city": "Pueblo", "start_time": "2020-03-09 00:20:00"}]
    rows += [{"id": "h", "state": "CO", "city": None, "start_time": "2020-03-08 08:00:00"},
             {"id": "i", "state": "WY", "city": "Pueblo", "start_time": "2020-03-08 08:00:00"},
             {"id": "j", "state": "WY", "city": "Pueblo", "start_time": "no time"}]
    found = sorted((r.state, str(r.first_start), str(r.last_start), r.crash_count) for r in crash_bursts(spark, us_table(rows)).collect())
    assert found == [("CO", "2020-03-08 08:00:00", "2020-03-08 08:59:59", 3), ("CO", "2020-03-08 09:30:00", "2020-03-08 09:30:00", 2),
                     ("CO", "2020-03-08 23:50:00", "2020-03-09 00:20:00", 2)]


def test_street_estimates_stay_close_to_exact_counts(spark, sf001):
    months = defaultdict(set)
    for r in load_us(spark, sf001).where("street is not null and start_ts is not null").select("state", "street", "start_ts").collect():
        months[r.state, 12 * r.start_ts.year + r.start_ts.month - 1].add(r.street)
    found = distinct_streets(spark, sf001).collect()
    assert len(found) == len(months)
    for r in found:
        assert isinstance(r.month, datetime.date)
        month = 12 * r.month.year + r.month.month - 1
        span = set().union(*[months.get((r.state, month - back), set()) for back in range(12)])
        for estimate, exact in [(r.streets_in_month, len(months[r.state, month])), (r.streets_in_span, len(span))]:
            assert abs(estimate - exact) <= 0.04 * exact + 0.5


def test_many_streets_are_estimated_within_the_stated_error(spark, us_table):
    rows = [{"id": str(i), "state": "CO", "street": f"street {i % 40_000}", "start_time": f"2020-0{1 + i // 30_000}-05 00:00:00"} for i in range(60_000)]
    found = {r.month.month: (r.streets_in_month, r.streets_in_span) for r in distinct_streets(spark, us_table(rows)).collect()}
    for estimate, exact in [(found[1][0], 30_000), (found[2][0], 30_000), (found[2][1], 40_000)]:
        assert abs(estimate / exact - 1) < 0.033
