"""Every query on tiny hand-made tables with degenerate content: no failures, sensible answers."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from catalog import QUERIES
from crashscope.sources.schemas import CHICAGO_SCHEMA, NYC_SCHEMA, US_SCHEMA

# Made-up crash rows for the test: junk and missing dates, NULL keys, no temperatures at all.
US_ROWS = [
    {"id": "A-1", "state": "CO", "start_time": "2020-01-05 08:00:00", "city": "Boulder",
     "description": "Crash on I-70 at exit", "weather_condition": "Light Snow", "severity": 2,
     "start_lat": 40.0, "start_lng": -105.2},
    {"id": "A-1", "state": "CO", "start_time": "2020-01-05 08:00:00", "city": "Boulder",
     "description": "Crash on I-70 at exit", "weather_condition": "Light Snow", "severity": 2,
     "start_lat": 40.0, "start_lng": -105.2},
    {"id": "A-2", "state": "CA", "start_time": "N/A", "city": None, "description": None,
     "weather_condition": None, "severity": None},
    {"id": "A-3", "state": "CA", "start_time": "", "city": "", "description": "",
     "weather_condition": "", "severity": 4, "wind_direction": "W"},
]
CHICAGO_ROWS = [
    {"crash_record_id": "c1", "crash_date": "13/45/2019 01:00:00 PM", "crash_hour": 13,
     "crash_day_of_week": 1, "crash_month": 14},
    {"crash_record_id": "c2", "crash_date": None, "crash_hour": 0, "crash_day_of_week": 7,
     "crash_month": 1},
]
NYC_ROWS = [
    {"collision_id": 1, "crash_date": "02/30/2019", "crash_time": "25:10", "borough": "BRONX"},
    {"collision_id": 2, "crash_date": None, "crash_time": None, "borough": None},
]


def _frame(spark, schema, rows):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


@pytest.fixture(scope="module")
def edge_source(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("edge"))
    _frame(spark, US_SCHEMA, US_ROWS).write.parquet(os.path.join(root, "us_crashes.parquet"))
    _frame(spark, US_SCHEMA, US_ROWS[:1]).write.parquet(os.path.join(root, "us_crash_delivery.parquet"))
    _frame(spark, CHICAGO_SCHEMA, CHICAGO_ROWS).write.parquet(os.path.join(root, "chicago_crashes.parquet"))
    _frame(spark, NYC_SCHEMA, NYC_ROWS).write.parquet(os.path.join(root, "nyc_crashes.parquet"))
    return root


@pytest.fixture(scope="module")
def empty_source(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for table, schema in [("us_crashes", US_SCHEMA), ("us_crash_delivery", US_SCHEMA),
                          ("chicago_crashes", CHICAGO_SCHEMA), ("nyc_crashes", NYC_SCHEMA)]:
        spark.createDataFrame([], schema).write.parquet(os.path.join(root, f"{table}.parquet"))
    return root


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_degenerate_tables(spark, edge_source, name):
    QUERIES[name](spark, edge_source).collect()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_empty_tables(spark, empty_source, name):
    rows = QUERIES[name](spark, empty_source).collect()
    if name in {"report_us", "report_us_full", "report_chicago", "report_nyc"}:
        shape = {r["item"]: r["value"] for r in rows if r["section"] == "shape"}
        assert shape["rows"] == 0


def test_degenerate_answers(spark, edge_source):
    from crashscope.plans import chicago, nyc, us, us_trends

    assert us_trends.top_temp_bins(spark, edge_source).collect() == []
    assert us_trends.top10_temp_bins_per_year(spark, edge_source).collect() == []
    hours = {r["hour"]: r["crash_count"] for r in us.by_hour(spark, edge_source).collect()}
    assert hours == {8: 2, None: 2}
    cities = {r["city"]: (r["crash_count"], r["rank"]) for r in us.city_ranking(spark, edge_source).collect()}
    assert cities == {"Boulder": (2, 1), "": (1, 2)}
    assert chicago.year_span(spark, edge_source).first().asDict() == {"min_year": None, "max_year": None}
    months = chicago.by_month(spark, edge_source).collect()
    assert months == []
    assert [tuple(r) for r in nyc.by_borough(spark, edge_source).collect()] == [("bronx", 1)]
    assert [tuple(r) for r in nyc.by_hour(spark, edge_source).collect()] == [(None, 1)]
    day = us.peak_day_profile(spark, edge_source).where(F.col("section") == "states").collect()
    assert [(r["day"], r["item"], r["crash_count"]) for r in day] == [
        (datetime.date(2020, 1, 5), "CO", 2)
    ]
