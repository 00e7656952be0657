"""Physical plans: no Python evaluation, filters and pruning reach the scan, reports read once."""

import pytest

from catalog import QUERIES
from crashscope.plans import reports, us, us_secondary, us_trends

PLAIN = [n for n in QUERIES if n not in {
    "store_us_by_year", "append_missing_years", "read_stored_years", "refresh_stored_years",
    "report_us_yearly",
}]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN)
def test_no_python_evaluation(spark, sf0001, name):
    plan = _plan(QUERIES[name](spark, sf0001))
    for node in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]:
        assert node not in plan, name


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(us.co_weather(spark, sf0001))
    assert "PushedFilters: [IsNotNull(state), EqualTo(state,CO)" in plan
    assert "ReadSchema: struct<state:string,weather_condition:string>" in plan


def test_report_reads_the_source_once(spark, sf0001):
    report = reports.report_us(spark, sf0001, full=True)
    assert "FileScan" not in _plan(report)


def test_crashes_entered_in_many_cells_are_not_broadcast(spark, sf0001):
    assert "Broadcast" not in _plan(us_secondary.secondary_crashes(spark, sf0001))


def test_top_key_selection_is_broadcast(spark, sf0001):
    plan = _plan(us_trends.weather_trend(spark, sf0001))
    assert "BroadcastExchange" in plan or "BroadcastHashJoin" in plan


def test_full_report_sections_equal_their_queries(spark, sf0001):
    from pyspark.sql import functions as F

    report = reports.report_us(spark, sf0001, full=True)

    def section(name):
        rows = report.where(F.col("section") == name).select("grp", "item", "value").collect()
        return sorted((tuple(r) for r in rows), key=str)

    def as_rows(df, item, grp=None):
        rows = df.collect()
        return sorted(((None if grp is None else str(r[grp]), None if r[item] is None else str(r[item]),
                        r["crash_count"]) for r in rows), key=str)

    assert section("us_top_weather") == as_rows(us.top_weather(spark, sf0001), "weather_condition")
    assert section("us_co_wind") == as_rows(us.co_wind(spark, sf0001), "wind_direction")
    assert section("us_co_i70_weather") == as_rows(us.co_i70_weather(spark, sf0001), "weather_condition")
    assert section("us_top_interstates_snow") == as_rows(us.top_interstates_snow(spark, sf0001), "interstate")
    by_weather = us.top_states_by_weather(spark, sf0001)
    for name in ["heavy_rain", "snow", "mostly_cloudy", "fair"]:
        expected = as_rows(by_weather.where(F.col("weather_filter") == name), "state")
        assert section(f"us_states_{name}") == expected, name
    on_route = us.top_states_on_route(spark, sf0001)
    for route in us.ROUTES:
        expected = as_rows(on_route.where(F.col("route") == route), "state")
        assert section(f"us_states_{route.replace('-', '').lower()}") == expected, route
    snow = us.top_states_on_route_snow(spark, sf0001)
    for route in us.SNOW_ROUTES:
        expected = as_rows(snow.where(F.col("route") == route), "state")
        assert section(f"us_states_{route.replace('-', '').lower()}_snow") == expected, route
    severity = as_rows(us.top_states_per_severity(spark, sf0001), "state", grp="severity")
    assert section("us_top_states_per_severity") == severity
