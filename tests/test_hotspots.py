"""Hotspot areas on a small map drawn by hand."""

from crashscope.plans.us_hotspots import hotspot_areas
from crashscope.sources.schemas import US_SCHEMA


def test_areas_follow_neighbours_of_any_shape(spark, scratch):
    busy = [(400, -1050), (401, -1049), (402, -1050), (402, -1051), (405, -1050)]
    places = [(lat / 10 + 0.05, lng / 10 + 0.05) for lat, lng in busy for _ in range(5)]
    places += [(40.35, -104.95)] * 4  # one crash short of busy, so it joins nothing
    places += [(None, -105.0), (float("nan"), -105.0), (40.0, float("inf"))]
    rows = [{"id": str(i), "state": "CO", "start_lat": lat, "start_lng": lng} for i, (lat, lng) in enumerate(places)]
    spark.createDataFrame([tuple(row.get(name) for name in US_SCHEMA.names) for row in rows], US_SCHEMA).write.parquet(
        f"{scratch}/us_crashes.parquet")
    found = hotspot_areas(spark, scratch)
    assert sorted(map(tuple, found.collect())) == [(400, -1050, 4, 20), (405, -1050, 1, 5)]
    assert [kind for _, kind in found.dtypes] == ["int", "int", "bigint", "bigint"]


def test_no_busy_cell_gives_no_area(spark, scratch):
    spark.createDataFrame([], US_SCHEMA).write.parquet(f"{scratch}/us_crashes.parquet")
    assert hotspot_areas(spark, scratch).count() == 0
