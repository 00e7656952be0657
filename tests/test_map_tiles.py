"""Stored map tiles: any part can be read alone."""

from pyspark.sql import functions as F

from crashscope.plans.us_tiles import map_tiles, read_tiles


def test_one_zoom_and_area_reads_only_its_files(spark, scratch, sf001):
    every = map_tiles(spark, sf001, f"{scratch}/tiles")
    totals = {r["zoom"]: r["n"] for r in every.groupBy("zoom").agg(F.sum("crash_count").alias("n")).collect()}
    assert len(totals) == 15 and len(set(totals.values())) == 1
    view = read_tiles(spark, f"{scratch}/tiles", 8, 40, 60, 90, 100)
    assert sorted(view.collect()) == sorted(every.where("zoom = 8 and x between 40 and 60 and y between 90 and 100").collect()) != []
    assert all("/zoom=8/" in path for path in read_tiles(spark, f"{scratch}/tiles", 8).select(F.input_file_name()).distinct().toPandas().iloc[:, 0])
    plan = view._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(zoom" in plan and "GreaterThanOrEqual(x,40)" in plan
