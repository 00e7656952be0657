"""Linked crashes against going through all pairs in order."""

import random

import pytest
from pyspark.sql import functions as F

from crashscope.operators import numbered
from crashscope.operators.matching import match_closest
from crashscope.plans.crash_register import _close_points, crash_register
from crashscope.sources.schemas import CHICAGO_SCHEMA, NYC_SCHEMA, US_SCHEMA


def one_by_one(pairs):
    left, right, links = set(), set(), set()
    for distance, a, b in sorted(pairs):
        if a not in left and b not in right:
            left.add(a)
            right.add(b)
            links.add((a, b, distance))
    return links


@pytest.mark.parametrize("seed", range(4))
def test_matching_in_rounds_equals_taking_pairs_in_order(spark, seed):
    draw = random.Random(seed)
    ids = list(range(100))
    draw.shuffle(ids)
    groups = {f"{side}{i}": [ids.pop() for _ in range(draw.choice([1, 1, 2, 7]))] for side in "lr" for i in range(9)}
    close = {(a, b): draw.randrange(6) for a in groups for b in groups if a[0] == "l" and b[0] == "r" and draw.random() < 0.4}
    members = spark.createDataFrame([(spot, i) for spot, held in groups.items() for i in held], "spot string, id int")
    pairs = spark.createDataFrame([(*spots, d) for spots, d in close.items()], "left string, right string, distance int")
    found = match_closest(pairs, numbered(members, "spot", ["id"]))
    assert set(map(tuple, found.collect())) == one_by_one([(d, a, b) for (l, r), d in close.items() for a in groups[l] for b in groups[r]])


def write(spark, folder, table, schema, rows):
    names = [f.name for f in schema.fields]
    spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], schema).write.parquet(f"{folder}/{table}.parquet")


def test_register_matches_all_pairs(spark, scratch):
    draw = random.Random(9)
    reports = []
    for i in range(150):
        minute, lat, lng = draw.choice([draw.randrange(600), 61]), draw.choice([41.8, 41.8 + draw.randrange(12) / 1000, 0.0, None]), -87.6 - draw.randrange(3) / 1000
        reports.append((draw.choice(["us", "chicago", "nyc"]), str(1000 + i), minute, lat, lng))
    clock = lambda m: f"{m // 60:02d}:{m % 60:02d}"
    us = [{"id": i, "state": "IL", "start_time": f"2020-05-01 {clock(m)}:00", "start_lat": lat, "start_lng": lng} for s, i, m, lat, lng in reports if s == "us"]
    write(spark, scratch, "us_crashes", US_SCHEMA, us + us[:9])
    write(spark, scratch, "us_crash_delivery", US_SCHEMA, [])
    write(spark, scratch, "chicago_crashes", CHICAGO_SCHEMA, [
        {"crash_record_id": i, "crash_date": f"05/01/2020 {m // 60 % 12 or 12:02d}:{m % 60:02d}:00 {'AM' if m < 720 else 'PM'}", "latitude": lat, "longitude": lng}
        for s, i, m, lat, lng in reports if s == "chicago"])
    write(spark, scratch, "nyc_crashes", NYC_SCHEMA, [
        {"collision_id": int(i), "crash_date": "5/1/2020", "crash_time": clock(m), "latitude": lat, "longitude": lng, "on_street_name": i}
        for s, i, m, lat, lng in reports if s == "nyc"])

    pairs = [((60 * abs(m - n), abs(lat - y) + abs(lng - x)), i, (city, j))
             for s, i, m, lat, lng in reports if s == "us" and lat for city, j, n, y, x in reports if city != "us" and y
             if abs(m - n) <= 30 and abs(lat - y) <= 0.005 and abs(lng - x) <= 0.005]
    links = one_by_one(pairs)
    linked = {("us", i) for i, _, _ in links} | {city for _, city, _ in links}
    expected = {(i, *city, *distance) for i, city, distance in links} | {
        (i, None, None, None, None) if s == "us" else (None, s, i, None, None) for s, i, *_ in reports if (s, i) not in linked}
    found = [tuple(r) for r in crash_register(spark, scratch).collect()]
    assert links and len(found) == len(expected) and set(found) == expected


def test_close_points_are_found_across_cells_and_never_broadcast(spark):
    draw = random.Random(4)
    us, city = [[(draw.randrange(-9000, 9000), draw.randrange(-40, 40) / 1000, draw.randrange(-40, 40) / 1000) for _ in range(300)] for _ in range(2)]
    tables = [spark.createDataFrame(sorted(set(rows)), "at long, lat double, lng double").withColumn("at", F.col("at").cast("decimal(20,6)")) for rows in (us, city)]
    found = _close_points(*tables, 1800, 0.005)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    expected = {(*a, *b) for a in us for b in city if abs(a[0] - b[0]) <= 1800 and abs(a[1] - b[1]) <= 0.005 and abs(a[2] - b[2]) <= 0.005}
    rows = [(int(r.at), r.lat, r.lng, int(r.city_at), r.city_lat, r.city_lng) for r in found.collect()]
    assert expected and len(rows) == len(expected) and set(rows) == expected
