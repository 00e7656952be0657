"""The search for nearest places against a comparison with every known one."""

import random

from crashscope.operators.nearest import _first_bounds, nearest_known


def test_nearest_matches_all_distances(spark):
    draw = random.Random(11)
    # Made-up positions: a dense town on a coarse grid (many ties), far outliers and places off the map.
    town = lambda: (40 + draw.randrange(60) / 128, -74 + draw.randrange(60) / 128)
    far = [(89.5, 179.0), (-40.7, 73.9), (40.7, -201.3), (1e7, -1e7), (40.0, -74.0)]
    known = [(*town(), i, f"b{i % 5}") for i in range(300)] + [(*spot, 1000 - i, "far") for i, spot in enumerate(far[1:4])]
    places = [(*(town() if i % 3 else (40 + draw.random(), -74 + draw.random())),) for i in range(300)] + far
    found = nearest_known(spark.createDataFrame(places, "lat double, lng double"),
                          spark.createDataFrame(known, "lat double, lng double, id long, value string"), 0.575).collect()

    def nearest(lat, lng):
        return min((((lat - a) * (lat - a) + 0.575 * ((lng - b) * (lng - b))), i, value) for a, b, i, value in known)[1:]

    assert sorted(map(tuple, found)) == sorted({(*place, *nearest(*place)) for place in places})


def test_nothing_known(spark):
    places = spark.createDataFrame([(40.0, -74.0)], "lat double, lng double")
    assert nearest_known(places, spark.createDataFrame([], "lat double, lng double, id long, value string"), 1.0).collect() == []


def test_the_search_starts_from_a_known_place_nearby(spark):
    spots = spark.createDataFrame([(40 + i / 64, -74 + j / 64) for i in range(32) for j in range(32)], "lat double, lng double")
    places = spark.createDataFrame([(40.001 + i / 64, -73.999 + i / 64) for i in range(32)] + [(-80.0, 10.0)], "lat double, lng double")
    bounds = sorted(r.near for r in _first_bounds(places, spots, 1.0).collect())
    assert len(bounds) == 33 and bounds[-1] == float("inf")
    assert all(1.9e-6 < near < 2 / 32**2 for near in bounds[:-1])
