"""Crashes that follow another one, against a comparison of every pair."""

import datetime
import random
from collections import Counter

from crashscope.plans.us_secondary import _entered, secondary_crashes
from crashscope.sources.schemas import US_SCHEMA


def test_followers_match_all_pairs(spark, scratch):
    draw = random.Random(5)
    first = datetime.datetime(1969, 12, 31, 18)
    # Made-up crashes: a small dense town around the edges of map cells, over hours around the start of 1970.
    rows = [(f"A-{draw.randrange(250)}", draw.choice(["CO", "CA", None]), round(40 + draw.randrange(-12, 12) / 250, 4), round(-0.1 + draw.randrange(-12, 12) / 250, 4),
             str(first + datetime.timedelta(minutes=30 * draw.randrange(60)))) for _ in range(500)]
    rows += rows[:20] + [("B-1", "NV", 10.0, 10.0, "2020-01-01 05:59:59.999999"), ("B-2", "NV", 10.01, 10.0, "2020-01-01 06:59:59.999999"),
                         ("B-3", "NV", 10.0, 10.0, "2020-01-01 08:00:00"), (None, "NV", 10.0, 10.0, "2020-01-01 08:30:00"), ("B-4", "NV", None, 10.0, "2020-01-01 08:30:00"),
                         ("B-5", "NV", 10.0, 10.0, None), ("B-6", "NV", float("nan"), 10.0, "2020-01-01 08:30:00")]
    fields = ("id", "state", "start_lat", "start_lng", "start_time")
    spark.createDataFrame([tuple(dict(zip(fields, row)).get(name) for name in US_SCHEMA.names) for row in rows], US_SCHEMA).write.parquet(f"{scratch}/us_crashes.parquet")

    crashes = [(*row[:4], datetime.datetime.fromisoformat(row[4])) for row in rows if None not in row[2:]]
    hour, none = datetime.timedelta(hours=1), datetime.timedelta()
    follows = lambda a, b: none < a[4] - b[4] <= hour and abs(a[2] - b[2]) <= 0.01 and abs(a[3] - b[3]) <= 0.01 and None not in (a[0], b[0]) and a[0] != b[0]
    followers = Counter(a[1] for a in crashes if any(follows(a, b) for b in crashes))
    expected = {(state, n, followers[state]) for state, n in Counter(a[1] for a in crashes).items()}
    assert {tuple(row) for row in secondary_crashes(spark, scratch).collect()} == expected
    assert followers["CO"] > 50 and followers["NV"] == 1


def test_few_crashes_are_entered_twice(spark):
    draw = random.Random(6)
    crashes = [(draw.uniform(30, 45), draw.uniform(-120, -70), draw.randrange(10**9)) for _ in range(2000)]
    entered = _entered(spark.createDataFrame(crashes, "lat double, lng double, since long"), 0.01, 3600)
    assert 2000 < entered.count() < 2 * 2000
