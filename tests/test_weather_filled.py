"""Filled weather readings against a plain search for every row."""

import datetime
import math
import random

from crashscope.plans.us_weather import READINGS, weather_filled
from crashscope.sources.schemas import US_SCHEMA


def test_every_gap_matches_a_plain_search(spark, scratch):
    draw = random.Random(8)
    names = [f.name for f in US_SCHEMA.fields]
    texts = {"wind_direction", "weather_condition"}

    def crash(i):
        row = dict.fromkeys(names) | {"id": f"A-{i}", "state": "CO", "airport_code": draw.choice(["KBUSY"] * 6 + ["KA", " KA", None])}
        when = datetime.datetime(2020, 2, 28) + datetime.timedelta(minutes=20 * draw.randrange(400))
        row["weather_timestamp"] = draw.choice([f"{when}", f"{when}", f"{when}.750000000", "2020-02-30 10:00:00", "N/A", None]) if i % 5 == 0 else f"{when}"
        for name in READINGS:
            if draw.random() < 0.2:
                row[name] = draw.choice(["N", "é", ""]) if name in texts else draw.choice([0.5, -3.0, 71.0, math.nan])
        return row

    rows = [crash(i) for i in range(250)]
    spark.createDataFrame([tuple(row[n] for n in names) for row in rows + rows[:20]], US_SCHEMA).write.parquet(f"{scratch}/us_crashes.parquet")

    def at(row):
        try:
            return datetime.datetime.strptime((row["weather_timestamp"] or "").split(".")[0], "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None

    def filled(row):
        values, used = [], []
        for name in READINGS:
            value = row[name]
            if value is None and row["airport_code"] is not None and at(row):
                seen = [(at(r), r[name]) for r in rows if r["airport_code"] == row["airport_code"] and at(r) and at(r) <= at(row) and r[name] is not None]
                if seen:
                    latest = max(t for t, _ in seen)
                    value = min((v for t, v in seen if t == latest), key=lambda v: (v != v, v))
                    used.append(latest)
            values.append(value)
        return (row["id"], row["airport_code"], at(row), *values, min(used, default=None))

    found = [tuple(r) for r in weather_filled(spark, scratch).collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, map(filled, rows + rows[:20])))
    assert any(row[-1] for row in found)
