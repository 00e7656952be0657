"""The fitted odds against the conditions that only the best coefficients meet."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from crashscope.plans.us_severity import ROAD_FEATURES, severity_factors
from crashscope.sources.schemas import US_SCHEMA


def test_odds_are_those_of_the_best_fit(spark, scratch):
    draw = random.Random(1)
    names = [f.name for f in US_SCHEMA.fields]
    rows = []
    for i in range(600):
        row = dict.fromkeys(names) | {"id": f"A-{i}", "state": "CO", "severity": draw.choice([1, 2, 2, 3, 4, None])}
        row["start_time"] = draw.choice([f"2020-01-01 {draw.choice([0, 7, 17]):02d}:00:00", "N/A"])
        row["weather_condition"] = draw.choice(["Snow", "Fair", "fair", "", None]) if i else "Once"
        for feature in ROAD_FEATURES[:-1]:
            row[feature] = draw.choice([True, False, None])
        if row["junction"] and draw.random() < 0.6:
            row["severity"] = 4
        rows.append(row)
    rows[0]["severity"] = 4
    spark.createDataFrame([tuple(row[n] for n in names) for row in rows], US_SCHEMA).write.parquet(f"{scratch}/us_crashes.parquet")
    found = {(r.factor, r.value): (r.crash_count, math.log(r.odds_ratio)) for r in severity_factors(spark, scratch).collect()}

    def indicators(row):
        hour = [("hour", str(int(row["start_time"][11:13])))] if row["start_time"] != "N/A" else []
        weather = [("weather_condition", row["weather_condition"])] if row["weather_condition"] is not None else []
        return [(f, "true") for f in ROAD_FEATURES if row[f]] + weather + hour

    cases = [(indicators(row), row["severity"] >= 3) for row in rows if row["severity"]]
    counts = {factor: sum(factor in having for having, _ in cases) for factor in found}
    assert counts == {factor: n for factor, (n, _) in found.items()}
    assert set(found) == {(f, "true") for f in ROAD_FEATURES} | {factor for having, _ in cases for factor in having}

    # The loss is strictly convex, so the coefficients are right if the slope is 0. The intercept isn't
    # reported: it is where its own slope is 0.
    odds = np.array([sum(found[factor][1] for factor in having) for having, _ in cases])
    severe = np.array([hit for _, hit in cases], float)
    low, high = -20.0, 20.0
    for _ in range(200):
        intercept = (low + high) / 2
        slope = (1 / (1 + np.exp(-intercept - odds)) - severe).sum() + intercept
        low, high = (low, intercept) if slope > 0 else (intercept, high)
    left = 1 / (1 + np.exp(-intercept - odds)) - severe
    for factor, (_, coefficient) in found.items():
        assert abs(sum(l for l, (having, _) in zip(left, cases) if factor in having) + coefficient) < 1e-6


def test_no_crashes_leave_the_odds_even(spark, scratch):
    spark.createDataFrame([], US_SCHEMA).write.parquet(f"{scratch}/us_crashes.parquet")
    found = severity_factors(spark, scratch)
    assert found.where(F.col("crash_count") == 0).count() == found.where(F.col("odds_ratio") == 1.0).count() == 13
