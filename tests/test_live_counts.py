"""Stored counts against a full recount after every delivery."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from crashscope.operators.live_counts import apply_delivery, live_counts


def recount(deliveries):
    rows = defaultdict(list)
    for delivery in deliveries:
        for key in {key for key, _, _ in delivery if key}:
            rows[key] = [(state, city) for k, state, city in delivery if k == key]
    keys = defaultdict(set)
    for key, held in rows.items():
        for state, city in held:
            keys["state", state].add(key)
            keys["city", city].add(key)
    return {(section, item, len(found)) for (section, item), found in keys.items() if item is not None}


def test_counts_follow_every_delivery(spark, scratch):
    draw = random.Random(2)
    sections = {"state": F.col("state"), "city": F.col("city")}
    deliveries = []
    for size in (60, 15, 0, 25):
        delivery = [(draw.choice([f"A-{draw.randrange(40)}", "A-1"]), draw.choice("XYZ"), draw.choice(["p", "q", " p", "", None])) for _ in range(size)]
        deliveries.append([*delivery, (None, "X", "p")])
        df = spark.createDataFrame(deliveries[-1], "id string, state string, city string")
        for _ in range(2):
            apply_delivery(df, f"{scratch}/live", "id", sections)
            assert set(map(tuple, live_counts(spark, f"{scratch}/live").collect())) == recount(deliveries)


def test_a_correction_can_empty_an_item_and_a_key(spark, scratch):
    sections = {"city": F.col("city")}
    for city, expected in [("Reno", [("city", "Reno", 1)]), (None, []), ("Elko", [("city", "Elko", 1)])]:
        apply_delivery(spark.createDataFrame([(1, city)], "id int, city string"), f"{scratch}/live", "id", sections)
        assert list(map(tuple, live_counts(spark, f"{scratch}/live").collect())) == expected


def test_an_unfinished_delivery_is_not_seen(spark, scratch):
    rows = lambda city: spark.createDataFrame([(1, city)], "id int, city string")
    apply_delivery(rows("Reno"), f"{scratch}/live", "id", {"city": F.col("city")})
    rows("Elko").select(F.col("id").alias("key"), F.lit("city").alias("section"), F.col("city").alias("item")).write.parquet(
        f"{scratch}/live/entries/version=000001-stopped")
    apply_delivery(rows("Ely"), f"{scratch}/live", "id", {"city": F.col("city")})
    assert [r.item for r in live_counts(spark, f"{scratch}/live").collect()] == ["Ely"]
    assert live_counts(spark, f"{scratch}/none").collect() == []
