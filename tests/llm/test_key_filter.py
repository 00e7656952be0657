import pytest
from pyspark.sql import functions as F

from crashscope.llm.exact_dedup import exact_duplicates
from crashscope.llm.key_filter import key_filter, passing


@pytest.mark.parametrize("count", [0, 1, 5000])
def test_all_keys_pass_and_few_others(spark, count):
    rows = spark.range(50_000).select("id", F.xxhash64("id").alias("hash"))
    known = key_filter(rows.where(F.col("id") < count).select("hash"))
    found = {r.id for r in rows.where(known.test(F.col("hash"))).collect()}
    assert set(range(count)) <= found and len(found) <= count + 2500


def test_copies_are_found_when_no_ids_are_broadcast(spark, documents):
    rows = documents([(i, f"{i} " * 200 if i % 50 else "copy", "s") for i in range(1000)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = exact_duplicates(rows)
        assert found.where("group_size = 20").count() == 20 and found.count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_all_known_hashes_pass_and_few_others(spark):
    rows = spark.range(20000).selectExpr("id", "xxhash64(id) AS hash")
    found = {r.id for r in passing(rows, "hash", rows.where("id % 10 = 0").select("hash")).collect()}
    assert found >= set(range(0, 20000, 10))
    assert len(found) < 2000 + 18000 / 8


def test_nothing_passes_without_keys(spark):
    rows = spark.range(10).selectExpr("id", "xxhash64(id) AS hash")
    assert passing(rows, "hash", rows.where("id < 0").select("hash")).count() == 0
