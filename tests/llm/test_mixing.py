from collections import Counter

from pyspark.sql import functions as F

from crashscope.llm.mixing import cheapest_flow, mix, weighted_targets


def test_flow_moves_words_of_shared_documents():
    # Source a can only be filled from the shared pattern, which b must leave for its own documents.
    flow = cheapest_flow({("a", "b"): 10, ("b",): 10}, {"a": 10, "b": 10}, 3)
    assert flow == {(("a", "b"), "a"): 10, (("b",), "b"): 10}
    # Repeats spread evenly before anything is read a third time.
    used = Counter()
    for (pattern, _), words in cheapest_flow({("a",): 5, ("a", "b"): 5}, {"a": 20, "b": 0}, 3).items():
        used[pattern] += words
    assert used == {("a",): 10, ("a", "b"): 10}


def test_targets_share_the_excess_again():
    assert weighted_targets({"a": 10, "b": 100, "c": 90}, {"a": 5, "b": 2, "c": 1}, 3) == {"a": 30.0, "b": 170 * 2 / 3, "c": 170 / 3}


def test_each_source_gives_its_words(documents):
    rows = [(i, "w " * (i % 13), "ab"[i % 2] if i % 5 else None) for i in range(300)] + [(1, None, "a"), (7, "x y", "b"), (7, "x y", "b")]
    wanted = {"a": 400, "b": 1100, None: 150}
    docs = documents(rows)
    found = mix(docs, lambda sizes: wanted).collect()
    taken = Counter()
    for r in found:
        taken[r.sources[0].source] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    assert taken == wanted and len(found) == len(rows)
    again = mix(docs.repartition(5, F.rand(1)), lambda sizes: wanted).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in found)
    assert mix(documents([]), lambda sizes: {}).collect() == []


def test_documents_of_several_sources(documents):
    docs = documents([(1, "a b c d", "x,y"), (2, "a b", "x"), (3, "a b", "")])
    found = mix(docs, lambda sizes: {"x": 2, "y": 4}, sources=F.filter(F.split("source", ","), lambda s: s != "")).collect()
    assert {r.doc_id: r.taken for r in found} == {1: 4, 2: 2, 3: 0}


def test_very_many_sources(spark):
    docs = spark.range(100_001).select(F.col("id").alias("doc_id"), F.lit("two words").alias("text"), F.col("id").cast("string").alias("source"))
    found = mix(docs, lambda sizes: {source: 3 for source in sizes})
    assert found.agg(F.count("*"), F.sum("taken")).first() == (100_001, 300_003)
