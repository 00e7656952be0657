import random

from corpus_pipeline import benchmark_free, exact_copies, near_copies


def test_stages_with_missing_and_repeated_ids(spark, documents, scratch):
    draw = random.Random(11)
    a, b, c, d, item = [" ".join(f"w{draw.randrange(3000)}" for _ in range(400)) for _ in range(5)]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = lambda stage, rows: sorted(((r.doc_id or 0, r.text) for r in stage(spark, documents([(*r, "s") for r in rows]), scratch).collect()))

    rows = [(None, a), (None, a), (None, a.upper()), (1, b), (2, b), (1, c), (3, d), (3, d), (None, d)]
    assert left(exact_copies, rows) == sorted([(0, a), (2, b), (1, c), (3, d)])
    near = a + " end"
    assert len(left(near_copies, [(None, a), (None, near), (5, b), (5, c)])) == 3
    assert left(benchmark_free, [(None, item), (None, a), (5, item), (5, b)]) == sorted([(0, a), (5, b)])
