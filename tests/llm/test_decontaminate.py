import random

from crashscope.llm.decontaminate import contaminated


def test_items_are_found_whole_and_slightly_changed(spark, documents):
    draw = random.Random(6)
    words = [f"w{i}" for i in range(3000)]
    items = [[draw.choice(words) for _ in range(n)] for n in (60, 60, 25, 8, 3)]
    around = lambda n: [draw.choice(words) for _ in range(n)]
    changed = items[0][:30] + ["other"] + items[0][31:]
    rows = [(1, around(50) + items[0] + around(900), [0]), (2, around(9) + changed, [0]), (3, items[1][:30] + around(30), []),
            (4, around(70) + items[2] + items[3], [2, 3]), (5, around(400), []), (6, items[4], [4]), (7, around(5) + items[4], [])]
    docs = documents([(i, " ".join(text).upper() + "!!", "s") for i, text, _ in rows] + [(8, None, "s"), (9, "", "s")])
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)] + [(9, None), (10, "")], "item_id long, text string")
    expected = {i: found for i, _, found in rows} | {8: [], 9: []}
    for block in (20_000, 2):
        found = contaminated(docs, benchmark, block_items=block).collect()
        assert {r.doc_id: sorted(x.item_id for x in r["items"]) for r in found} == expected
        assert all(r.contaminated == bool(r.n_items) for r in found)
    assert contaminated(docs.limit(0), benchmark).collect() == []
    assert not any(r.contaminated for r in contaminated(docs, benchmark.limit(0)).collect())


def test_shortened_items_are_found_as_whole_documents(spark, documents):
    draw = random.Random(7)
    items = [[f"w{draw.randrange(3000)}" for _ in range(n)] for n in (60, 60, 14)]
    rows = [(1, items[0][:-1], [(0, 55 / 56)]), (2, items[0][6:-5], [(0, 45 / 56)]), (3, items[1][:48], []),
            (4, items[2][1:-1], [(2, 8 / 10)]), (5, items[1][:30] + ["other"] + items[1][31:-1], [(1, 50 / 61)]), (6, items[2][:11], [])]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = contaminated(documents([(i, " ".join(text), "s") for i, text, _ in rows]), benchmark).collect()
    assert {r.doc_id: [(x.item_id, x.similarity) for x in r["items"]] for r in found} == {i: expected for i, _, expected in rows}
