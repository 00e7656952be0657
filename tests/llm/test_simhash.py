import random

import xxhash
from pyspark.sql import functions as F

from crashscope.llm.common import shared_buckets
from crashscope.llm.simhash import block_masks, close_groups, fingerprint, near_duplicates
from crashscope.operators import connected_components


def plain_fingerprint(text, width):
    words = text.split()
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def grouped(items, linked):
    root = {i: i for i in items}
    for a in items:
        for b in items:
            if a < b and linked(a, b) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


def test_fingerprint_is_the_majority_of_shingle_hashes():
    draw = random.Random(2)
    for length in (0, 1, 3, 4, 5, 300):
        text = " ".join(draw.choice("abcdefgh") for _ in range(length))
        assert fingerprint(text.upper().encode(), 4) % (1 << 64) == plain_fingerprint(text, 4)


def test_masks_select_every_close_pair():
    draw = random.Random(3)
    masks = block_masks(4, 7)
    for _ in range(500):
        flipped = sum(1 << b for b in draw.sample(range(64), 4))
        assert any(flipped & m % (1 << 64) == 0 for m in masks)


def test_close_groups_match_all_pairs(spark):
    draw = random.Random(4)
    prints = {0, -1}
    for _ in range(12):
        now = draw.getrandbits(64) - (1 << 63)
        for _ in range(draw.randint(1, 40)):  # chains whose ends are far apart, and crowds
            prints.add(now)
            for b in draw.sample(range(63), draw.randint(1, 5)):
                now ^= 1 << b
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = {r.node: r.root for r in close_groups(table, 4, 7).collect()}
    expected = grouped(sorted(prints), lambda a, b: bin((a ^ b) % (1 << 64)).count("1") <= 4)
    assert {p: found.get(p, p) for p in prints} == expected


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(201), 0), 500: 500, 501: 500}


def test_documents_with_odd_rows(documents):
    rows = [(5, None, "s"), (3, "", "s"), (9, " \n", "s"), (8, "one two three four five", "s"), (2, "ONE two\tthree four five", "s"), (8, "one two three four five", "s"), (None, "else", "s")]
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(documents(rows)).collect())
    assert found == [(0, 0), (2, 2), (3, 3), (5, 3), (8, 2), (8, 2), (9, 3)]
    assert near_duplicates(documents([])).collect() == []


def test_buckets_of_candidates_are_never_broadcast(spark):
    keyed = spark.range(9).select(F.col("id").alias("node"), F.explode(F.array(F.col("id") % 4, F.col("id") + 10)).alias("bucket"))
    found = shared_buckets(keyed, "node")
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.bucket, r.node, r.least) for r in found.collect()) == sorted((i % 4, i, i % 4) for i in range(9))
