import hashlib
import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from crashscope.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, first string"


def plain_trie(rows, base, head):
    """Every node of the trie of rebuilt conversations, from the rebuilt texts themselves."""
    turns = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        turns[conv].append((role or "", text or ""))
    rebuilt = {c: tuple(turns.get(base(c), [])[: head(c)] + own[head(c) :]) for c, own in turns.items()}
    members = defaultdict(list)
    for conv, path in sorted(rebuilt.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = {path: [p for p in members if len(p) == len(path) + 1 and p[:-1] == path] for path in members}

    def below(path):
        return [path] + [p for child in children[path] for p in below(child)]

    found = []
    for path, convs in members.items():
        under = below(path)
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in under if p)
        ends = ",".join(str(c) for c in convs if rebuilt[c] == path)
        found.append((convs[0], len(path), members[path[:-1]][0] if path else None, len(convs), len(children[path]),
                      sum(not children[p] for p in under), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def trie(spark, rows, *rule):
    df = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    return sorted(map(tuple, conversation_trie(df, *rule).collect()), key=str)


def test_rebuilt_conversations_match_their_texts(spark):
    # Invented chat turns.
    draw = random.Random(4)
    rows = []
    for conv in draw.sample(range(60), 45):
        size = draw.choice([1, 2, 3, 5, 8])
        rows += [(conv, turn if turn or conv % 3 else None, draw.choice(["user", "bot", None]), draw.choice(["", None, "hé", "hello", "x" * conv])) for turn in range(size)]
    draw.shuffle(rows)
    base, size = lambda c: c - c % 10, lambda c: zlib.crc32(str(c).encode()) % 6
    head = lambda c: F.crc32(c.cast("string").cast("binary")) % 6
    assert trie(spark, rows, base, head) == plain_trie(rows, base, size)
    assert trie(spark, rows) == plain_trie(rows, lambda c: c, lambda c: 0)


def test_repeated_turns_missing_ids_and_empty_table(spark):
    rows = [(1, 0, "u", "a"), (1, 0, "u", "a"), (2, 0, "u", "a"), (2, None, "u", "a"), (3, 1, "u", "b" * 200_000)]
    assert trie(spark, [*rows, (None, 0, "u", "lost")]) == plain_trie(rows, lambda c: c, lambda c: 0)
    assert trie(spark, []) == []
