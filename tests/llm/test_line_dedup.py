import random

from pyspark.sql import functions as F

from crashscope.llm.line_dedup import _agreeing, _lowest, unique_lines
from crashscope.operators import kept
from tests.llm.test_simhash import grouped


def shingles(line, width=8):
    return {line[i : i + width] for i in range(max(1, len(line) - width + 1))}


def similar(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) >= 0.8 * len(a | b)


def test_lines_match_all_pairs(documents):
    draw = random.Random(5)
    base = ["".join(draw.choice("abcdefgh ijklm é") for _ in range(draw.randint(20, 300))) for _ in range(25)]
    texts = []
    for _ in range(60):
        lines = []
        for _ in range(draw.randint(1, 6)):
            line = list(draw.choice(base))
            if draw.random() < 0.4:
                line[draw.randrange(len(line))] = "#"
            lines.append("".join(line) if draw.random() < 0.9 else "")
        texts.append("\n".join(lines))
    rows = [(i, text, "s") for i, text in enumerate(texts)]
    places = [(i, n, line.strip(" ").lower()) for i, text, _ in rows for n, line in enumerate(text.split("\n")) if line.strip(" ")]
    root = grouped(sorted({line for _, _, line in places}), similar)
    first = {}
    for i, n, line in places:
        first.setdefault(root[line], (i, n))
    gone = {(i, n) for i, n, line in places if first[root[line]] != (i, n)}
    expected = {i: "\n".join(line for n, line in enumerate(text.split("\n")) if (i, n) not in gone) for i, text, _ in rows}
    assert gone
    assert {r.doc_id: r.text for r in unique_lines(documents(rows), rows=1, bands=12).collect()} == expected


def test_odd_rows(documents):
    rows = [(2, "a\n\na\nb", "s"), (1, "B ", "s"), (3, None, "s"), (4, "", "s"), (5, "new", "s"), (5, "new", "s")]
    found = sorted((r.doc_id, r.text or "-", r.n_lines, r.n_removed) for r in unique_lines(documents(rows)).collect())
    assert found == [(1, "B ", 1, 0), (2, "a\n", 4, 2), (3, "-", 0, 0), (4, "-", 1, 0), (5, "new", 1, 0), (5, "new", 1, 0)]
    assert unique_lines(documents([])).collect() == []


def test_one_changed_character_leaves_a_line_of_ninety_similar(documents):
    draw = random.Random(6)
    line = "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(90))
    rows = [(1, line, "s"), (2, line[:45] + "#" + line[46:], "s")]
    assert {r.doc_id: r.n_removed for r in unique_lines(documents(rows)).collect()} == {1: 0, 2: 1}


def test_short_similar_lines_are_found_as_often_as_promised(documents):
    draw = random.Random(7)
    letters = "abcdefghijklmnopqrstuvwxyz0123456789"
    # 8 of 10 and 32 of 40 shingles in common
    lines = ["".join(draw.choice(letters) for _ in range(length)) for length in (17, 47) for _ in range(3000)]
    rows = [(i, f"{line}\n{line[: -2 if len(line) == 17 else -8]}", "s") for i, line in enumerate(lines)]
    found = [r.doc_id for r in unique_lines(documents(rows)).where("n_removed = 1").collect()]
    assert sum(i < 3000 for i in found) >= 2975
    assert sum(i >= 3000 for i in found) >= 2975


def test_different_texts_that_share_an_id_keep_their_lines(documents):
    rows = [(7, "repeated line\nonly here", "s"), (7, "a text of its own", "s"), (None, "repeated line", "s"), (None, "no id either\nrepeated line", "s"), (8, "repeated line\nlast", "s")]
    found = sorted(r.text for r in unique_lines(documents(rows)).collect())
    assert found == ["a text of its own", "last", "no id either", "only here", "repeated line"]


def test_minhash_values_agree_as_often_as_lines_are_similar(spark):
    draw = random.Random(8)
    text = lambda length: "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(length))
    # 300 pairs with 60 of 100 shingles in common: 60 in 67 characters, and 20 of its own in each line
    rows = []
    for i in range(300):
        common = text(67)
        rows += [(f"a{i}", common + text(20)), (f"b{i}", common + text(20))]
    found = {r.node: r[1:] for r in _lowest(spark.createDataFrame(rows, "node string, line string"), 8, 12).collect()}
    agreeing = [sum(found[f"a{i}"][v] == found[f"b{i}"][v] for i in range(300)) / 300 for v in range(12)]
    assert all(0.48 < share < 0.72 for share in agreeing)
    assert 0.56 < sum(agreeing) / 12 < 0.64


def test_agreeing_groups_of_bits(spark):
    pairs = [(0x123456789ABC, 0x123456789ABC), (0x123456789ABC, 0x023456789ABD), (0, 0x111111111111)]
    counts = spark.createDataFrame(pairs, "a long, b long").select("a", "b", _agreeing(F.col("a"), F.col("b"), 12).alias("n"))
    assert [r.n for r in counts.collect()] == [12, 10, 0]


def test_only_texts_of_promising_pairs_are_stored(spark, documents, monkeypatch):
    stored = {}

    def counted(df, label):
        table = kept(df, label)
        stored.setdefault(label, []).append(table.count())
        return table

    monkeypatch.setattr("crashscope.llm.line_dedup.kept", counted)
    draw = random.Random(9)
    # Lines of a bucket that have little else in common, and one near copy.
    lines = ["".join(draw.choice("abcdefgh") for _ in range(200)) for _ in range(400)]
    rows = [(i, line, "s") for i, line in enumerate([*lines, lines[0][:-1] + "#"])]
    assert sum(r.n_removed for r in unique_lines(documents(rows)).collect()) == 1
    assert stored["texts"][0] <= 40


def test_lines_that_share_a_passage_are_not_compared_pair_by_pair(spark, documents, monkeypatch):
    stored = {}

    def counted(df, label):
        table = kept(df, label)
        stored.setdefault(label, []).append(table.count())
        return table

    monkeypatch.setattr("crashscope.llm.line_dedup.kept", counted)
    draw = random.Random(10)
    text = lambda length: "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(length))
    # Any two lines have about half of their shingles in common, except for one near copy.
    passage = text(300)
    lines = [text(120) + passage for _ in range(300)]
    rows = [(i, line, "s") for i, line in enumerate([*lines, lines[5][:-1] + "#"])]
    assert [r.doc_id for r in unique_lines(documents(rows)).where("n_removed > 0").collect()] == [300]
    assert sum(stored["pairs"]) <= 300
