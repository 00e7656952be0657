import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from crashscope.llm.merkle import BLOCK, merkle_manifest

COLUMNS = ["doc_id", "source", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves):
    """The root, and for each leaf its siblings level by level as (before, after)."""
    level, steps = [(d, [i]) for i, d in enumerate(leaves)], [[] for _ in leaves]
    while len(level) > 1:
        runs = [level[i : i + 8] for i in range(0, len(level), 8)]
        for run in runs:
            for i, (_, below) in enumerate(run):
                for row in below:
                    steps[row].append(([d for d, _ in run[:i]], [d for d, _ in run[i + 1 :]]))
        level = [(digest(*[d for d, _ in run]), [row for _, below in run for row in below]) for run in runs]
    return level[0][0], steps


def expected(rows, change):
    """Rows of (id, source, text) by source: what the manifest says of each."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r))):
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: tree([leaf(*row) for row in groups[name]]) for name in names}
    root, crown = tree([trees[name][0] for name in names])
    found = []
    for name, above in zip(names, crown):
        for row, steps in zip(groups[name], trees[name][1]):
            folded = leaf(row[0], row[1], change(row[2]))
            for before, after in steps + above:
                folded = digest(*before, folded, *after)
            proof = digest(*[d for before, after in steps + above for d in before + after])
            found.append((row[0], leaf(*row), trees[name][0], root, proof, folded, folded == root))
    return found


def by_id(rows):
    return sorted(map(tuple, rows), key=lambda r: (r[0] or 0, r[1:]))


@pytest.mark.parametrize("sizes", [[1], [8], [9, 1], [1, 64, 65, 7], [BLOCK + 1, 3]])
def test_manifest_matches_plain_trees(documents, sizes):
    rows = [(100_000 * n + 7 * i % size, f"text é {i}" if i % 3 else "lower", None if n == 1 else f"s{n}")
            for n, size in enumerate(sizes) for i in range(size)]
    found = merkle_manifest(documents(rows), COLUMNS, {"text": F.lower("text")}, tree_column="source")
    plain = expected([(i, source, text) for i, text, source in rows], str.lower)
    assert by_id(found.collect()) == by_id(plain)
    assert all(r.verified for r in merkle_manifest(documents(rows), COLUMNS, tree_column="source").collect())


def test_odd_rows(documents):
    rows = [(None, "A", "s"), (None, None, "s"), (3, "a", None), (3, "a", None), (3, "B", None), (4, "", ""), (5, "x" * 300_000, "ß")]
    lower = lambda text: text and text.lower()
    found = merkle_manifest(documents(rows), COLUMNS, {"text": F.lower("text")}, tree_column="source")
    assert by_id(found.collect()) == by_id(expected([(i, source, text) for i, text, source in rows], lower))
    assert merkle_manifest(documents([]), COLUMNS, tree_column="source").collect() == []
