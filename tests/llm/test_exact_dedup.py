import hashlib
from collections import defaultdict

import numpy as np
import pytest

from crashscope.llm.exact_dedup import exact_duplicates, golomb_decode, golomb_encode


@pytest.mark.parametrize("shift", [0, 3, 17])
def test_golomb_codes_come_back(shift):
    values = np.unique(np.random.default_rng(1).integers(0, 1 << (shift + 8), 300).astype(np.uint64))
    assert (golomb_decode(golomb_encode(values, shift), len(values), shift) == values).all()


def test_groups_match_a_dictionary(documents):
    texts = ["", None, "One two", "one TWO", "É", "é", "x" * 50_000, "X" * 50_000] + [f"text {i % 97}" for i in range(400)]
    rows = [(i, text, "s") for i, text in enumerate(texts)] + [(400, "text 4", "s")]
    groups = defaultdict(list)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for i, text, _ in rows:
        groups[(text or "").translate(lower)].append(i)
    expected = sorted((i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                      for text, ids in groups.items() for i in ids)
    assert sorted(map(tuple, exact_duplicates(documents(rows)).collect())) == expected


def test_null_ids_and_empty_table(documents):
    found = exact_duplicates(documents([(None, "a", "s"), (3, "A", "s"), (None, "b", "s")])).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.kept) for r in found) == [(0, 0, True), (0, 3, False), (3, 3, True)]
    assert exact_duplicates(documents([])).collect() == []
