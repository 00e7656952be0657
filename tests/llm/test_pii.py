import random
import re

from crashscope.llm.pii import exact_spans, holds, passes_luhn, personal_data, settled

# All addresses and numbers in this file are made up for the tests.
PLAIN = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(re.sub(r"\D", "", s)) <= 19 and passes_luhn(re.sub(r"\D", "", s))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(re.sub(r"\D", "", s)) <= 15),
]


def number(draw):
    digits = "".join(draw.choice("0123456789") for _ in range(15))
    return next(digits + d for d in "0123456789" if passes_luhn(digits + d))


def test_exact_spans_match_plain_patterns():
    draw = random.Random(10)
    parts = ["a", "b.c", "@", "x.yz", "%", ".", " ", "-", "1", "22", "255.", "256", "0.0.0.1", "+1", "(555)", "4111111111111111", "é", "\n", "٣"]
    for _ in range(4000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 14)))
        expected = [(kind, *m.span()) for kind, p, good in PLAIN for m in re.finditer(p, text) if good(m[0])]
        assert exact_spans(text) == expected, text


def test_long_runs_take_linear_time():
    assert exact_spans("1" * 300_000) == exact_spans("a" * 300_000 + "@") == []


def test_overlapping_windows_are_settled_by_votes():
    assert settled({("card", 0, 19): 2, ("phone", 5, 15): 1, ("ip", 30, 40): 1}) == [("card", 0, 19), ("ip", 30, 40)]


def test_other_written_forms_are_found(documents):
    draw = random.Random(11)
    words = lambda: " ".join(draw.choice(["the", "call", "was", "then", "from", "sent", "over", "it"]) for _ in range(12))
    phone = lambda: f"({draw.randint(200, 999)}) {draw.randint(200, 999)}-{draw.randint(1000, 9999)}"
    known = lambda i: [f"joe{i}@mail.example.com", f"10.{i % 250}.3.4", number(draw), f"+1 {phone()}"][i % 4]
    rows = [(i, f"{words()} {known(i)} {words()}", "s") for i in range(400)]
    new = [(1000 + i, f"{words()} {text} {words()}", "s") for i, text in enumerate(phone() for _ in range(40))]
    clean = [(2000 + i, f"{words()} version {i}.0 of 2024 {words()}", "s") for i in range(40)]
    found = {r.doc_id: r.spans for r in personal_data(documents(rows + new + clean + [(1, None, "s")])).collect()}
    hit = sum(any(s.kind == "phone" and not s.exact for s in found[i]) for i, _, _ in new)
    assert hit >= 24
    assert not any(found[i] for i, _, _ in clean)
    assert personal_data(documents([])).collect() == []


def test_requirements_of_each_kind():
    assert holds("email", "joe @ mail dot example") and not holds("email", "joe at home")
    assert holds("ip", "10[.]0[.]0[.]1") and not holds("ip", "10 . 0 . 0 . 999")
    assert not holds("card", "1234 5678") and holds("phone", "555 123 4567")


def test_very_long_runs_of_zeros():
    zeros = "0" * 5000
    assert [kind for kind, _, _ in exact_spans(f"{zeros}1.2.3.{zeros}255")] == ["ip"]
    assert exact_spans(f"{zeros}256.2.3.4") == []
