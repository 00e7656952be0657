"""Personal data in documents: exact forms, and more that a trained character tagger recognises."""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashscope.llm.common import field
from crashscope.llm.tagger import Tagger, codes

KINDS = ["email", "ip", "card", "phone"]
LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: An address can only start where a run of digits does, so the pattern needn't try within one.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: What may be personal data that no exact pattern knows.
UNSURE = re.compile(r"@|[0-9](?:\W{0,3}[0-9]){6}")
#: Every kind needs a digit or an at sign.
SIGN = re.compile(r"[0-9@]")
WIDTH, STRIDE = 128, 64
TRAINED_WIDTH = 72


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(d - 9 * (d > 9) for d in doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(re.findall("[0-9]", text))


def holds(kind: str, text: str) -> bool:
    """Whether a text has what its kind requires, however it is written."""
    digits = _digits(text)
    if kind == "email":
        return bool(re.search(r"[A-Za-z0-9]\s*@\s*[A-Za-z0-9-]+\W+(?:dot\W+)?[A-Za-z]", text))
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p) < 4 and int(p) <= 255 for p in parts)
    return 13 <= len(digits) <= 19 and passes_luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses, one for each at sign that has a local part and a domain."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and LOCAL.match(text, start - 1):
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            found.append((start, end := domain.end()))
        at = text.find("@", max(at + 1, end))
    return found


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the exact forms, leftmost and without overlap within a kind."""
    spans = [("email", start, end) for start, end in emails(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m[0].split("."))]
    spans += [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    return spans + [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]


def rewritten(kind: str, text: str, rng: np.random.Generator) -> str:
    """The same datum in a form that the exact patterns miss."""
    if kind == "email":
        at, dot = [(" @ ", "."), ("@", " . "), (" @ ", " dot "), ("@", "[.]")][rng.integers(4)]
        return text.replace("@", at).replace(".", dot) if dot != "." else text.replace("@", at)
    if kind == "ip":
        return text.replace(".", [" . ", "[.]", " dot "][rng.integers(3)])
    digits, mark = _digits(text), ["." , "/", "_"][rng.integers(3)]
    if kind == "card":
        return mark.join(digits[i : i + 4] for i in range(0, len(digits), 4))
    return [f"({digits[-10:-7]}) {digits[-7:-4]}-{digits[-4:]}", f"{digits[-10:-7]}{mark}{digits[-7:-4]}{mark}{digits[-4:]}",
            f"00{digits[:-10]} {digits[-10:-7]} {digits[-7:]}"][rng.integers(3)]


def _blanked(text: str) -> str:
    for _, start, end in exact_spans(text):
        text = text[:start] + "x" * (end - start) + text[end:]
    return text


def training_windows(texts: list[str], seed: int, copies: int = 6) -> tuple[np.ndarray, np.ndarray]:
    """Windows of character codes with tags (0 none, then ``KINDS``) from texts with exact spans.

    Each text comes several times, with some of its spans rewritten and cut at different places. Texts
    with more that may be personal data are left out, since it would count as none.
    """
    rng = np.random.default_rng(seed)
    windows, tags = [], []
    for text in [text for text in texts if not UNSURE.search(_blanked(text))] * copies:
        out, marks, last = [], [], 0
        for kind, start, end in sorted(exact_spans(text), key=lambda s: s[1]):
            if start >= last:
                datum = rewritten(kind, text[start:end], rng) if rng.random() < 0.5 else text[start:end]
                out += [text[last:start], datum]
                marks += [0] * (start - last) + [KINDS.index(kind) + 1] * len(datum)
                last = end
        out.append(text[last:])
        marks += [0] * (len(text) - last)
        x, y = codes("".join(out)), np.array(marks, np.int64)
        start = rng.integers(0, max(1, len(x) - TRAINED_WIDTH + 1))
        x, y = x[start : start + TRAINED_WIDTH], y[start : start + TRAINED_WIDTH]
        windows.append(np.pad(x, (0, TRAINED_WIDTH - len(x))))
        tags.append(np.pad(y, (0, TRAINED_WIDTH - len(y))))
    return np.array(windows), np.array(tags)


def train(docs: DataFrame, text_column: str, sample: int, steps: int, seed: int) -> Tagger | None:
    """A tagger trained on the surroundings of the first digit or at sign of ``sample`` texts, drawn by a hash."""
    place = F.regexp_instr(text_column, F.lit("[0-9@]"))
    around = F.substring(F.col(text_column), F.greatest(F.lit(1), place - 60), F.lit(160))
    found = docs.where(F.col(text_column).rlike("[0-9@]")).select(around.alias("around"))
    texts = sorted(row[0] for row in found.orderBy(F.xxhash64("around"), "around").limit(sample).collect())
    windows, tags = training_windows(texts, seed)
    return Tagger(len(KINDS) + 1, seed=seed).fit(windows, tags, steps, batch=48, seed=seed) if len(windows) else None


def settled(spans: dict) -> list[tuple[str, int, int]]:
    """Of overlapping spans from several windows, those without overlap that have the most votes.

    ``spans`` gives the votes of each ``(kind, start, end)``; a vote counts by the span's length.
    """
    ordered = sorted(spans, key=lambda s: (s[2], s[1], s[0]))
    ends = [s[2] for s in ordered]
    best = [(0, None, 0)]
    for i, span in enumerate(ordered):
        before = int(np.searchsorted(ends[:i], span[1], "right"))
        score = best[before][0] + spans[span] * (span[2] - span[1])
        best.append((score, span, before) if score > best[i][0] else (best[i][0], None, i))
    chosen, at = [], len(ordered)
    while at:
        _, span, at = best[at]
        chosen += [span] if span else []
    return chosen[::-1]


def tagged_spans(texts: list[str], tagger: Tagger, batch: int = 256) -> list[list[tuple[str, int, int]]]:
    """The tagger's spans in each text, reconciled over windows that overlap by half.

    Only windows with a digit or an at sign are decoded, since no kind does without.
    """
    windows, places = [], []
    for number, text in enumerate(texts):
        signs = {m.start() // STRIDE for m in SIGN.finditer(text)}
        if signs:
            x = codes(text)
            for start in sorted({max(0, s - back) * STRIDE for s in signs for back in (0, 1)}):
                windows.append(np.pad(x[start : start + WIDTH], (0, max(0, start + WIDTH - len(x)))))
                places.append((number, start))
    votes: list[dict] = [{} for _ in texts]
    for first in range(0, len(windows), batch):
        for (number, start), tags in zip(places[first : first + batch], tagger.decode(np.array(windows[first : first + batch]))):
            edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
            for a, b in zip(edges, edges[1:]):
                cut = a == 0 < start or b == WIDTH < len(texts[number]) - start
                if tags[a] and not cut:
                    span = (KINDS[tags[a] - 1], start + int(a), min(start + int(b), len(texts[number])))
                    votes[number][span] = votes[number].get(span, 0) + 1
    return [settled(spans) for spans in votes]


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  sample: int = 1500, steps: int = 250, seed: int = 0) -> DataFrame:
    """``(id_column, spans)`` for every row of ``docs``, spans by start.

    A span has a ``kind`` (email, ip, card or phone), its ``start`` and ``end`` in code points (end
    exclusive) and ``exact``. Exact spans have the usual written form and valid numbers. The others come
    from a bidirectional LSTM with CRF transitions that learns from the exact spans of at most ``sample``
    documents, some of them rewritten, and so finds forms that no pattern lists. Such a span overlaps no
    exact one, and must hold what its kind requires, such as a valid card number.

    A null or empty text has no spans. Without any exact span nearby to learn from, only exact spans are found.
    Repeated rows keep a row each; an empty table gives an empty result.
    """
    tagger = train(docs, text_column, sample, steps, seed)
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_())]))

    def spans(texts):
        exact = [exact_spans(text) if SIGN.search(text) else [] for text in texts]
        more = tagged_spans(texts, shared.value) if shared.value else [[]] * len(texts)
        for text, sure, found in zip(texts, exact, more):
            extra = [(k, a, b) for k, a, b in found if holds(k, text[a:b]) and not any(a < end and start < b for _, start, end in sure)]
            yield sorted([(a, k, b, True) for k, a, b in sure] + [(a, k, b, False) for k, a, b in extra])

    def batches(parts):
        for rows in parts:
            texts = [text or "" for text in rows.column(1).to_pylist()]
            listed = [[{"kind": k, "start": a, "end": b, "exact": e} for a, k, b, e in each] for each in spans(texts)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(listed, kind)], [id_column, "spans"])

    schema = f"{field(docs, id_column)}, spans array<struct<kind: string, start: int, end: int, exact: boolean>>"
    return docs.select(id_column, text_column).mapInArrow(batches, schema)
