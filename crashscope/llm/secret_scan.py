"""Secrets in documents: known forms of credentials, and other strings that look random."""

import math
from statistics import fmean, pstdev

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashscope.operators import kept

KEYWORD = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
#: A match of the first pattern counts if the second finds something in it. A shorter value than 12
#: characters still uses up its text, so it can't be left to the first pattern.
EXACT = {
    "assign": (KEYWORD + r"[A-Za-z0-9+/_.=-]+", f"^{KEYWORD}[A-Za-z0-9+/_.=-]{{12,}}$"),
    "access": (r"AKIA[A-Z0-9]{14,}", ""),
    "hex": (r"[0-9a-f]{16,}", ""),
}
CANDIDATE = r"[A-Za-z0-9+/_-]{16,}"
DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
UPPER = LOWER.upper()
#: Alphabets of common encodings, the narrowest first.
ALPHABETS = [DIGITS + "abcdef", DIGITS + "ABCDEF", LOWER, UPPER, UPPER + "234567", DIGITS + LOWER, DIGITS + UPPER,
             UPPER + LOWER, DIGITS + UPPER + LOWER, UPPER + LOWER + DIGITS + "+/", UPPER + LOWER + DIGITS + "-_", UPPER + LOWER + DIGITS + "+/-_"]
#: Letters from the most to the least common in prose; other characters rank after them.
COMMON = "etaoinsrhldcumfpgwybvkxjqz"
STEPS_PER_E = 8
#: Steps of the upper part of p-values, from 0.54 on.
UPPER_STEPS = 5
BLOCK = 256
SPANS = "array<struct<kind: string, start: int, end: int, exact: boolean>>"


def matches(text: Column, pattern: str) -> Column:
    """``array<struct<start, end, match>>`` of a pattern's matches, in code points, end exclusive.

    The text between matches and the matches themselves give the positions. They are added up in blocks,
    since every step copies the list so far.
    """
    none = F.array().cast("array<struct<start: int, end: int, match: string>>")
    between = F.transform(F.split(text, pattern), lambda gap: F.length(gap))
    pairs = F.arrays_zip(between.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def add(state, pair):
        start = state["at"] + pair["gap"]
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    def add_block(state, block):
        found = F.aggregate(block, F.struct(state["at"].alias("at"), none.alias("found")), add)
        return F.transform(F.array(found), lambda new: F.struct(
            new["at"].alias("at"), F.concat(state["blocks"], F.array(new["found"])).alias("blocks")))[0]

    def located(pairs):
        blocks = F.transform(F.sequence(F.lit(1), F.size(pairs), F.lit(BLOCK)), lambda i: F.slice(pairs, i, F.lit(BLOCK)))
        return F.flatten(F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.array(none).alias("blocks")), add_block)["blocks"])

    found = F.transform(F.array(F.filter(pairs, lambda pair: pair["match"].isNotNull())), located)[0]
    return F.when(text.rlike(pattern), found).otherwise(none)


def strings_outside(text: Column, passwords: Column) -> Column:
    """Strings that may be keys, from the text between ``passwords``, which are all matches of that pattern."""
    starts = F.concat(F.array(F.lit(0)), F.transform(passwords, lambda m: m["end"]))
    shifted = lambda gap, at: F.transform(matches(gap, CANDIDATE), lambda m: F.struct(
        (m["start"] + at).alias("start"), (m["end"] + at).alias("end"), m["match"].alias("match")))
    return F.flatten(F.zip_with(F.split(text, EXACT["assign"][0]), starts, shifted))


def _above(z: Column) -> Column:
    """Probability that a standard normal variable exceeds ``z``, by a logistic approximation."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def randomness(match: Column) -> Column:
    """How well a string passes for random: the p-value of four tests together, null without an encoding.

    The encoding is the narrowest of ``ALPHABETS`` that holds every character. Chi-squared compares the
    characters' frequencies with uniform ones, the runs test counts changes between the two halves of
    the alphabet, serial correlation compares neighbours, and a rank test finds the letters that are
    common in prose too often. The smallest p-value counts, corrected for being the smallest of four.
    """
    fits = [F.translate(match, a, "") == "" for a in ALPHABETS]
    alphabet = F.coalesce(*[F.when(fit, F.lit(a)) for fit, a in zip(fits, ALPHABETS)])
    ranks = [[COMMON.find(c) % 27 for c in a.lower()] for a in ALPHABETS]
    mean = F.coalesce(*[F.when(fit, F.lit(fmean(r))) for fit, r in zip(fits, ranks)])
    spread = F.coalesce(*[F.when(fit, F.lit(pstdev(r))) for fit, r in zip(fits, ranks)])
    rank = _total(F.transform(F.split(F.lower(match), ""), lambda c: ((F.position(c, F.lit(COMMON)) + 26) % 27).cast("double")))
    common = (mean * F.length(match) - rank) / (spread * F.sqrt(F.length(match)))
    places = F.transform(F.split(match, ""), lambda c: F.position(c, alphabet) - 1)

    def p_value(x: Column) -> Column:
        k, n = F.length(alphabet).cast("double"), F.size(x).cast("double")
        squares = _total(F.transform(F.array_distinct(x), lambda v: F.pow(F.size(F.filter(x, lambda y: y == v)), F.lit(2.0))))
        freedom = k - 1
        uniform = (F.cbrt((squares * k / n - n) / freedom) - (1 - 2 / (9 * freedom))) / F.sqrt(2 / (9 * freedom))
        pairs = F.arrays_zip(F.slice(x, F.lit(1), F.size(x) - 1).alias("a"), F.slice(x, F.lit(2), F.size(x) - 1).alias("b"))
        changes = _total(F.transform(pairs, lambda p: ((p["a"] < k / 2) != (p["b"] < k / 2)).cast("double")))
        runs = F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        middle = (k - 1) / 2
        products = _total(F.transform(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle)))
        serial = F.abs(products) * 12 / ((k * k - 1) * F.sqrt(n - 1))
        least = F.least(_above(uniform), 2 * _above(runs), 2 * _above(serial), _above(common), F.lit(1 - 1e-9))
        return -F.expm1(4 * F.log1p(-least))

    return F.when(alphabet.isNotNull(), F.transform(F.array(places), p_value)[0])


def _ordinary_from(histogram: list, rate: float) -> dict[int, int]:
    """For each class of lengths, the step from which strings aren't reported as random.

    ``histogram`` has rows of class, step and count; a step stands for the p-value ``exp(-step / 8)``.
    Two shares are controlled. Of the strings set aside, at most ``rate`` are expected to be random. Of
    those reported, at most ``rate`` may be ordinary: random strings have even p-values, so the ones in
    the upper part, where ordinary text hardly comes, tell how many there are down to any other step. What
    exceeds that number, its standard error and one string more is taken for ordinary.
    """
    limits = {}
    upper = 1 - math.exp(-UPPER_STEPS / STEPS_PER_E)
    for length in sorted({row["length"] for row in histogram}):
        steps = sorted((row["step"], row["count"]) for row in histogram if row["length"] == length)
        total, above, limit = sum(count for _, count in steps), 0, 0
        seen = sum(count for step, count in steps if step <= UPPER_STEPS)
        for step, count in steps:
            p = math.exp(-step / STEPS_PER_E)
            if p <= rate * (total - above) / total:
                break
            above += count
            if above * (1 - rate) <= (seen + math.sqrt(seen)) * (1 - p) / upper + 1:
                limit = step + 1
        limits[length] = limit
    return limits


def secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rate: float = 0.05) -> DataFrame:
    """``(id_column, spans)`` for every row of ``docs``, spans by start.

    A span has a ``kind``, its ``start`` and ``end`` in code points (end exclusive) and ``exact``. Exact
    spans match a known form: ``assign`` (a password or key with its value), ``access`` (access key ids)
    and ``hex``. Others, of kind ``random``, are strings of 16 or more characters, a letter among them,
    that pass for random and overlap no exact span. Strings of about the same length are tested
    together, so the longer a string, the surer the verdict. Of those set aside as ordinary text at most a
    share of ``rate`` is expected to be random, and of those reported about such a share to be
    ordinary, by an estimate that is rough where many ordinary strings look nearly random.

    A null or empty text has no spans. Repeated rows keep a row each; an empty table gives an empty
    result. The counts that reach the driver have one row for each doubling of length and step of
    p-value.
    """
    text = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    text = text.select("*", *[matches(F.col("text"), pattern).alias(kind) for kind, (pattern, _) in EXACT.items()])
    exact = [F.transform(F.filter(kind, lambda m: m["match"].rlike(valid)), lambda m: F.struct(
        F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), F.lit(True).alias("exact"))) for kind, (_, valid) in EXACT.items()]
    # Other exact spans lie within one string of letters and digits, which then isn't tested.
    other = "|".join(pattern for kind, (pattern, _) in EXACT.items() if kind != "assign")
    free = F.filter(strings_outside(F.col("text"), F.col("assign")), lambda m: m["match"].rlike("[A-Za-z]") & ~m["match"].rlike(other))
    found = text.select("id", F.concat(*exact).cast(SPANS).alias("exact"), free.alias("free"))
    tested = F.transform("free", lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), F.floor(F.log2(F.length(m["match"]))).cast("int").alias("length"),
        F.ceil(-F.log(randomness(m["match"])) * STEPS_PER_E).cast("int").alias("step")))
    found = kept(found.select("id", "exact", F.filter(tested, lambda m: m["step"].isNotNull()).alias("tested")), "spans")

    histogram = found.select(F.explode("tested").alias("t")).groupBy("t.length", "t.step").count().collect()
    limits = _ordinary_from(histogram, rate)
    limit = F.create_map(*[F.lit(x) for item in limits.items() for x in item]) if limits else F.create_map(F.lit(-1), F.lit(0))
    random = F.filter("tested", lambda m: m["step"] < limit[m["length"]])
    random = F.transform(random, lambda m: F.struct(F.lit("random").alias("kind"), m["start"].alias("start"), m["end"].alias("end"), F.lit(False).alias("exact")))
    spans = F.array_sort(F.transform(F.concat("exact", random.cast(SPANS)), lambda s: F.struct(s["start"].alias("start"), s.alias("span"))))
    return found.select(F.col("id").alias(id_column), F.transform(spans, lambda s: s["span"]).alias("spans"))
