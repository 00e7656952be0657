"""Mixing documents of overlapping sources so that each source gives its share of the words."""

from collections import defaultdict, deque
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashscope.operators import kept

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 4096


def cheapest_flow(capacity: dict, quota: dict, repeats: int) -> dict:
    """Words that each source takes from each pattern, ``{(pattern, source): words}``.

    A pattern is the tuple of sources that some documents belong to, and ``capacity`` holds its words.
    It can be read ``repeats`` times, and the r-th reading costs r a word, so the cheapest flow repeats
    as little as it can. A source with words to place looks for the pattern with the cheapest reading
    left, its own or one that it reaches by moving other sources' words. A quota that no pattern can
    take stays short.
    """
    flow: dict = defaultdict(int)
    used = dict.fromkeys(capacity, 0)
    member = defaultdict(list)
    for pattern in sorted(capacity):
        for source in pattern:
            member[source].append(pattern)

    def cheapest_path(start):
        """Steps ``(pattern, source that takes words there, source that gives them up)``, the last free."""
        came: dict = {start: None}
        queue, end = deque([start]), None
        while queue:
            at = queue.popleft()
            for pattern in member[at]:
                if used[pattern] < repeats * capacity[pattern]:
                    cost = used[pattern] // capacity[pattern]
                    end = min(end or (cost, len(came), pattern, at), (cost, len(came), pattern, at))
                for other in pattern:
                    if other not in came and flow[pattern, other]:
                        came[other] = (pattern, at)
                        queue.append(other)
        if end is None:
            return []
        steps, at = [(end[2], end[3], None)], end[3]
        while came[at]:
            pattern, before = came[at]
            steps.append((pattern, before, at))
            at = before
        return steps

    for source in sorted(quota):
        left = quota[source]
        while left and (steps := cheapest_path(source)):
            last = steps[0][0]
            words = min([left, capacity[last] - used[last] % capacity[last], *(flow[p, o] for p, _, o in steps[1:])])
            for pattern, taker, giver in steps:
                flow[pattern, taker] += words
                if giver is not None:
                    flow[pattern, giver] -= words
            used[last] += words
            left -= words
    return {edge: words for edge, words in flow.items() if words}


def weighted_targets(sizes: dict, weights: dict, repeats: int) -> dict:
    """All words shared out by weight, no source above ``repeats`` times its own; excess is shared again."""
    targets: dict = {}
    left, rest = float(sum(sizes.values())), dict(weights)
    while rest:
        whole = sum(rest.values())
        above = [s for s, w in rest.items() if left * w / whole > repeats * sizes[s]]
        if not above:
            return targets | {s: left * w / whole for s, w in rest.items()}
        for s in above:
            targets[s] = float(repeats * sizes[s])
            del rest[s]
        left = sum(sizes.values()) - sum(targets.values())
    return targets


def mix(docs: DataFrame, targets: Callable[[dict], dict], id_column: str = "doc_id", text_column: str = "text",
        sources=None, seed: int = 0, repeats: int = 3) -> DataFrame:
    """``(id_column, sources, size, taken)`` for every row of ``docs``.

    ``sources`` is an expression for the array of sources that a document belongs to, by default the
    column ``source`` alone; null is a source like any other, and so is belonging to none. ``size``
    counts the words of the text, 0 for a null text, and ``taken`` the words that the mix takes,
    repeats counted: at most ``repeats`` times the size. ``targets`` gets the words of each source and
    returns the words that each should give. The returned ``sources`` are structs of ``source``, its
    ``words`` and its ``target``.

    Documents are first summed by membership pattern. A min-cost flow then routes the patterns' words
    to the sources, with repetition at rising cost, and seeded hashes decide which documents of a
    pattern are read once more. The document at the edge is taken in part, so every pattern gives
    exactly its words. The same rows and seed give the same mix, however the rows are split; repeated
    rows are drawn next to each other. An empty table gives an empty result.

    Only one sum for each pattern reaches the driver, so its memory must hold the combinations of sources
    that occur, however many documents there are.
    """
    given = F.array("source") if sources is None else sources
    # Keys are "=" and the name, and "~" for null, so that null sorts last.
    keys = F.transform(given, lambda s: F.coalesce(F.concat(F.lit("="), s.cast("string")), F.lit("~")))
    keys = F.when(F.size(given) > 0, F.array_sort(F.array_distinct(keys))).otherwise(F.array(F.lit("~")))
    sized = kept(docs.select(
        F.col(id_column).alias("id"), keys.alias("pattern"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), id_column, text_column).alias("draw")), "sized")
    rows = sized.groupBy("pattern").agg(F.sum("size").alias("size")).collect()
    capacity = {tuple(row["pattern"]): row["size"] for row in rows}
    words: dict = defaultdict(int)
    for pattern, size in capacity.items():
        for key in pattern:
            words[key] += size
    name = {key: None if key == "~" else key[1:] for key in words}
    wanted = targets({name[key]: size for key, size in words.items()})
    quota = {key: round(wanted.get(name[key], 0)) for key in words}
    taken: dict = defaultdict(int)
    for (pattern, _), amount in cheapest_flow(capacity, quota, repeats).items():
        taken[pattern] += amount
    plan = docs.sparkSession.createDataFrame(
        [(list(pattern), [(name[key], words[key], float(wanted.get(name[key], 0))) for key in pattern],
          taken[pattern] // max(1, size), taken[pattern] % max(1, size)) for pattern, size in capacity.items()],
        "pattern array<string>, sources array<struct<source: string, words: long, target: double>>, whole long, part long")
    return _draw(sized, plan).select(F.col("id").alias(id_column), "sources", "size", "taken")


def _draw(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Each document's ``taken``: its pattern's whole readings, and its share of the partial one.

    The partial reading takes documents in the order of their hash. Running sums go over slices of
    the hash first and then over each slice's documents, so no task orders a whole source.
    """
    sliced = sized.withColumn("slice", F.pmod("draw", F.lit(SLICES)))
    earlier = Window.partitionBy("pattern").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sliced.groupBy("pattern", "slice").agg(F.sum("size").alias("words")).select(
        "pattern", "slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("pattern", "slice").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("before") + F.sum("size").over(within) - F.col("size")
    extra = F.greatest(F.lit(0), F.least("size", F.col("part") - start))
    return sliced.join(before.join(plan, "pattern"), ["pattern", "slice"]).withColumn(
        "taken", F.col("whole") * F.col("size") + extra)
