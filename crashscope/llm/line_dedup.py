"""Lines that nearly repeat another line, found by MinHash over character shingles."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashscope.llm.key_filter import passing
from crashscope.operators import connected_components, kept

#: How many shingles of a line are hashed in one row.
SHINGLES = 8

MARKED = 4

#: How many numbers of 64 bits make up the bitmap of a line's shingles, a power of two.
WORDS = 16


def _shingle(line: Column, start: Column, width: int) -> Column:
    """Hash of ``width`` characters of a line in UTF-16, where a place is found without counting."""
    return F.xxhash64(F.substring(line, start, F.lit(2 * width)))


def _starts(line: Column, width: int) -> Column:
    """Where shingles start; a shorter line is one shingle."""
    return F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(line) - 2 * width + 1), F.lit(2))


def _similar(pairs: DataFrame, similarity: float, width: int) -> DataFrame:
    """The pairs whose lines ``line_a`` and ``line_b`` have sets of shingles with a high enough Jaccard similarity.

    The shingles become columns of their own by ``inline``, because a filter would build them anew
    wherever they are named. A line is bound to a variable, because a column's bytes would be copied for
    every shingle.
    """
    shingles = lambda line: F.transform(F.array(line), lambda bound: F.transform(_starts(bound, width), lambda start: _shingle(bound, start, width)))[0]
    sets = pairs.select("node_a", "node_b", F.inline(F.array(F.struct(*[shingles(F.col(f"line_{x}")).alias(x) for x in "ab"]))))
    # common >= similarity * (a + b - common), with common on one side
    least = similarity / (1 + similarity) - 1e-12
    return sets.where(F.size(F.array_intersect("a", "b")) >= least * (F.size(F.array_distinct("a")) + F.size(F.array_distinct("b")))).select("node_a", "node_b")


def _turned(value: Column, bits: int) -> Column:
    """A number's bits, turned to the left."""
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits)) if bits else value


def _hashes(lines: DataFrame, width: int, together: int) -> DataFrame:
    """``(node, start, last, h0, h1, ...)``: the hashes of each line's shingles, ``together`` in a row.

    ``start`` is where the row's first shingle starts, and ``last`` where the line's last one does. A row
    that would reach beyond it repeats the last.
    """
    wide = lines.select("node", F.encode("line", "UTF-16BE").alias("line")).withColumn("last", F.greatest(F.lit(1), F.length("line") - 2 * width + 1))
    starts = wide.select("node", "line", "last", F.explode(F.sequence(F.lit(1), F.col("last"), F.lit(2 * together))).alias("start"))
    return starts.select("node", "start", "last", *[_shingle(F.col("line"), F.least(F.col("start") + 2 * j, "last"), width).alias(f"h{j}") for j in range(together)])


def _lowest(lines: DataFrame, width: int, count: int) -> DataFrame:
    """``(node, m0, m1, ..., copies, last)``: ``count`` MinHash values of every distinct line, how often it occurs, and where its last shingle starts.

    A row holds a few shingles at a time, since the aggregation costs more than the hashes. Each hash
    gives four values, as its bits turned by a quarter order the shingles anew.
    """
    def value(i: int) -> Column:
        return F.least(*[_turned(F.xxhash64(F.lit(i // 4), f"h{j}") if i >= 4 else F.col(f"h{j}"), i % 4 * 16) for j in range(SHINGLES)])

    return _hashes(lines, width, SHINGLES).groupBy("node").agg(*[F.min(value(i)).alias(f"m{i}") for i in range(count)], F.count_if(F.col("start") == 1).alias("copies"), F.max("last").alias("last"))


def _size(words: list[Column]) -> Column:
    """Estimated number of shingles in a bitmap, where some share a bit; a full bitmap counts as half a bit short of it."""
    bits = 64 * len(words)
    free = 1 - reduce(Column.__add__, [F.bit_count(word) for word in words]) / bits
    return -bits * F.ln(F.greatest(free, F.lit(0.5 / bits)))


def _marks(lines: DataFrame, width: int) -> DataFrame:
    """``(node, size, w0, w1, ...)``: a bitmap with a bit set for each shingle of a line, and their estimated number."""
    hashes = _hashes(lines, width, MARKED)
    word = [F.shiftrightunsigned(f"h{j}", 6).bitwiseAND(F.lit(WORDS - 1)).alias(f"word{j}") for j in range(MARKED)]
    bit = [F.call_function("shiftleft", F.lit(1).cast("long"), F.col(f"h{j}").bitwiseAND(F.lit(63)).cast("int")).alias(f"bit{j}") for j in range(MARKED)]
    of_word = lambda w: reduce(Column.bitwiseOR, [F.when(F.col(f"word{j}") == w, F.col(f"bit{j}")).otherwise(F.lit(0).cast("long")) for j in range(MARKED)])
    words = [f"w{w}" for w in range(WORDS)]
    found = hashes.select("node", *word, *bit).groupBy("node").agg(*[F.bit_or(of_word(w)).alias(name) for w, name in enumerate(words)])
    return found.select("node", _size([F.col(name) for name in words]).alias("size"), *words)


def _may_be_similar(a: str, b: str, similarity: float) -> Column:
    """Whether the marks whose columns end in ``a`` and ``b`` leave it open that two lines are similar.

    The number of shingles that only one line has is estimated from the bitmaps. Four standard
    deviations are allowed for, so that at most one similar pair in a few thousand is left out.
    """
    size = F.col(f"size{a}") + F.col(f"size{b}")
    union = _size([F.col(f"w{w}{a}").bitwiseOR(F.col(f"w{w}{b}")) for w in range(WORDS)])
    most = (1 - similarity) / (1 + similarity) * size
    return 2 * union - size <= most + 4 * F.sqrt(most * (F.exp(union / (64 * WORDS)) - 1) + 1)


def _agreeing(a: Column, b: Column, count: int) -> Column:
    """How many of the first ``count`` groups of four bits are equal."""
    differing = a.bitwiseXOR(b)
    differing = differing.bitwiseOR(F.shiftrightunsigned(differing, 1))
    differing = differing.bitwiseOR(F.shiftrightunsigned(differing, 2))
    return count - F.bit_count(differing.bitwiseAND(F.lit(0x1111111111111111)))


def similar_lines(lines: DataFrame, similarity: float, width: int, bands: int, rows: int) -> DataFrame:
    """``(node, root)`` of the distinct lines that are similar to another, by links over any number of steps.

    ``lines`` has the columns ``node`` (a line's digest) and ``line``. Buckets hold a short hash of the
    digest and four bits of each MinHash value, so that most unlike pairs are left out without a join.
    Of the others, bitmaps of the shingles leave out those that can't be similar, and only the texts of
    the pairs that remain are compared.
    """
    count = bands * rows
    signed = _lowest(lines, width, count)
    bits = [F.shiftleft(F.col(f"m{i}").bitwiseAND(F.lit(15)), 4 * i) for i in range(min(count, 16))]
    keys = F.array(*[F.xxhash64(F.lit(b), *[f"m{i}" for i in range(b * rows, (b + 1) * rows)]) for b in range(bands)])
    keyed = signed.select(F.xxhash64("node").alias("member"), "copies", "last", reduce(Column.bitwiseOR, bits).alias("bits"), F.explode(keys).alias("bucket"))
    promising = lambda a, b: _agreeing(a, b, len(bits)) >= 0.4 * len(bits)

    # The most frequent and the shortest line lead their bucket: others are more often like them than like each other.
    bucket = Window.partitionBy("bucket")
    leader = lambda order: F.min(F.struct(order, "member", "bits")).over(bucket)
    shared = keyed.select("bucket", "member", "bits", F.count("*").over(bucket).alias("n"), leader((-F.col("copies")).alias("rank")).alias("frequent"), leader("last").alias("short")).where("n > 1")
    near_leader = lambda name: F.when((F.col("member") != F.col(f"{name}.member")) & promising(F.col("bits"), F.col(f"{name}.bits")), F.col(f"{name}.member"))
    others = F.expr("member != frequent.member and member != short.member and n > if(frequent.member = short.member, 2, 3)")
    shared = shared.select("bucket", "member", "bits", F.array_compact(F.array_distinct(F.array(near_leader("frequent"), near_leader("short")))).alias("leaders"), others.alias("others"))
    buckets = kept(shared.where("others or size(leaders) > 0"), "buckets")

    led = buckets.select("member", F.explode("leaders").alias("leader"))
    led = kept(led.select(F.least("member", "leader").alias("member_a"), F.greatest("member", "leader").alias("member_b")).distinct(), "led")
    wanted = led.select(F.explode(F.array("member_a", "member_b")).alias("member")).unionAll(buckets.where("others").select("member")).distinct()
    texts = passing(lines.withColumn("member", F.xxhash64("node")), "member", wanted)
    texts = kept(texts.groupBy("member", "node").agg(F.first("line").alias("line")), "texts")
    marks = kept(_marks(texts.select(F.col("member").alias("node"), "line"), width).withColumnRenamed("node", "member"), "marks")
    marked = lambda rows, x: rows.join(marks.select(*[F.col(c).alias(f"{c}_{x}") for c in marks.columns]), f"member_{x}")

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = kept(pairs.select(F.col("member_a").alias("a"), F.col("member_b").alias("b")).distinct(), "pairs")
        compared = passing(texts, "member", pairs.select(F.explode(F.array("a", "b")).alias("member")).distinct())
        compared = compared.select("member", "node", F.encode("line", "UTF-16BE").alias("line"))
        both = pairs.join(compared.toDF("a", "node_a", "line_a"), "a").join(compared.toDF("b", "node_b", "line_b"), "b")
        return kept(_similar(both, similarity, width), "links")

    # First every line is compared with its buckets' leaders.
    near = kept(connected_components(verified(marked(marked(led, "a"), "b").where(_may_be_similar("_a", "_b", similarity)))), "near")
    # Then lines of one bucket that aren't connected yet, which the join compares before it gives a pair.
    roots = near.select(F.xxhash64("node").alias("member"), F.xxhash64("root").alias("root"))
    placed = kept(buckets.where("others").select("bucket", "member", "bits").join(roots, "member", "left").withColumn("root", F.coalesce("root", "member")), "placed")
    divided = placed.groupBy("bucket").agg(F.min("root").alias("lowest"), F.max("root").alias("highest")).where("lowest != highest")
    members = kept(placed.join(divided.select("bucket"), "bucket").join(marks, "member"), "members")
    one, other = [members.select("bucket", *[F.col(c).alias(f"{c}_{x}") for c in members.columns if c != "bucket"]) for x in "ab"]
    rest = one.join(other, "bucket").where("member_a < member_b and root_a != root_b").where(promising(F.col("bits_a"), F.col("bits_b")) & _may_be_similar("_a", "_b", similarity))
    return connected_components(near, verified(rest))


def unique_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = 0.8,
                 width: int = 8, bands: int = 6, rows: int = 2) -> DataFrame:
    """``(id_column, text, n_lines, n_removed)`` for every row of ``docs``.

    Lines are similar if the sets of their ``width``-character shingles have a Jaccard similarity of
    ``similarity`` or more; case and outer blanks don't count, and a shorter line is one shingle.
    Of the lines that links of similarity connect, over all documents, only the first stays: that of
    the smallest id, and within it the smallest line number. Blank lines always stay. Candidates are
    lines that agree on ``rows`` MinHash values in one of ``bands`` bands, which finds 998 in 1,000 pairs at
    similarity 0.8. Pairs that agree on 40% of all values, and whose bitmaps of shingles are close enough, are
    then compared exactly, so about one more pair in 1,000 is missed.

    A null text has no lines and stays null. Repeated rows are one document, which keeps its lines in
    each copy; different texts that share an id, or have none, are documents of their own. A null id
    counts as the smallest. An empty table gives an empty result.
    """
    split = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("print"), F.posexplode(F.split(text_column, "\n")).alias("number", "raw"))
    plain = split.select("id", "print", "number", F.lower(F.trim("raw")).alias("plain")).where("plain != ''")
    nodes = plain.select("id", "print", "number", F.unhex(F.md5("plain")).alias("node"), F.col("plain").alias("line"))
    groups = similar_lines(nodes.select("node", "line"), similarity, width, bands, rows)
    place = F.struct("id", "number", "print")
    placed = kept(nodes.drop("line"), "places")
    counted = placed.groupBy("node").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    grouped = counted.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    firsts = grouped.groupBy("root").agg(F.min("first").alias("keep"), F.sum("n").alias("n")).where("n > 1")
    repeated = grouped.select("node", "root").join(firsts, "root").select("node", "keep")
    removed = placed.join(repeated, "node").where(~place.eqNullSafe(F.col("keep")))
    removed = removed.groupBy(F.col("id").alias("_id"), F.col("print").alias("_print")).agg(F.collect_set("number").alias("removed"))
    lines = F.split(text_column, "\n")
    gone = F.coalesce("removed", F.array().cast("array<int>"))
    # The lines are bound to a variable, so that the text isn't split anew for each of them.
    stay = F.transform(F.array(lines), lambda bound: F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(bound) - 1), gone), lambda i: F.get(bound, i)), "\n"))[0]
    same = F.col(id_column).eqNullSafe(F.col("_id")) & (F.xxhash64(text_column) == F.col("_print"))
    return docs.select(id_column, text_column).join(removed, same, "left").select(
        id_column, F.when(F.size(gone) > 0, stay).otherwise(F.col(text_column)).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.size(gone).alias("n_removed"))
