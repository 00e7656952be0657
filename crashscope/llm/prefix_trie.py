"""The trie of conversations that begin alike, where a conversation may begin with turns of another."""

import hashlib
from collections.abc import Callable, Iterable

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from crashscope.operators import kept, numbered, running

#: A fingerprint is a sum modulo this prime, small enough for the sum over a conversation to fit a decimal number.
PRIME = 2**89 - 1
BASE = 3**55
PRINT = DecimalType(27, 0)


def _numbers(values: Iterable[int]) -> pa.Array:
    return pa.array([str(value % PRIME) for value in values], pa.string()).cast(pa.decimal128(27, 0))


@F.arrow_udf(PRINT)
def _weighed(digest: pa.Array, place: pa.Array) -> pa.Array:
    """What a turn adds to a fingerprint: its digest times a power for its place."""
    return _numbers(int(d) * pow(BASE, p, PRIME) for d, p in zip(digest.to_pylist(), place.to_pylist()))


@F.arrow_udf(PRINT)
def _joined(head: pa.Array, rest: pa.Array, shift: pa.Array) -> pa.Array:
    """The fingerprint of a head and the turns after it, which moved by ``shift`` places."""
    powers = {s: pow(BASE, s, PRIME) for s in set(shift.to_pylist())}
    return _numbers(int(h) + int(r) * powers[s] for h, r, s in zip(head.to_pylist(), rest.to_pylist(), shift.to_pylist()))


def _digest() -> Column:
    """The first 88 bits of the SHA-256 digest of a turn's role and text, as a number above 0."""
    whole = F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    high, low = [F.conv(F.substring(whole, start, 11), 16, 10).cast("decimal(14,0)") for start in (1, 12)]
    return (high * F.lit(2**44).cast("decimal(14,0)") + low + 1).cast(PRINT)


def stored_turns(turns: DataFrame, id_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    """Every turn by conversation and place, with its digest and length and running totals of both.

    Turns that share a digest are compared in full; should two different ones ever do so, the job stops.
    """
    plain = turns.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("conv"), F.col(turn_column).alias("turn"),
        *[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role_column, "role"), (text_column, "text"))])
    length = F.char_length("text").cast("long").alias("length")
    stored = kept(plain.select("conv", "turn", "role", _digest().alias("digest"), length, F.monotonically_increasing_id().alias("tie")), "turns")

    repeated = stored.groupBy("digest").count().where("count > 1").select("digest")
    texts = plain.select(_digest().alias("digest"), "role", "text").join(repeated, "digest", "left_semi").distinct()
    if not texts.groupBy("digest").count().where("count > 1").isEmpty():
        raise ValueError("two different turns have one digest")

    placed = numbered(stored, "conv", ["turn", "role", "digest", "tie"]).select(
        "conv", (F.col("place") + 1).alias("place"), "digest", "length")
    weighed = kept(placed.withColumn("weight", _weighed("digest", "place")), "weighed")
    return kept(running(weighed, "conv", {"prints": F.col("weight"), "chars": F.col("length")}), "placed")


def listed_digests(members: DataFrame) -> DataFrame:
    """``(node, digest)``: SHA-256 of each node's ids in ascending order, joined by commas.

    Ids are sorted and joined over many tasks; only the joined pieces of a node meet in one task, which
    hashes them one after the other.
    """

    def pieces(parts):
        for part in parts:
            yield part.groupby("node", sort=False).agg(first=("conv", "first"), ids=("id", ",".join)).reset_index()

    def hashed(parts):
        node = digest = None
        for part in parts:
            done = []
            for after, ids in zip(part["node"], part["ids"]):
                if after != node:
                    done += [(node, digest.hexdigest())] if digest else []
                    node, digest = after, hashlib.sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
            yield pd.DataFrame(done, columns=["node", "digest"])
        if digest:
            yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "digest"])

    ids = members.select("node", "conv", F.col("conv").cast("string").alias("id"))
    kind = ids.schema["conv"].dataType.simpleString()
    joined = ids.repartitionByRange("node", "conv").sortWithinPartitions("node", "conv").mapInPandas(
        pieces, f"node {PRINT.simpleString()}, first {kind}, ids string")
    return joined.repartition("node").sortWithinPartitions("node", "first").mapInPandas(hashed, f"node {PRINT.simpleString()}, digest string")


def conversation_trie(turns: DataFrame, base: Callable[[Column], Column] = lambda conv: conv,
                      head: Callable[[Column], Column] = lambda conv: F.lit(0), id_column: str = "conv_id",
                      turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns``, the empty one included.

    A conversation begins with the first ``head(id)`` turns of conversation ``base(id)``, or as many as
    that has, and goes on with its own turns after its first ``head(id)``. As it stands, every
    conversation is just its own turns.

    A node is named by ``(id_column, depth)``: the smallest conversation that begins so, and the number of
    turns. Its other columns are ``parent_<id_column>``, ``n_convs`` (conversations that begin so),
    ``n_children``, ``n_leaves`` (childless nodes at or below it), ``saved_tokens`` (characters that need
    not be processed again at or below it if each node is processed once) and ``ends_sha256`` (digest of
    the ids of the conversations that end there).

    No text is put together. A beginning's fingerprint is the sum of its turns' digests, weighed by
    place, so that of a rebuilt conversation follows from the running sums of the two it is made of.
    Conversations with one fingerprint must agree in depth, in the stored turn they end on and in the
    beginning before it, or the job stops. What lies below a node is summed over the conversations that
    pass through it, since each shares its turns with a smaller one up to some depth and owns the rest.

    Null turn numbers come first; turns with one number are ordered by role and then by digest. A null
    role or text is empty. Rows without an id belong to no conversation. An empty table gives an empty
    result.
    """
    stored = stored_turns(turns, id_column, turn_column, role_column, text_column)
    skipped = F.col("place") <= head(F.col("conv"))
    own = stored.groupBy("conv").agg(
        F.count("*").alias("n"), F.max("chars").alias("all_chars"),
        *[F.coalesce(F.max(F.when(skipped, F.col(c))), F.lit(0)).alias(f"skipped_{c}") for c in ("prints", "chars")])
    own = own.select("*", base(F.col("conv")).alias("lender"), head(F.col("conv")).cast("long").alias("head"))
    longest = own.agg(F.max("head")).first()[0] or 0
    lent = own.select("conv", "lender", "head").join(
        stored.where(F.col("place") <= longest).withColumnRenamed("conv", "lender"), "lender").where("place <= head")
    heads = lent.groupBy("conv").agg(F.count("*").alias("taken"), F.max("prints").alias("head_prints"), F.max("chars").alias("head_chars"))
    rebuilt = own.join(heads, "conv", "left").na.fill(0, ["taken", "head_chars"]).withColumn(
        "head_prints", F.coalesce("head_prints", F.lit(0).cast(stored.schema["prints"].dataType)))
    rebuilt = kept(rebuilt.select(
        "conv", "head", "skipped_prints", "skipped_chars", "head_prints", "head_chars", (F.col("taken") - F.col("head")).alias("shift"),
        (F.col("taken") + F.greatest(F.col("n") - F.col("head"), F.lit(0))).alias("turns"),
        (F.col("head_chars") + F.col("all_chars") - F.col("skipped_chars")).alias("total")), "rebuilt")

    def walked(rows, start, rest, shift, before):
        ends = [_joined(start, upto, shift).alias(name) for name, upto in (("node", rest), ("parent", rest - F.col("weight")))]
        return rows.select("conv", (F.col("place") + shift).alias("depth"), "digest", (before - F.col("length")).alias("before"), *ends)

    no_shift, none = F.lit(0).cast("long"), F.lit(0).cast(PRINT)
    after = stored.join(rebuilt, "conv").where("place > head")
    roots = rebuilt.select("conv", no_shift.alias("depth"), none.alias("digest"), no_shift.alias("before"), none.alias("node"), F.lit(None).cast(PRINT).alias("parent"))
    steps = kept(roots.unionByName(walked(lent, none, F.col("prints"), no_shift, F.col("chars"))).unionByName(
        walked(after, F.col("head_prints"), F.col("prints") - F.col("skipped_prints"), F.col("shift"),
               F.col("head_chars") + F.col("chars") - F.col("skipped_chars"))), "steps")

    differ = [~F.min(c).eqNullSafe(F.max(c)) for c in ("depth", "digest", "parent")]
    clash = F.when(differ[0] | differ[1] | differ[2], F.raise_error(F.lit("two different beginnings have one fingerprint")).cast("long"))
    nodes = kept(steps.groupBy("node").agg(
        F.min("conv").alias("first"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.min("before").alias("before"),
        F.coalesce(clash, F.count("*")).alias("n_convs")), "nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("first").alias("parent_first"))
    linked = kept(nodes.join(children, "node", "left").na.fill(0, ["n_children"]).join(parents, "parent", "left"), "linked")

    owned = linked.groupBy(F.col("first").alias("conv")).agg(
        F.min("before").alias("shared"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    members = rebuilt.select("conv", "turns", "total").join(owned, "conv", "left").select(
        "conv", "turns", F.coalesce("shared", "total").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    passing = steps.select("conv", "node", "depth", "before").join(kept(members, "members"), "conv")
    below = passing.groupBy("node").agg(
        F.sum("leaf").alias("n_leaves"), F.sum(F.greatest(F.col("shared") - F.col("before"), F.lit(0))).alias("saved_tokens"))
    ends = listed_digests(passing.where("depth = turns"))
    return linked.join(below, "node").join(ends, "node", "left").select(
        F.col("first").alias(id_column), "depth", F.col("parent_first").alias(f"parent_{id_column}"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
