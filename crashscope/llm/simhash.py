"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashscope.llm.common import ASCII_LOWER, field, shared_buckets, utf8
from crashscope.operators import connected_components, kept

SEED = 42
PIECE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = text.translate(ASCII_LOWER).split()
    count = max(1, len(words) - shingle_words + 1) if words else 0
    votes = np.zeros(64, np.int64)
    for start in range(0, count, PIECE):
        hashes = np.array(
            [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), SEED)
             for i in range(start, min(count, start + PIECE))], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > count).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """``(id, fingerprint)`` of every document, the fingerprint as a signed 64-bit number."""

    def batches(parts):
        for part in parts:
            prints = [fingerprint(text, shingle_words) for text in utf8(part.column(1))]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    schema = f"{field(docs, id_column, 'id')}, fingerprint long"
    return docs.select(id_column, text_column).mapInArrow(batches, schema)


def block_masks(max_distance: int, blocks: int) -> list[int]:
    """Signed masks that each select ``blocks - max_distance`` of the blocks of a 64-bit number.

    Two numbers that differ in at most ``max_distance`` bits agree on all bits of at least one mask.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    single = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(single, blocks - max_distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _apart(a: str, b: str):
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def close_groups(prints: DataFrame, max_distance: int, blocks: int) -> DataFrame:
    """``(node, root)`` for each fingerprint that has another within ``max_distance`` bits.

    Fingerprints that agree on a mask meet in a bucket. First each one is compared with its bucket's
    smallest; then, within a bucket, only fingerprints that are not yet in one group are paired. So
    a bucket of many near copies gives about as many links as it has fingerprints, and no link is
    missed. The pairs are compared inside the join, whose large keys Spark splits among tasks.
    """
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m)))
                     for i, m in enumerate(block_masks(max_distance, blocks))])
    keyed = prints.select("fingerprint").distinct().select("fingerprint", F.explode(keys).alias("bucket"))
    buckets = kept(shared_buckets(keyed, "fingerprint"), "buckets")
    near_least = buckets.where(_apart("fingerprint", "least").between(1, max_distance))
    stars = kept(connected_components(near_least.select("fingerprint", "least")), "stars")
    placed = buckets.join(stars, buckets["fingerprint"] == stars["node"], "left").select(
        "bucket", "fingerprint", F.coalesce("root", "fingerprint").alias("root"))
    placed = kept(placed, "placed")
    other = placed.toDF("bucket", "fingerprint2", "root2")
    rest = placed.join(other.hint("merge"), "bucket").where(
        (F.col("root") < F.col("root2")) & (_apart("fingerprint", "fingerprint2") <= max_distance))
    return connected_components(stars, rest.select("root", "root2").distinct())


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 4, max_distance: int = 4, blocks: int = 7) -> DataFrame:
    """``(id_column, fingerprint, component_id)`` for every row of ``docs``.

    Texts are lower-cased in A-Z and cut into words at ASCII white space. ``fingerprint`` (long) is
    the SimHash of the ``shingle_words``-word shingles; a shorter text is one shingle, and a null,
    empty or blank text has fingerprint 0, which links like any other. Documents are linked when
    their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the smallest
    id that links reach, the document's own included. Repeated rows keep a row each; null ids are
    ignored when the smallest is sought, and a component of null ids only has a null
    ``component_id``. An empty table gives an empty result. More ``blocks`` give smaller buckets for
    larger corpora at the price of more keys a fingerprint; the result is the same for any number
    above ``max_distance``.
    """
    prints = kept(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    groups = close_groups(prints, max_distance, blocks).toDF("fingerprint", "root")
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    grouped = kept(groups.join(first, "fingerprint"), "grouped")
    least = grouped.groupBy("root").agg(F.min("first").alias("least"))
    reached = grouped.join(least, "root").select("fingerprint", "least")
    component = first.join(reached, "fingerprint", "left").select(
        "fingerprint", F.coalesce("least", "first").alias("component_id"))
    return prints.join(component, "fingerprint").select(
        F.col("id").alias(id_column), "fingerprint", "component_id")
