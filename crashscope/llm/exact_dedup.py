"""Exact duplicate documents, found by exchanging compressed sets of text fingerprints."""

import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashscope.llm.common import ASCII_LOWER, field, utf8
from crashscope.llm.key_filter import KeyFilter, key_filter
from crashscope.operators import kept

MESSAGE_PRINTS = 64
SPARE_BITS = 10


def golomb_encode(values: np.ndarray, shift: int) -> bytes:
    """Sorted distinct unsigned numbers as Golomb-coded gaps with divisor ``2 ** shift``.

    The unary quotients come first and the ``shift``-bit remainders after them, so that both can be
    read without going number by number.
    """
    gaps = np.diff(values, prepend=np.uint64(0))
    ends = np.cumsum((gaps >> np.uint64(shift)).astype(np.int64) + 1)
    unary = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    places = np.arange(shift - 1, -1, -1, dtype=np.uint64)
    rests = (gaps[:, None] >> places & np.uint64(1)).astype(np.uint8).ravel()
    return len(unary).to_bytes(8, "big") + np.packbits(np.concatenate([unary, rests])).tobytes()


def golomb_decode(message: bytes, count: int, shift: int) -> np.ndarray:
    """The ``count`` numbers of a :func:`golomb_encode` message."""
    split = int.from_bytes(message[:8], "big")
    bits = np.unpackbits(np.frombuffer(message, np.uint8, offset=8), count=split + count * shift)
    ends = np.flatnonzero(bits[:split]) + 1
    gaps = (np.diff(ends, prepend=0) - 1).astype(np.uint64) << np.uint64(shift)
    places = np.arange(shift - 1, -1, -1, dtype=np.uint64)
    rests = bits[split:].reshape(count, shift).astype(np.uint64) << places
    return np.cumsum(gaps + rests.sum(axis=1, dtype=np.uint64), dtype=np.uint64)


def _digests(docs: DataFrame, id_column: str, text_column: str, wanted: KeyFilter | None = None) -> DataFrame:
    """``(id, digest)`` of every normalised text; with ``wanted``, only of ids that pass it, and with the text itself."""
    columns = [id_column, text_column] + ([wanted.place(F.xxhash64(id_column)).alias("place")] if wanted else [])

    def batches(parts):
        for part in parts:
            if wanted:
                part = part.filter(wanted.passes(part.column(2)))
            texts = [text.translate(ASCII_LOWER) for text in utf8(part.column(1))]
            found = [part.column(0), pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary())]
            if wanted:
                found.append(pa.array(texts, pa.binary()))
            yield pa.RecordBatch.from_arrays(found, ["id", "digest", "normal"][: len(found)])

    schema = f"{field(docs, id_column, 'id')}, digest binary" + ", normal binary" * bool(wanted)
    return docs.select(*columns).mapInArrow(batches, schema)


def suspects(digests: DataFrame, count: int) -> DataFrame:
    """``digests`` (``count`` rows) with a column ``suspect``: another row may have the same text.

    Rows are dealt to partitions by their id. Each partition sends every owner of a range of
    fingerprints its sorted, Golomb-coded share, and the owner answers with a bitmap of those that
    others hold too. Equal texts are always suspects. A fingerprint has ten bits more than it takes
    to number the rows, so about one other text in a thousand is a suspect by chance, and two to
    three bytes a document cross the network in place of its text. The number of partitions grows
    with the square root of ``count``, which keeps both a partition's rows and the number of
    messages in bounds.
    """
    senders = max(1, round(math.sqrt(count / MESSAGE_PRINTS)))
    bits = min(63, max(1, count).bit_length() + SPARE_BITS)
    shift = max(0, bits - (count // senders).bit_length())
    base = np.arange(senders, dtype=np.uint64) * np.uint64(-(-(1 << bits) // senders))

    def sorted_prints(values):
        prints = np.frombuffer(b"".join(d[:8] for d in values), ">u8").astype(np.uint64)
        return np.unique(prints >> np.uint64(64 - bits), return_inverse=True, return_counts=True)

    def parted(prints):
        return np.append(np.searchsorted(prints, base), len(prints))

    def send(key, rows):
        prints, _, _ = sorted_prints(rows["digest"])
        at = parted(prints)
        filled = np.flatnonzero(np.diff(at))
        return pd.DataFrame({
            "sender": key[0], "owner": filled, "count": np.diff(at)[filled],
            "prints": [golomb_encode(prints[at[o] : at[o + 1]] - base[o], shift) for o in filled]})

    def answer(rows):
        decoded = [golomb_decode(m, n, shift) for m, n in zip(rows["prints"], rows["count"])]
        prints, place, held = np.unique(np.concatenate(decoded), return_inverse=True, return_counts=True)
        shared = np.split(held[place] > 1, np.cumsum(rows["count"])[:-1])
        return pd.DataFrame({"sender": rows["sender"], "owner": rows["owner"],
                             "shared": [np.packbits(bits).tobytes() for bits in shared]})

    def mark(rows, answers):
        if rows.empty:
            return rows.drop(columns="sender").assign(suspect=pd.Series(dtype=bool))
        prints, place, held = sorted_prints(rows["digest"])
        at, shared = parted(prints), held > 1
        for owner, bits in zip(answers["owner"], answers["shared"]):
            count = at[owner + 1] - at[owner]
            shared[at[owner] : at[owner + 1]] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=count).astype(bool)
        return rows.drop(columns="sender").assign(suspect=shared[place])

    dealt = digests.withColumn("sender", F.pmod(F.xxhash64("id", "digest"), F.lit(senders)).cast("int"))
    messages = dealt.groupBy("sender").applyInPandas(send, "sender int, owner int, count int, prints binary")
    answers = messages.groupBy("owner").applyInPandas(answer, "sender int, owner int, shared binary")
    return dealt.groupBy("sender").cogroup(answers.groupBy("sender")).applyInPandas(
        mark, f"{field(digests, 'id')}, digest binary, suspect boolean")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Texts are equal when their bytes are, after lower-casing A-Z; a null text counts as empty. Of
    equal texts the row with the largest id stays and is every row's ``keep_id``. Rows that repeat
    both id and text are one document: all share its decision. Null ids lose to any other id; a
    group of null ids only keeps all its rows. An empty table gives an empty result.

    Only the texts of documents whose fingerprint occurs elsewhere are moved, and a few others that
    pass :func:`key_filter`. Equal ones merge before they are. They are compared byte for byte; should two different texts ever have one
    SHA-256 digest, the job stops rather than merge them.
    """
    digests = kept(_digests(docs, id_column, text_column), "digests")
    marked = kept(suspects(digests, digests.count()), "suspects")
    chosen = kept(marked.where("suspect").select(F.col("id").alias("_suspect")).distinct(), "chosen")
    texts = _digests(docs, id_column, text_column, key_filter(chosen.select(F.xxhash64("_suspect").alias("hash"))))
    texts = texts.join(chosen, F.col("id").eqNullSafe(F.col("_suspect")), "left_semi")
    equal = texts.groupBy("digest", "normal").agg(
        F.max("id").alias("keep_id"), F.count("*").alias("size"))
    clash = F.when(F.count("*") > 1, F.raise_error(F.lit("two different texts have one SHA-256 digest")))
    groups = equal.groupBy("digest").agg(
        F.max("keep_id").alias("keep_id"), F.coalesce(clash.cast("long"), F.sum("size")).alias("size"))
    found = marked.join(groups, "digest", "left")
    keep_id = F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(id_column), keep_id.alias("keep_id"), F.coalesce("size", F.lit(1)).alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
