"""Document quality by votes of the nearest labelled documents in a latent-semantic space."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from crashscope.llm.common import utf8

#: Kinds of byte: lower-case, upper-case, digit, space, line end, bytes of other scripts, then one for each punctuation mark.
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
KINDS = 6 + len(PUNCTUATION) + 1
KIND_OF = np.array(
    [0 if 97 <= c <= 122 else 1 if 65 <= c <= 90 else 2 if 48 <= c <= 57 else 4 if c in b"\n\r" else 3 if c in b" \t"
     else 5 if c > 127 else 6 + PUNCTUATION.index(c) if c in PUNCTUATION else KINDS - 1 for c in range(256)], np.int32)
GAPS = 24
LENGTHS = 16
TERMS = KINDS * KINDS + GAPS + LENGTHS
PIECE = 1 << 20


def term_counts(text: bytes) -> np.ndarray:
    """How often a text has each of its terms, by their three families scaled to shares of one.

    Terms are pairs of neighbouring kinds of byte, how many words ago a word last occurred (in powers
    of two, first occurrences apart) and word lengths. They tell prose from tables, shouting, markup
    debris and repetition in any language.
    """
    counts = np.zeros(TERMS, np.float32)
    codes = np.frombuffer(text, np.uint8)
    for start in range(0, len(codes), PIECE):
        kinds = KIND_OF[codes[start : start + PIECE + 1]]
        counts[: KINDS * KINDS] += np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS)
    words = text.split()
    if words:
        last: dict[bytes, int] = {}
        gaps = []
        for i, word in enumerate(words):
            gaps.append((i - last.get(word, i)).bit_length())
            last[word] = i
        counts[-GAPS - LENGTHS : -LENGTHS] = np.bincount(np.minimum(gaps, GAPS - 1), minlength=GAPS)
        counts[-LENGTHS:] = np.bincount([min(len(word), LENGTHS) - 1 for word in words], minlength=LENGTHS)
    for family in (slice(0, KINDS * KINDS), slice(-GAPS - LENGTHS, -LENGTHS), slice(-LENGTHS, None)):
        counts[family] /= max(1, counts[family].sum())
    return np.sqrt(counts)


@dataclass
class LabelledVectors:
    """Unit latent vectors of labelled documents, and what takes other documents into their space."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray, dimensions: int) -> "LabelledVectors":
        weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        _, vectors = np.linalg.eigh((counts * weights).T @ (counts * weights))
        axes = np.ascontiguousarray(vectors[:, ::-1][:, :dimensions], np.float32)
        fitted = cls(weights, axes, np.zeros((0, dimensions), np.float32), labels.astype(np.float32), float(labels.mean()))
        fitted.vectors = fitted.place(counts)
        return fitted

    def place(self, counts: np.ndarray) -> np.ndarray:
        placed = (counts * self.weights) @ self.axes
        return placed / np.maximum(np.linalg.norm(placed, axis=1, keepdims=True), 1e-12)

    def scores(self, counts: np.ndarray, neighbours: int, sharpness: float) -> np.ndarray:
        """Share of label 1 among the nearest labelled documents, weighted by similarity."""
        close = self.place(counts) @ self.vectors.T
        k = min(neighbours, close.shape[1])
        nearest = np.argpartition(close, -k, axis=1)[:, -k:]
        weight = np.exp(sharpness * (np.take_along_axis(close, nearest, axis=1) - 1))
        votes = (weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1)
        return np.where(counts.any(axis=1), votes, self.prior).astype(np.float64)


def quality_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality", sample: int = 4000, dimensions: int = 48) -> LabelledVectors | None:
    """Place labelled documents in a latent-semantic space; None if there are none.

    At most ``sample`` labelled documents are used, drawn by a hash of the id, so what the driver holds
    and sends to the tasks has a fixed bound. Labels other than 0 and 1, and null ids, teach nothing; an
    id labelled twice counts with the larger label.
    """
    known = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
    chosen = known.groupBy(F.col(id_column).alias("id")).agg(F.max(label_column).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(sample)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")
    rows = texts.select("id", "label", _counts("text").alias("counts")).dropDuplicates(["id"]).collect()
    if not rows:
        return None
    rows.sort(key=lambda row: row["id"])
    counts = np.vstack([np.frombuffer(row["counts"], np.float32) for row in rows])
    return LabelledVectors.fit(counts, np.array([row["label"] for row in rows]), dimensions)


@F.arrow_udf(BinaryType())
def _counts(texts: pa.Array) -> pa.Array:
    return pa.array([term_counts(text).tobytes() for text in utf8(texts)], pa.binary())


def quality_score(text: Column, model: LabelledVectors | None, neighbours: int = 25, sharpness: float = 20.0,
                  block_rows: int = 512) -> Column:
    """How likely a text's quality label is 1, from 0 to 1, as a column.

    The text's cosine products with all labelled documents of ``model`` are computed exactly, in blocks
    of ``block_rows`` texts, and its ``neighbours`` nearest vote with weights by similarity. Only the
    text counts. A null or empty text scores the share of label 1 among the labelled documents, and
    without a model every text scores 0.5.
    """
    if model is None:
        return F.lit(0.5)
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        texts = utf8(texts)
        blocks = [np.vstack([term_counts(text) for text in texts[i : i + block_rows]]) for i in range(0, len(texts), block_rows)]
        return pa.array(np.concatenate([shared.value.scores(block, neighbours, sharpness) for block in blocks] or [np.zeros(0)]))

    return score(text)
