"""Documents that contain benchmark items, found by SimHash fingerprints of item-sized windows."""

from collections import Counter
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from crashscope.llm.common import ASCII_LOWER, field, utf8

SEED = 7
BLOCKS = 8
FILTER_BITS = 20
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
WORD_BYTES = ASCII_LOWER.translate(bytes(32 if c in PUNCTUATION else c for c in range(256)))
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """One 64-bit hash per word shingle; a text with fewer words is one shingle.

    Case of A-Z and ASCII punctuation don't count.
    """
    words = text.translate(WORD_BYTES).split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter((xxhash.xxh64_intdigest(word, SEED) for word in words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i : i + len(mixed)]) * MIX
        mixed ^= mixed >> np.uint64(29)
    return mixed


def bit_sums(hashes: np.ndarray) -> np.ndarray:
    """Running sums of each of the 64 bits, starting with zeros."""
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return np.vstack([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])


def window_prints(sums: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash, as eight bytes, of the ``length`` shingles from each start; each occurrence counts."""
    return np.packbits(2 * (sums[starts + length] - sums[starts]) > length, axis=1)


@dataclass
class ItemIndex:
    """Benchmark items by their number of shingles, each size with its own block tables.

    Two fingerprints within ``radius`` bits agree on one of eight bytes up to ``radius // 8`` bits.
    ``near[block, byte, item]`` says whether an item's byte is that close, so looking up a window's
    eight bytes finds every item within the radius.
    """

    shingles: list[np.ndarray]
    radius: int

    def __post_init__(self):
        byte = np.arange(256, dtype=np.uint8)
        close = np.bitwise_count(byte[:, None] ^ byte) <= self.radius // BLOCKS
        self.sizes = {}
        for size in sorted({len(s) for s in self.shingles}):
            items = [i for i, s in enumerate(self.shingles) if len(s) == size]
            prints = np.vstack([window_prints(bit_sums(self.shingles[i]), np.zeros(1, int), size) for i in items])
            self.sizes[size] = np.array(items), prints, np.stack([close[:, prints[:, b]] for b in range(BLOCKS)])
        self.known = np.unique(np.concatenate(self.shingles))
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.known >> np.uint64(64 - FILTER_BITS)] = True
        self.counts = [Counter(s.tolist()) for s in self.shingles]

    def similar(self, hashes: np.ndarray, similarity: float) -> dict[int, float]:
        """Items that some window is similar enough to, each with its best similarity."""
        best: dict[int, float] = {}
        maybe = np.flatnonzero(self.filter[hashes >> np.uint64(64 - FILTER_BITS)])
        nearest = np.minimum(np.searchsorted(self.known, hashes[maybe]), len(self.known) - 1)
        hits = maybe[self.known[nearest] == hashes[maybe]]
        if not len(hits):
            return best
        reach, least = max(self.sizes), similarity / (1 + similarity)
        for group in np.split(hits, np.flatnonzero(np.diff(hits) > reach) + 1):
            first = max(0, group[0] - reach)
            region = hashes[first : group[-1] + reach]
            held = np.bincount(group - first + 1, minlength=len(region) + 1).cumsum()
            sums = bit_sums(region)
            for size, (items, prints, near) in self.sizes.items():
                length = min(size, len(region))  # only a whole text is shorter than an item
                starts = np.flatnonzero(held[length:] - held[:-length] >= least * (length + size) - 1e-9)
                windows = window_prints(sums, starts, length)
                found = np.zeros((len(starts), len(items)), bool)
                for block in range(BLOCKS):
                    found |= near[block, windows[:, block]]
                window, item = np.nonzero(found)
                close = np.bitwise_count(windows[window] ^ prints[item]).sum(axis=1) <= self.radius
                for start, i in zip(starts[window[close]], items[item[close]].tolist()):
                    common = (Counter(region[start : start + length].tolist()) & self.counts[i]).total()
                    score = common / (length + size - common)
                    if score >= similarity and score > best.get(i, 0):
                        best[i] = score
        return best


def _scan(docs: DataFrame, items: list, id_column: str, text_column: str, item_type,
          shingle_words: int, similarity: float, radius: int) -> DataFrame:
    """``(id, found)`` of the documents that contain any of ``items``."""
    ids = [item for item, _ in items]
    index = docs.sparkSession.sparkContext.broadcast(ItemIndex([shingles for _, shingles in items], radius))
    kind = pa.list_(pa.struct([("item_id", to_arrow_type(item_type)), ("similarity", pa.float64())]))

    def batches(parts):
        for rows in parts:
            found = [index.value.similar(shingle_hashes(text, shingle_words), similarity) for text in utf8(rows.column(1))]
            dirty = pa.array([i for i, x in enumerate(found) if x], pa.int64())
            lists = [[{"item_id": ids[i], "similarity": s} for i, s in sorted(x.items())] for x in found if x]
            yield pa.RecordBatch.from_arrays([rows.column(0).take(dirty), pa.array(lists, kind)], ["id", "found"])

    schema = f"{field(docs, id_column, 'id')}, found array<struct<item_id: {item_type.simpleString()}, similarity: double>>"
    return docs.select(id_column, text_column).mapInArrow(batches, schema)


def contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 item_column: str = "item_id", item_text: str = "text", shingle_words: int = 5,
                 similarity: float = 0.8, radius: int = 23, block_items: int = 20_000) -> DataFrame:
    """``(id_column, contaminated, n_items, items)`` for every row of ``docs``.

    ``items`` lists the benchmark items that the document contains, by ``item_id``, with the best
    ``similarity`` of a window: common over all shingles, each weighted by how often it occurs in
    window and item. A window has as many shingles as the item; a text with fewer is one window. Its
    SimHash fingerprint must lie within ``radius`` bits of the item's, which the lookup guarantees to
    find, and its exact similarity must reach ``similarity``. Windows are only opened where enough
    shingles belong to some item, since no other window can be that similar.

    A text or item with fewer than ``shingle_words`` words is one shingle, so a short item is found
    only as a whole short document. Null, empty and blank texts contain nothing, and such items
    occur nowhere. Repeated documents keep a row each, and rows that share an id share their items;
    repeated items are each reported. With an empty benchmark no document is contaminated.

    The items are the query set of this search. They are sent to the tasks in blocks of about
    ``block_items``, one pass over the documents for each block, so a larger benchmark takes longer
    rather than more memory.
    """
    queries = benchmark.select(F.col(item_column).alias("item"), F.col(item_text).alias("text")).where("text is not null")
    passes = max(1, -(-queries.count() // block_items))
    found = []
    for number in range(passes):
        block = queries.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number).orderBy("item", "text").collect()
        items = [(row["item"], shingle_hashes(row["text"].encode(), shingle_words)) for row in block]
        items = [(item, shingles) for item, shingles in items if len(shingles)]
        if items:
            found.append(_scan(docs, items, id_column, text_column, queries.schema["item"].dataType,
                               shingle_words, similarity, radius))
    ids = docs.select(F.col(id_column).alias("id"))
    if not found:
        kind = f"array<struct<item_id: {queries.schema['item'].dataType.simpleString()}, similarity: double>>"
        return ids.select(F.col("id").alias(id_column), F.lit(False).alias("contaminated"), F.lit(0).alias("n_items"),
                          F.expr(f"cast(array() as {kind})").alias("items"))
    each = reduce(DataFrame.unionAll, found).select(F.col("id").alias("dirty"), F.explode("found").alias("item"))
    each = each.groupBy("dirty").agg(F.sort_array(F.collect_set("item")).alias("items"))
    joined = ids.join(each, F.col("id").eqNullSafe(F.col("dirty")), "left")
    items = F.coalesce("items", F.expr("array()"))
    return joined.select(F.col("id").alias(id_column), F.col("items").isNotNull().alias("contaminated"),
                         F.size(items).alias("n_items"), items.alias("items"))
