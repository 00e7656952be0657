"""A small test for whether a row's key may be among many others, so that most rows need no join."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

PAGE_BITS = 1 << 15


@dataclass
class KeyFilter:
    """A bitmap that every task gets, with a bit for each place that a known hash has."""

    bitmap: Broadcast
    size: int

    def place(self, hashed: Column) -> Column:
        return F.pmod(hashed, F.lit(self.size))

    def passes(self, places: pa.Array) -> pa.Array:
        """Which of these places are taken, for use within a task."""
        places = places.to_numpy(zero_copy_only=False)
        return pa.array(self.bitmap.value[places >> 3] >> (places & 7) & 1 == 1)

    def test(self, hashed: Column) -> Column:
        """The same as a column of a hash."""
        return F.arrow_udf(self.passes, BooleanType())(self.place(hashed))


def _place(hashed: Column, pages: int) -> tuple[Column, Column]:
    """The page of a hash and its bit there."""
    place = F.pmod(hashed, F.lit(pages * PAGE_BITS))
    return F.shiftright(place, 15).cast("int"), place.bitwiseAND(F.lit(PAGE_BITS - 1))


def _pages(keys: DataFrame, key_bits: int, most_pages: int) -> tuple[DataFrame, int]:
    """``(page, bits)`` of every page that isn't empty, and the number of pages."""
    (name,) = keys.columns
    pages = min(most_pages, max(1, -(-keys.count() * key_bits // PAGE_BITS)))
    page, bit = _place(F.col(name), pages)
    return keys.select(page.alias("page"), bit.alias("bit")).groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits")), pages


def passing(rows: DataFrame, hashed: str, keys: DataFrame, key_bits: int = 16, most_pages: int = 1 << 14) -> DataFrame:
    """The ``rows`` whose ``hashed`` is among the hashes in the one column of ``keys``, and a few others.

    The same bitmap as in :func:`key_filter`, but as a broadcast table, for jobs without Python tasks.
    """
    found, pages = _pages(keys, key_bits, most_pages)
    page, bit = _place(F.col(hashed), pages)
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    taken = F.getbit(byte, bit.bitwiseAND(F.lit(7)).cast("int")) == 1
    return rows.join(F.broadcast(found), (page == F.col("page")) & taken, "left_semi")


def key_filter(keys: DataFrame, key_bits: int = 32, most_pages: int = 1 << 14) -> KeyFilter:
    """A test that passes all hashes in the one column of ``keys``, and about one in ``key_bits`` others.

    The bitmap has ``key_bits`` bits for each hash but at most ``most_pages`` pages of 4 KB (64 MB), so
    with over 16 million keys more and more other hashes pass. What passes still has to be joined with
    the keys.
    """
    found, pages = _pages(keys, key_bits, most_pages)
    bitmap = np.zeros((pages, PAGE_BITS // 8), np.uint8)
    for row in found.collect():
        bitmap[row["page"]] = np.frombuffer(row["bits"], np.uint8)
    return KeyFilter(keys.sparkSession.sparkContext.broadcast(bitmap.ravel()), pages * PAGE_BITS)
