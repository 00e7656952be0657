"""Crash counts for the tiles of a web map, stored so that any view reads only its own part."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashscope.operators.counting import COUNT
from crashscope.session import fresh_dir
from crashscope.sources.readers import read_table

DEEPEST_ZOOM = 14
TILES = f"x int, y int, {COUNT} bigint, zoom int"


def _along_curve(x: Column, y: Column) -> Column:
    """Place of a tile on a curve that keeps neighbouring tiles close: the bits of x and y in turn."""
    def spread(value: Column) -> Column:
        for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
            value = value.bitwiseOR(F.shiftleft(value, shift)).bitwiseAND(F.lit(mask).cast("long"))
        return value
    return spread(x.cast("long")).bitwiseOR(F.shiftleft(spread(y.cast("long")), 1))


def write_tiles(crashes: DataFrame, path: str) -> None:
    """Count crashes by tile for every zoom and store the counts by zoom, neighbours together.

    Crashes are counted once, at the deepest zoom. Each tile there then counts for the tile above it at
    every other zoom, which is right because zooming out halves both numbers.
    """
    world = 2**DEEPEST_ZOOM
    latitude = F.radians("start_lat")
    x = world * (F.col("start_lng") + 180) / 360
    y = world * (1 - F.ln(F.tan(latitude) + 1 / F.cos(latitude)) / math.pi) / 2
    placed = crashes.select(x.alias("x"), y.alias("y")).where((F.col("x") >= 0) & (F.col("x") < world) & (F.col("y") >= 0) & (F.col("y") < world))
    deepest = placed.groupBy(F.floor("x").cast("int").alias("x"), F.floor("y").cast("int").alias("y")).agg(F.count("*").alias("n"))
    above = F.array(*[F.struct(F.lit(zoom).alias("zoom"), F.shiftright("x", DEEPEST_ZOOM - zoom).alias("x"), F.shiftright("y", DEEPEST_ZOOM - zoom).alias("y"))
                      for zoom in range(DEEPEST_ZOOM + 1)])
    tiles = deepest.select("n", F.inline(above)).groupBy("zoom", "x", "y").agg(F.sum("n").alias(COUNT))
    order = ["zoom", _along_curve(F.col("x"), F.col("y"))]
    tiles.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("zoom").parquet(path)


def read_tiles(spark: SparkSession, path: str, zoom: int | None = None, west: int = 0, east: int = 2**DEEPEST_ZOOM,
               north: int = 0, south: int = 2**DEEPEST_ZOOM) -> DataFrame:
    """Stored tiles of one zoom, or all, within a rectangle of tile numbers, both ends included."""
    tiles = spark.read.schema(TILES).parquet(path).select("zoom", "x", "y", COUNT)
    tiles = tiles if zoom is None else tiles.where(F.col("zoom") == zoom)
    return tiles if (west, east, north, south) == (0, 2**DEEPEST_ZOOM) * 2 else tiles.where(F.col("x").between(west, east) & F.col("y").between(north, south))


def map_tiles(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """The map tiles of the US export, written to ``path``, a new folder by default, and read back."""
    path = path or fresh_dir(spark, "tiles")
    write_tiles(read_table(spark, source_dir, "us_crashes"), path)
    return read_tiles(spark, path)
