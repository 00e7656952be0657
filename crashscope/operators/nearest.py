"""The nearest known place of every place, exact at any distance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashscope.operators.lineage import kept

#: Each level has cells an eighth as wide as the one before, from 32 degrees down to about 14 metres.
LEVELS = (-5, -2, 1, 4, 7, 10, 13)


#: Where a first known place nearby is looked for: cells a quarter as wide each.
FIRST_LEVELS = range(-5, 14, 2)


def _cell(level: int) -> Column:
    """A place's cell; places off the map belong to the cells at its edge."""
    index = lambda c: F.floor(F.greatest(F.lit(-360.0), F.least(F.lit(360.0), F.col(c))) * 2.0**level)
    return F.struct(index("lat").alias("y"), index("lng").alias("x"))


def _squared(lat: Column, lng: Column, stretch: float) -> Column:
    return lat * lat + stretch * (lng * lng)


def _first_bounds(places: DataFrame, spots: DataFrame, stretch: float) -> DataFrame:
    """``places`` with the squared distance ``near`` of some known place in the smallest cell that has one.

    It is infinite for places that share no cell with a known one.
    """
    keys = F.explode(F.array(*[F.struct(F.lit(level).alias("level"), _cell(level).alias("cell")) for level in FIRST_LEVELS])).alias("key")
    some = spots.select("lat", "lng", keys).groupBy("key").agg(F.min(F.struct("lat", "lng")).alias("some"))
    distance = _squared(F.col("lat") - F.col("some.lat"), F.col("lng") - F.col("some.lng"), stretch)
    return places.select("lat", "lng", keys).join(some.hint("merge"), "key", "left").groupBy("lat", "lng").agg(
        F.coalesce(F.min(distance), F.lit(float("inf"))).alias("near"))


def nearest_known(places: DataFrame, known: DataFrame, stretch: float) -> DataFrame:
    """``(lat, lng, id, value)`` for every distinct ``(lat, lng)`` of ``places``: its nearest row of ``known``.

    ``known`` has ``lat``, ``lng``, ``id`` and ``value``. The nearest row has the smallest sum of the
    squared difference of latitude and ``stretch`` times that of longitude; the smallest id decides
    ties. Neither table may hold a null or infinite coordinate. If nothing is known, there are no rows.

    The search goes from wide cells to narrow ones. Of each cell only the extent of its known places is
    looked at, and cells that are certainly farther than another are left out, so a place is compared
    with the few rows around its nearest one, wherever that is. Most cells are left out before the
    shuffle, as farther than a known place that was found nearby at first.
    """
    spots = kept(known.groupBy("lat", "lng").agg(F.min(F.struct("id", "value")).alias("row")), "spots")
    left = kept(_first_bounds(places, spots, stretch), "bounds").withColumn("cell", F.lit(0))
    parent = F.lit(0)
    for level in LEVELS:
        cells = spots.groupBy(parent.alias("cell"), _cell(level).alias("part")).agg(
            *[f(c).alias(f"{c}_{n}") for c in ("lat", "lng") for n, f in (("min", F.min), ("max", F.max))])
        gap = lambda c: F.greatest(F.lit(0.0), F.col(f"{c}_min") - F.col(c), F.col(c) - F.col(f"{c}_max"))
        reach = lambda c: F.greatest(F.abs(F.col(c) - F.col(f"{c}_min")), F.abs(F.col(c) - F.col(f"{c}_max")))
        found = left.join(cells, "cell").select(
            "lat", "lng", "near", F.col("part").alias("cell"), _squared(gap("lat"), gap("lng"), stretch).alias("least"),
            _squared(reach("lat"), reach("lng"), stretch).alias("most"))
        # The margin is far above rounding errors, so no tie is lost.
        found = found.where("least <= near * (1 + 1e-9)").withColumn("bound", F.min("most").over(Window.partitionBy("lat", "lng")))
        left = found.where("least <= bound * (1 + 1e-9)").select("lat", "lng", "near", "cell")
        parent = _cell(level)
    rows = spots.select(parent.alias("cell"), F.col("lat").alias("_lat"), F.col("lng").alias("_lng"), "row")
    distance = _squared(F.col("lat") - F.col("_lat"), F.col("lng") - F.col("_lng"), stretch)
    best = left.join(rows, "cell").groupBy("lat", "lng").agg(F.min(F.struct(distance.alias("distance"), "row.id", "row.value")).alias("best"))
    return best.select("lat", "lng", "best.id", "best.value")
