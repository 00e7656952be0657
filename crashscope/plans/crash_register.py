"""One register of crashes, in which a crash that two sources report stands once."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashscope.functions.dates import clock_seconds, wall_clock_number
from crashscope.operators.lineage import kept
from crashscope.operators.matching import match_closest
from crashscope.operators.ordering import numbered
from crashscope.plans.deliveries import current_rows


POINT = ["at", "lat", "lng"]


def _reports(df: DataFrame, source: str, ident: str, at: Column, lat: str, lng: str) -> DataFrame:
    """Distinct reports of a source; time and place are null unless all three are known."""
    placed = at.isNotNull() & (F.col(lat) != 0) & (F.col(lng) != 0) & ~F.isnan(lat) & ~F.isnan(lng)
    values = {"at": at.cast("decimal(20,6)"), "lat": F.col(lat), "lng": F.col(lng)}
    return df.select(F.lit(source).alias("source"), F.col(ident).cast("string").alias("crash_id"),
                     *[F.when(placed, value).alias(name) for name, value in values.items()]).distinct()


def _close_points(us: DataFrame, city: DataFrame, seconds: int, degrees: float) -> DataFrame:
    """The US and city points that are close in time and place, and their distance.

    A point is a time and place without the crashes there. City points are entered in every map cell and
    period from which they can be reached, so that a US point looks in its own only. Both are much wider
    than the reach, so that most city points are entered once or twice.
    """
    width, reach, period = 8 * degrees, 1.01 * degrees, 4 * seconds
    cell = lambda value, size: F.floor(value / size).cast("long")
    cells = lambda value, size, far: F.explode(F.sequence(cell(value - far, size), cell(value + far, size)))

    near = city.select(*[F.col(c).alias(f"city_{c}") for c in POINT], cells(F.col("at"), period, seconds).alias("slot"))
    near = near.withColumn("row", cells(F.col("city_lat"), width, reach)).withColumn("column", cells(F.col("city_lng"), width, reach))
    own = us.select(*POINT, cell(F.col("at"), period).alias("slot"), cell(F.col("lat"), width).alias("row"), cell(F.col("lng"), width).alias("column"))
    apart = F.abs(F.col("at") - F.col("city_at"))
    north, east = F.abs(F.col("lat") - F.col("city_lat")), F.abs(F.col("lng") - F.col("city_lng"))
    close = own.join(near.hint("merge"), ["slot", "row", "column"]).where((apart <= seconds) & (north <= degrees) & (east <= degrees))
    distance = F.struct(F.floor(apart).cast("long").alias("seconds"), (north + east).alias("degrees"))
    return close.select(*POINT, *[f"city_{c}" for c in POINT], distance.alias("distance"))


def crash_register(spark: SparkSession, source_dir: str, seconds: int = 1800, degrees: float = 0.005) -> DataFrame:
    """Every crash once: US crashes linked to the city log's report of the same crash, and all others alone.

    Reports are of one crash if they are at most ``seconds`` and ``degrees`` apart. The closest are
    linked first, and none twice. Crashes with equal times and places are compared as one, so places with
    very many reports at one moment don't multiply.
    """
    us, chicago, nyc = current_rows(spark, source_dir)
    midnight = wall_clock_number(F.col("crash_day").cast("timestamp_ntz"))
    reports = kept(reduce(DataFrame.unionByName, [
        _reports(us, "us", "id", wall_clock_number("start_ts"), "start_lat", "start_lng"),
        _reports(chicago, "chicago", "crash_record_id", wall_clock_number("crash_ts"), "latitude", "longitude"),
        _reports(nyc, "nyc", "collision_id", midnight + clock_seconds("crash_time"), "latitude", "longitude")]), "reports")

    # Only reports that are close to one of the other side can be linked, so only these are grouped and numbered.
    sides = [reports.where("at is not null").where(side) for side in ("source = 'us'", "source != 'us'")]
    close = kept(_close_points(*[side.select(*POINT).distinct() for side in sides], seconds, degrees), "close")
    reached = [close.select(*POINT).distinct(), close.select(*[F.col(f"city_{c}").alias(c) for c in POINT]).distinct()]
    near = kept(reduce(DataFrame.unionByName, [side.join(points, POINT, "left_semi") for side, points in zip(sides, reached)]), "near")

    # Crashes of one source that were reported at the same of these times and places share a spot.
    ident = F.struct("source", "crash_id").alias("id")
    marks = [F.bit_xor(F.xxhash64(F.lit(seed), *POINT)) for seed in (0, 1)]
    crashes = near.groupBy("source", "crash_id").agg(F.concat_ws(":", "source", F.count("*"), *marks).alias("spot"))
    members = kept(numbered(crashes.select("spot", ident), "spot", ["id"]), "spots")
    first = members.where("place = 0").select("spot", "id.source", "id.crash_id")
    places = kept(near.join(first, ["source", "crash_id"]), "places")
    left = places.where("source = 'us'").select(*POINT, F.col("spot").alias("left"))
    right = places.where("source != 'us'").select(*[F.col(c).alias(f"city_{c}") for c in POINT], F.col("spot").alias("right"))
    pairs = close.join(left, POINT).join(right, [f"city_{c}" for c in POINT]).groupBy("left", "right").agg(F.min("distance").alias("distance"))
    links = kept(match_closest(pairs, members), "register")

    linked = links.select(F.inline(F.array("left_id", "right_id")))
    alone = reports.select("source", "crash_id").distinct().join(linked, ["source", "crash_id"], "left_anti")
    is_us = F.col("source") == "us"
    return links.select(
        F.col("left_id.crash_id").alias("us_crash_id"), F.col("right_id.source").alias("city_source"), F.col("right_id.crash_id").alias("city_crash_id"),
        F.col("distance.seconds").alias("seconds_apart"), F.col("distance.degrees").alias("degrees_apart"),
    ).unionByName(alone.select(
        F.when(is_us, F.col("crash_id")).alias("us_crash_id"), F.when(~is_us, F.col("source")).alias("city_source"),
        F.when(~is_us, F.col("crash_id")).alias("city_crash_id"), F.lit(None).cast("long").alias("seconds_apart"), F.lit(None).cast("double").alias("degrees_apart")))
