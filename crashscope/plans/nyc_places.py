"""New York City crashes by borough and intersection, with missing boroughs completed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashscope.operators.counting import COUNT, rank_by_count
from crashscope.operators.lineage import kept
from crashscope.operators.nearest import nearest_known
from crashscope.plans.nyc import nyc_table

#: Squared length of a degree of longitude in New York, in squared degrees of latitude.
LNG_STRETCH = 0.575


def _filled(text: Column) -> Column:
    """Text without outer blanks, null if nothing is left."""
    return F.nullif(F.trim(text), F.lit(""))


def boroughs_completed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every crash's borough, and whether it was given or comes from the zip code or the nearest crash.

    A missing borough is the commonest one given with the same zip code, or else that of the nearest
    crash with a given borough. Without a zip code and a position it stays null.
    """
    crashes = nyc_table(spark, source_dir).dropDuplicates(["collision_id"])
    on_map = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")) & (F.col(c) != 0) for c in ("latitude", "longitude")]
    place = lambda c: F.when(on_map[0] & on_map[1], F.col(c))
    crashes = kept(crashes.select(
        "collision_id", F.upper(_filled(F.col("borough"))).alias("given"), _filled(F.col("zip_code")).alias("zip"),
        place("latitude").alias("lat"), place("longitude").alias("lng")), "crashes")

    given = crashes.where("given is not null")
    counts = given.where("zip is not null").groupBy("zip", "given").count()
    by_zip = counts.groupBy("zip").agg(F.min(F.struct(-F.col("count"), "given"))["given"].alias("by_zip"))
    zipped = crashes.join(by_zip, "zip", "left")

    unplaced = zipped.where("given is null and by_zip is null and lat is not null")
    known = given.where("lat is not null").select("lat", "lng", F.col("collision_id").alias("id"), F.col("given").alias("value"))
    near = nearest_known(unplaced, known, LNG_STRETCH).select("lat", "lng", F.col("value").alias("near"))
    ways = {"given": "given", "zip": "by_zip", "nearest": "near"}
    return zipped.join(near, ["lat", "lng"], "left").select(
        "collision_id", F.coalesce(*ways.values()).alias("borough"),
        F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(way)) for way, c in ways.items()]).alias("filled_by"))


def intersection_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every intersection's crashes, and its rank by the people injured or killed there.

    A crash reported twice counts once. The order in which a record names the two streets doesn't
    matter. Intersections of the same streets in different boroughs are different ones.
    """
    street = lambda c: _filled(F.regexp_replace(F.upper(c), " +", " "))
    crashes = nyc_table(spark, source_dir)
    crashes = crashes.withColumns({"_on": street("on_street_name"), "_cross": street("cross_street_name")}).where("_on is not null and _cross is not null")
    crashes = crashes.dropDuplicates([c for c in crashes.columns if c != "collision_id"])
    placed = crashes.join(boroughs_completed(spark, source_dir).select("collision_id", F.col("borough").alias("_borough")), "collision_id")
    people = lambda what: F.sum(F.coalesce(f"number_of_persons_{what}", F.lit(0.0))).alias(what)
    corners = placed.groupBy(F.col("_borough").alias("borough"), F.least("_on", "_cross").alias("street_1"), F.greatest("_on", "_cross").alias("street_2")).agg(
        F.count("*").alias("crashes"), people("injured"), people("killed"))
    ranked = rank_by_count(corners.withColumn(COUNT, F.col("injured") + F.col("killed")))
    return ranked.select("borough", "street_1", "street_2", F.col("crashes").alias(COUNT), "injured", "killed", "rank")
