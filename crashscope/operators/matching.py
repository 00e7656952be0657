"""One-to-one matching of two sides by distance, closest pairs first."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashscope.operators.lineage import kept


def match_closest(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """``(left_id, right_id, distance)`` of the pairs that are linked when pairs are taken closest first.

    Ids come in groups that are interchangeable but for their order: ``members`` has ``(spot, id, place,
    size)``, with places from 0 in the order of ids, and ``pairs`` has ``(left, right, distance)`` between
    spots, where ``distance`` may be a struct. Pairs of ids are taken by distance, then left id, then
    right id, and a pair with an id that is linked already is passed over.

    Taking pairs one by one would need a single task. But a pair that comes first among all pairs of
    both its spots can be linked at once, wherever others stand, and if no other pair of these spots is
    as close, so can as many of their ids as both have left. So each round links many pairs all over the
    table, and the result is that of going through them in order.
    """
    sizes = members.where("place = 0")
    sides = [sizes.select(F.col("spot").alias(side), F.col("size").alias(f"{side}_size"), F.lit(0).cast("long").alias(f"{side}_taken")) for side in ("left", "right")]
    open_pairs = kept(pairs.join(sides[0], "left").join(sides[1], "right"), "pairs")
    rounds = []
    while not open_pairs.isEmpty():
        ranked = open_pairs
        for side in ("left", "right"):
            following = members.select(F.col("spot").alias(side), F.col("place").alias(f"{side}_taken"), F.col("id").alias(f"{side}_next"))
            ranked = ranked.join(following, [side, f"{side}_taken"])
        ranked = ranked.withColumn("order", F.struct("distance", "left_next", "right_next"))
        for side in ("left", "right"):
            ranked = ranked.withColumn(f"{side}_first", F.min("order").over(Window.partitionBy(side))).withColumn(
                f"{side}_ties", F.count("*").over(Window.partitionBy(side, "distance")))
        alone = (F.col("left_ties") == 1) & (F.col("right_ties") == 1)
        both = F.least(F.col("left_size") - F.col("left_taken"), F.col("right_size") - F.col("right_taken"))
        links = ranked.where("order = left_first and order = right_first").select(
            "left", "right", "distance", "left_taken", "right_taken", F.when(alone, both).otherwise(1).alias("n"))
        rounds.append(kept(links, "links"))
        for side in ("left", "right"):
            moved = rounds[-1].select(side, F.col("n").alias("_n"))
            taken = F.col(f"{side}_taken") + F.coalesce("_n", F.lit(0))
            open_pairs = open_pairs.join(moved, side, "left").withColumn(f"{side}_taken", taken).drop("_n").where(f"{side}_taken < {side}_size")
        open_pairs = kept(open_pairs, "pairs")
    if not rounds:
        rounds = [open_pairs.select("left", "right", "distance", "left_taken", "right_taken", F.lit(0).cast("long").alias("n"))]

    links = reduce(DataFrame.unionByName, rounds)
    left = members.select(F.col("spot").alias("left"), F.col("id").alias("left_id"), "place")
    right = members.select(F.col("spot").alias("right"), F.col("id").alias("right_id"), F.col("place").alias("right_place"))
    linked = links.join(left, "left").where("place >= left_taken and place < left_taken + n").withColumn(
        "right_place", F.col("place") - F.col("left_taken") + F.col("right_taken"))
    return linked.join(right, ["right", "right_place"]).select("left_id", "right_id", "distance")
