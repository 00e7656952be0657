"""Connected components of a graph given as links, by alternating star contractions."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashscope.operators.lineage import kept


def _upward(links: DataFrame) -> DataFrame:
    """Distinct links as (child, parent) with parent < child."""
    return (
        links.where("child != parent")
        .select(F.greatest("child", "parent").alias("child"), F.least("child", "parent").alias("parent"))
        .distinct()
    )


def _contract_large(links: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours on the smallest node in its neighbourhood."""
    both = links.select(F.col("child").alias("node"), F.col("parent").alias("other")).unionAll(
        links.select(F.col("parent").alias("node"), F.col("child").alias("other"))
    )
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return both.where("other > node").join(least, "node").select(
        F.col("other").alias("child"), F.col("least").alias("parent")
    )


def _contract_small(links: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("child").agg(F.min("parent").alias("least"))
    moved = links.join(least, "child").select(F.col("parent").alias("child"), F.col("least").alias("parent"))
    return moved.unionAll(least.select("child", F.col("least").alias("parent")))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(child, parent))")).first())


def connected_components(first: DataFrame, *more: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node; the root is the smallest node of its component.

    Takes tables of two columns of one type, each row a link. Repeated links, links in both
    directions and links of a node to itself are fine; a node with no other link has no row. Every
    step is an aggregation and a join on the node, so a node with very many links is pre-aggregated
    and then split like any skewed join side. The number of steps grows with the logarithm of the
    longest chain.
    """
    links = reduce(DataFrame.unionAll, [x.toDF("child", "parent") for x in (first, *more)])
    links = kept(_upward(links), "links")
    before, now = None, _state(links)
    while now != before and now[0]:
        links = kept(_upward(_contract_small(_upward(_contract_large(links)))), "links")
        before, now = now, _state(links)
    roots = links.select(F.col("parent").alias("node"), F.col("parent").alias("root")).distinct()
    return links.select(F.col("child").alias("node"), F.col("parent").alias("root")).unionAll(roots)
