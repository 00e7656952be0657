"""Stored counts that each delivery brings up to date, without reading older deliveries again.

Layout: ``<root>/entries/version=<v>`` holds what one delivery said of its records, as narrow rows of
key, section and item; ``<root>/counts/version=<v>`` holds all counts after it; ``<root>/manifest``
lists the versions. A delivery counts from the moment its line is in the manifest, so a job that stops
before leaves the store as it was. One job writes at a time.
"""

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashscope.operators.counting import COUNT


def _versions(spark: SparkSession, root: str) -> list[str]:
    """The versions of the store, oldest first; none for a new store."""
    try:
        return sorted(row["version"] for row in spark.read.schema("version string").parquet(f"{root}/manifest").collect())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _read(spark: SparkSession, root: str, part: str, schema: str, versions: list[str]) -> DataFrame:
    paths = [f"{root}/{part}/version={version}" for version in versions]
    return spark.read.schema(f"{schema}, version string").option("basePath", f"{root}/{part}").parquet(*paths)


def _entries(records: DataFrame, key: str, sections: dict[str, Column]) -> DataFrame:
    """Distinct (key, section, item) of the records, and one entry without a section for every key."""
    items = [F.struct(F.lit(name).alias("section"), item.cast("string").alias("item")) for name, item in sections.items()]
    known = F.array(F.struct(F.lit(None).cast("string").alias("section"), F.lit(None).cast("string").alias("item")), *items)
    each = records.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.inline(known))
    return each.where("section is null or item is not null").distinct()


def apply_delivery(records: DataFrame, root: str, key: str, sections: dict[str, Column]) -> None:
    """Add a delivery to the store at ``root``, which is made if there is none.

    All records that a delivery holds under a key replace the ones that the store has under it. What
    was stored of the delivered keys is taken off the counts and what they now say is added, so the
    same delivery applied twice changes nothing. Of older deliveries only the entries of delivered keys
    are used; their records aren't read.
    """
    spark = records.sparkSession
    versions = _versions(spark, root)
    version = f"{len(versions):06d}-{uuid.uuid4().hex[:12]}"
    written = f"{root}/entries/version={version}"
    entries = _entries(records, key, sections)
    entries.repartitionByRange("key").sortWithinPartitions("key").write.parquet(written)
    new = spark.read.schema(entries.schema).parquet(written)
    changes = [new.select("section", "item", F.lit(1).cast("long").alias(COUNT))]
    if versions:
        key_type = entries.schema["key"].dataType.simpleString()
        stored = _read(spark, root, "entries", f"key {key_type}, section string, item string", versions)
        stored = stored.join(new.where("section is null").select("key"), "key", "left_semi")
        latest = stored.where("section is null").groupBy("key").agg(F.max("version").alias("version"))
        replaced = stored.where("section is not null").join(latest, ["key", "version"])
        changes += [replaced.select("section", "item", F.lit(-1).cast("long").alias(COUNT)), live_counts(spark, root)]
    counts = reduce(DataFrame.unionByName, changes).where("section is not null").groupBy("section", "item").agg(F.sum(COUNT).alias(COUNT))
    counts.where(F.col(COUNT) > 0).write.parquet(f"{root}/counts/version={version}")
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").parquet(f"{root}/manifest")


def live_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(section, item, crash_count)``: different keys whose latest delivery holds the item."""
    versions = _versions(spark, root)
    schema = f"section string, item string, {COUNT} bigint"
    if not versions:
        return spark.createDataFrame([], schema)
    return _read(spark, root, "counts", schema, versions[-1:]).drop("version")
