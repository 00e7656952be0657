"""From raw documents to a training mix: five stages, each stored before the next one reads it.

A stage takes ``(spark, docs, source_dir)`` and works on what the stage before it kept. All but the
last return the columns of ``docs``; the last returns how many words the mix takes of each document.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashscope.llm.decontaminate import contaminated
from crashscope.llm.exact_dedup import exact_duplicates
from crashscope.llm.key_filter import key_filter
from crashscope.llm.quality import quality_model, quality_score
from crashscope.llm.queries import QUALITY_THRESHOLD, held_out, mixed, table
from crashscope.llm.simhash import near_duplicates
from crashscope.operators import kept


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a ``key`` of id and text, which is never null and tells texts that share an id apart."""
    return docs.withColumn("key", F.struct("doc_id", F.xxhash64("text").alias("print")))


def _split(docs: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keyed documents that are surely not among ``keys``, which stay where they are, and the few others."""
    maybe = key_filter(keys.select(F.xxhash64("key").alias("hash"))).test(F.xxhash64("key"))
    return docs.where(~maybe), docs.where(maybe)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Keyed documents without those whose keys are dropped. Only texts that may be dropped are moved."""
    dropped = kept(dropped.select("key").distinct(), "dropped")
    rest, maybe = _split(docs, dropped)
    return rest.unionByName(maybe.join(dropped, "key", "left_anti")).drop("key")


def good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    labels = table(spark, source_dir, "labels").where(~held_out(F.col("doc_id")))
    return docs.where(quality_score(F.col("text"), quality_model(docs, labels)) >= QUALITY_THRESHOLD)


def exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    docs = _keyed(docs)
    found = exact_duplicates(docs, "key").where("group_size > 1")
    repeated = kept(found.select("key", F.col("kept").alias("stays")).distinct(), "repeated")
    rest, maybe = _split(docs, repeated)
    staying = maybe.join(repeated, "key", "left").where(F.coalesce("stays", F.lit(True))).drop("stays")
    return rest.unionByName(staying.dropDuplicates(["key"])).drop("key")


def near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked by close pairs."""
    docs = _keyed(docs)
    return _without(docs, near_duplicates(docs, "key").where("key != component_id"))


def benchmark_free(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    docs = _keyed(docs)
    return _without(docs, contaminated(docs, table(spark, source_dir, "benchmark"), "key").where("contaminated"))


def source_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The words that the weighted mix takes from each document."""
    return mixed(docs)


STAGES = [
    ("quality", good_quality),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("benchmark leaks", benchmark_free),
    ("source mix", source_mix),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``source_dir``."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
