"""Running crash counts per (year, state) while US crash files land in a folder.

The stream reads Parquet files of the US layout as they appear, derives the start year and keeps a
count per (year, state) in Spark's checkpointed state store. No watermark is set on purpose: a
crash filed long after later crashes must still be counted, and the state stays small because it
holds one row per (year, state). Each micro-batch publishes the complete current counts as one file in a
folder of its own, so readers always find a whole snapshot; a restarted query resumes from its
checkpoint, so no file is counted twice or skipped, and a re-run batch rewrites its own snapshot.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashscope.functions.dates import parse_wall_clock
from crashscope.operators.counting import COUNT
from crashscope.sources.schemas import US_SCHEMA

SNAPSHOT_SCHEMA = "year int, state string, crash_count bigint"


def year_state_counts_stream(spark: SparkSession, landing_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The streaming aggregate: counts per (year, state) over every file in ``landing_dir``."""
    reader = spark.readStream.schema(US_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    crashes = reader.parquet(landing_dir)
    keyed = crashes.select(F.year(parse_wall_clock("start_time")).alias("year"), "state")
    return keyed.groupBy("year", "state").agg(F.count(F.lit(1)).alias(COUNT))


def one_file(counts: DataFrame) -> DataFrame:
    """The rows in one partition, for one file. Each partition is still counted in a task of its own.

    With ``coalesce``, a single task would hold the state and the counting buffers of all partitions.
    """
    return counts.repartition(1)


def start_year_state_counts(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                            sink_dir: str, available_now: bool = False,
                            processing_time: str = "30 seconds",
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the running count; ``available_now`` processes the files present, then stops."""
    counts = year_state_counts_stream(spark, landing_dir, max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        one_file(batch.select("year", "state", COUNT)).write.mode("overwrite").parquet(f"{sink_dir}/batch={batch_id}")

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The latest published counts."""
    snapshots = spark.read.schema(f"{SNAPSHOT_SCHEMA}, batch bigint").parquet(sink_dir)
    last = snapshots.agg(F.max("batch")).first()[0]
    return snapshots.where(F.col("batch") == F.lit(last)).drop("batch")
