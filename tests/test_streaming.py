"""Running counts over arriving files equal the batch count, across restarts."""

import collections

from pyspark import TaskContext
from pyspark.sql import functions as F

from crashscope.functions.dates import parse_wall_clock
from crashscope.sources import read_table
from crashscope.streaming import read_counts, start_year_state_counts
from crashscope.streaming.running_counts import one_file


def _batch_counts(df):
    keyed = df.select(F.year(parse_wall_clock("start_time")).alias("year"), "state")
    return collections.Counter(
        {(r["year"], r["state"]): r["crash_count"]
         for r in keyed.groupBy("year", "state").agg(F.count(F.lit(1)).alias("crash_count")).collect()}
    )


def _stream_counts(spark, sink):
    return collections.Counter(
        {(r["year"], r["state"]): r["crash_count"] for r in read_counts(spark, sink).collect()}
    )


def test_restarts_neither_lose_nor_double_count(spark, scratch, sf0001):
    us = read_table(spark, sf0001, "us_crashes")
    first, second = us.randomSplit([0.6, 0.4], seed=3)
    landing, checkpoint, sink = f"{scratch}/landing", f"{scratch}/checkpoint", f"{scratch}/sink"
    first.repartition(2).write.parquet(landing)
    start_year_state_counts(spark, landing, checkpoint, sink, available_now=True).awaitTermination()
    assert _stream_counts(spark, sink) == _batch_counts(first)
    second.repartition(3).write.mode("append").parquet(landing)
    # A fresh query on the same checkpoint is a restart: only the new files are read.
    start_year_state_counts(
        spark, landing, checkpoint, sink, available_now=True, max_files_per_trigger=1
    ).awaitTermination()
    assert _stream_counts(spark, sink) == _batch_counts(us)
    start_year_state_counts(spark, landing, checkpoint, sink, available_now=True).awaitTermination()
    assert _stream_counts(spark, sink) == _batch_counts(us)


def test_a_half_written_snapshot_is_not_read(spark, scratch):
    row = spark.createDataFrame([(2020, "CO", 5)], "year int, state string, crash_count bigint")
    row.write.parquet(f"{scratch}/sink/batch=1")
    row.write.parquet(f"{scratch}/sink/batch=2/_temporary/0")
    assert [tuple(r) for r in read_counts(spark, f"{scratch}/sink").collect()] == [(2020, "CO", 5)]


def test_a_snapshot_of_one_file_is_counted_by_many_tasks(spark):
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "long")
    rows = one_file(spark.range(0, 8, 1, 4).select(task("id").alias("task")))
    assert rows.rdd.getNumPartitions() == 1
    assert len({r.task for r in rows.collect()}) == 4
