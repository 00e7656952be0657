"""Materialising intermediate results that a plan reads more than once."""

from pyspark.sql import DataFrame

from crashscope.session import checkpoint_root, fresh_dir


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the session's checkpoint folder.

    Used for aggregates that a plan consumes in several places (a report's sections, a trend's
    totals and its rows). Left lazy, Catalyst pushes each consumer's filters or pruning below the
    aggregate, the subtrees stop being identical and every consumer scans the source again. The
    reliable checkpoint also cuts the lineage, so a lost executor never forces a re-read.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def kept(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Later steps then read the stored rows, whichever executors are lost meanwhile, and Spark knows
    their size when it chooses between broadcasting and shuffling. The folder stays until whoever
    looks after the checkpoint folder clears it, because the returned table reads it.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
