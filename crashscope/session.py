"""Session settings and the shared working folder.

:func:`build_session` is a convenience for local runs and tests; on a cluster, pass your own session.
Stored tables and streaming checkpoints go under the session's ``spark.checkpoint.dir``, which on a
cluster must name shared storage. Only a local session without that setting gets a fresh temporary
folder of its own.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "crashscope", **conf) -> SparkSession:
    """A session with the recommended settings; without ``master`` the launcher's choice stands."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, str(value))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session without one gets a temporary one."""
    try:
        context = spark.sparkContext
    except Exception:
        # Spark Connect exposes no SparkContext: the server's configured folder is used as is.
        context = None
    if context is not None and context.getCheckpointDir():
        return context.getCheckpointDir().rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if context is not None:
            context.setCheckpointDir(root)
            return context.getCheckpointDir().rstrip("/")
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "local")
    if context is None or not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at shared storage for stores and checkpoints"
        )
    root = tempfile.mkdtemp(prefix="crashscope-")
    context.setCheckpointDir(root)
    return context.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root (nothing is created yet)."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
