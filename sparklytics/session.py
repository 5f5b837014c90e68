"""Session construction and shared working folders.

Jobs that cut lineage or write intermediate results use the folder that the
cluster names in ``spark.checkpoint.dir``; it must be on shared storage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "sparklytics", **extra: str) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    UTC session time, adaptive execution with skew-join handling, and no UI.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in extra.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``.

    The setting is read from the session. Only when it is unset does this
    choose one: a temporary folder, and only for a single-machine session. On a
    cluster nothing else is known to be shared, so the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.startswith("local"):
            # A single-machine session: a private temporary folder is shared
            # by every task because they all run in this one process.
            root = tempfile.mkdtemp(prefix="sparklytics-")
        else:
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df, name: str):
    """``df`` written once as Parquet under the checkpoint root and read back.

    Serves like ``reliable_checkpoint`` for large tables, which take several times less room
    in columns, and of which later steps read only the columns that they need.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reliable_checkpoint(df):
    """Cut lineage by writing ``df`` to the shared checkpoint folder.

    Used where a result is read more than once and must stay identical across
    re-evaluation (for example global numbering after a range sort).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
