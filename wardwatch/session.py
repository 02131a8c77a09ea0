"""Spark session settings the jobs are written for, and the shared work folder.

The jobs run on any session. ``build_session`` is a convenience for scripts and tests;
on a cluster the same settings belong in the cluster configuration.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the plans rely on for scale:
# * AQE re-plans joins at run time: small sides become broadcasts only when their
#   measured size is under the threshold, and skewed partitions (a hot room, the shared
#   front-desk account) are split across tasks.
# * UTC keeps timestamps equal to the wall-clock values stored in the tables.
# * Streaming state lives in RocksDB: the audit de-duplicates attempt ids without a
#   watermark, so its state grows with the stream and must not sit on the JVM heap.
# * Python call-site capture for DataFrame error messages is off: it adds a stack walk
#   to each of the thousands of expression calls that build a report plan (about 0.5 s
#   per job); errors still name the failing expression, only not the Python line.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": "128MB",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "wardwatch",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with ``RECOMMENDED_CONF``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream checkpoints and exports below it. When the
    setting is absent this is an error: a machine-local folder would be lost with its
    executor.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # getCheckpointDir adds a per-application subfolder; keep using it.
        return current.rstrip("/")
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; name a folder on shared storage for it")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"

