"""Session settings and shared storage locations.

Operators never create a session or change its settings.  The helpers here
tell a caller which settings the jobs are tuned for and where jobs may put
durable intermediate data.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around.  AQE re-plans joins from measured
# shuffle sizes (broadcasting a side only when it is measured to be small)
# and splits skewed join partitions, such as the few best-selling products
# or the busiest user, into several tasks; forcing it lets AQE add the
# shuffle it needs when a de-duplicated dimension arrives already
# partitioned.  Streaming de-duplication keeps one entry per key seen, so its
# state lives in RocksDB on local disk rather than on the JVM heap.
# ``spark.sql.shuffle.partitions`` is left to the cluster: set it to about the
# largest shuffle's size divided by the advisory partition size (for
# example 8,000 for a 1 TB shuffle of 128 MB partitions); AQE then
# coalesces the smaller shuffles, so one high setting serves every job.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpoint files go when nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def apply_recommended(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Add :data:`RECOMMENDED_CONF` to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or the checkpoint directory already set
    on the context).  Only a local session without one gets a fresh private
    folder; a cluster without a shared checkpoint folder is an error, because
    a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="basketry-ckpt-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables when no path is given.

    ``spark.basketry.output.dir`` wins when set; otherwise it is a
    ``basketry-output`` folder in ``spark.checkpoint.dir``, the one place every
    executor is known to reach.
    """
    configured = spark.conf.get("spark.basketry.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rsplit("/", 1)[0] + "/basketry-output"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under :func:`output_root` for one run."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stable_path(spark: SparkSession, name: str) -> str:
    """A fixed folder path under :func:`output_root`; jobs replace it on rerun."""
    return f"{output_root(spark)}/{name}"
