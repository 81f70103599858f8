"""Session settings and the shared work folder.

Every job calls :func:`configure` first: the warehouse works in UTC and relies
on adaptive query execution to size shuffles and split skewed join keys at run
time.  Intermediate tables, streaming checkpoints and sinks live under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), never on a
machine-local path, so a lost executor or a restarted driver can pick them up.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings every job depends on.
_RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # What is handed to Python at once, in rows and bytes: the JVM and every worker keep
    # buffers for several batches of texts and their features.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume (UTC, AQE, dynamic overwrite,
    small batches for Python)."""
    for key, value in _RUNTIME_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set, a local session gets a fresh folder, registered as the
    checkpoint folder; on a cluster that is an error, since no other machine
    would see it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tidewater-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the checkpoint root, unique to one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def build_session(app: str = "tidewater", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or fetch a session with the warehouse settings applied.

    On a cluster, leave ``master`` unset so spark-submit decides it.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    return configure(spark)
