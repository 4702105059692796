"""Session construction and the shared work folder for written tables, models and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app_name: str = "slipcast") -> SparkSession:
    """A session with the settings the jobs assume: AQE on, UTC, Arrow for pandas, no web UI.

    Python call-site capture for DataFrame errors is off: it inspects the Python stack on every
    column operation and doubles the time to build the 87-feature plan. ``shuffle_partitions`` is
    left to the deployment's configuration unless it is given.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` or the context's checkpoint folder. Only a local
    session without either gets a fresh temporary folder of its own; on a cluster a missing
    setting is an error, because a machine-local folder is not visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder that every executor can reach")
    local = tempfile.mkdtemp(prefix="slipcast-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder, for one run's outputs."""
    return f"{shared_dir(spark)}/slipcast/{purpose}-{uuid.uuid4().hex}"
