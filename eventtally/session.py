"""Session helpers: a local session for development and the shared work folder jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def local_session(cores: str = "*", shuffle_partitions: int = 8, app_name: str = "eventtally") -> SparkSession:
    """A local session with adaptive execution on, the web UI off and a UTC session clock.

    Production jobs receive their session from the cluster launcher; this is for notebooks and tests.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Every job output that is not given an explicit path, and every ``checkpoint()``, lands here, so it
    must be storage all executors and the driver see. When the setting is missing on a local session
    (tests, notebooks) a fresh folder is created and registered; on a cluster a missing setting is an
    error, because a machine-local folder would not survive the loss of that machine.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if current is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="eventtally-")
    spark.conf.set(CHECKPOINT_DIR_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, not yet existing path under the work folder, unique to this call."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
