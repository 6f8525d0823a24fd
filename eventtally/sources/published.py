"""Tables that a job replaces as a whole while others read them.

Each version is written to its own folder, and a marker that names it is added once it is complete. Readers follow the
latest marker, so a job that stops midway leaves the last complete version in force. Nothing is rewritten or removed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKERS = "_published"
_MARKER = "run_id string, published_at timestamp_ntz"


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Make the complete version named ``version`` the one in force under ``root``."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    marker = spark.createDataFrame([(version, now)], _MARKER)
    marker.coalesce(1).write.mode("errorifexists").json(f"{root}/{MARKERS}/{uuid.uuid4().hex}")


def published(spark: SparkSession, root: str) -> str:
    """Name of the version in force under ``root``."""
    markers = spark.read.schema(_MARKER).json(f"{root}/{MARKERS}/*")
    latest = markers.orderBy(F.col("published_at").desc(), F.col("run_id").desc()).first()
    if latest is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return latest["run_id"]


def replace_table(df: DataFrame, root: str) -> None:
    """Store ``df`` as the new version of the table at ``root``. ``df`` may read the version that it replaces."""
    version = f"version-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{root}/{version}")
    publish(df.sparkSession, root, version)


def read_replaced(spark: SparkSession, root: str) -> DataFrame:
    """The version of the table at ``root`` that is in force now."""
    return spark.read.parquet(f"{root}/{published(spark, root)}")
