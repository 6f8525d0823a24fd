"""Input tables of the activity, click and pair-sum jobs, one Parquet dataset each under a data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

ACTIVITY_LOG = "activity_log"
CLICK_LOG = "click_log"
PRODUCT_CATALOG = "product_catalog"
INT_ARRAYS = "int_arrays"
INPUT_TABLES = (ACTIVITY_LOG, CLICK_LOG, PRODUCT_CATALOG, INT_ARRAYS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir``; selecting ``columns`` here lets the Parquet scan prune the
    rest."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_catalog_table(spark: SparkSession, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a table registered in the session catalog by name (for example ``db.click_log``), with the
    same column pruning as :func:`read_table`; the operators take either."""
    df = spark.table(name)
    return df.select(*columns) if columns else df
