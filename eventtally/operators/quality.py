"""Data-quality operators: load checks, row quarantine with reasons."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventtally.functions.timeparse import parse_event_time

# Columns that identify a copy in each input table: rows equal in these columns are identical, so
# distinct rows can be counted on these columns instead of whole (possibly long) rows.
COPY_KEYS: dict[str, tuple[str, ...]] = {
    "activity_log": ("event_id",),
    "click_log": ("impression_id",),
    "product_catalog": ("product_id", "updated_at"),
    "int_arrays": ("array_id",),
}


def row_and_distinct_counts(df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """One row: ``row_count`` (all rows) and ``distinct_rows`` (rows differing in at least one column).

    With ``key`` -- columns whose equality implies equal rows -- only the key is shuffled; otherwise whole
    rows are. Either way one scan and one partially aggregated shuffle suffice."""
    cols = list(key) if key else df.columns
    per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )


def table_row_counts(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = COPY_KEYS) -> DataFrame:
    """``table_name, row_count, distinct_rows`` for each named table."""
    parts = [
        row_and_distinct_counts(df, keys.get(name)).select(F.lit(name).alias("table_name"), "row_count", "distinct_rows")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def click_quarantine_reason():
    """Why a click row is unusable for rate work, or null for a clean row: the first of
    ``null_product``, ``null_date``, ``null_click`` that applies."""
    return (
        F.when(F.col("product_id").isNull(), F.lit("null_product"))
        .when(F.col("date").isNull(), F.lit("null_date"))
        .when(F.col("click").isNull(), F.lit("null_click"))
    )


def click_log_quarantine(clicks: DataFrame) -> DataFrame:
    """Click rows with a null product, date or click, with the reason:
    ``impression_id, product_id, click, date, reason``."""
    return (
        clicks.select("impression_id", "product_id", "click", "date", click_quarantine_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def activity_quarantine(activity: DataFrame) -> DataFrame:
    """Activity rows whose time is null or not strictly valid, whatever their action:
    ``event_id, time, action, source_file, reason`` (``null_time`` or ``bad_time``)."""
    return activity.where(parse_event_time("time").isNull()).select(
        "event_id",
        "time",
        "action",
        "source_file",
        F.when(F.col("time").isNull(), F.lit("null_time")).otherwise(F.lit("bad_time")).alias("reason"),
    )
