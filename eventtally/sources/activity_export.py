"""The raw activity export: CSV (or Parquet) files of activity records, read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

# Column names of an activity record as exported by the landing area.
ACTIVITY_COLUMNS = ("event_id", "time", "action", "user_id", "received_at", "source_file")

# The export is read as text: nothing is inferred, every value is parsed and validated explicitly.
ACTIVITY_TEXT_SCHEMA = StructType([StructField(c, StringType(), True) for c in ACTIVITY_COLUMNS])

# Typed form of an activity record, as the landing Parquet files and streams carry it.
ACTIVITY_SCHEMA = StructType(
    [
        StructField("event_id", LongType(), True),
        StructField("time", StringType(), True),
        StructField("action", StringType(), True),
        StructField("user_id", LongType(), True),
        StructField("received_at", TimestampNTZType(), True),
        StructField("source_file", StringType(), True),
    ]
)


def read_activity_csv(spark: SparkSession, *paths: str, line_breaks: bool = True) -> DataFrame:
    """Read a header CSV export with the all-text schema.

    The header must name exactly the declared columns (``enforceSchema=false``), and a malformed record
    fails the read (``FAILFAST``) instead of silently becoming nulls. White space inside values is kept, line
    breaks in quoted values too; so a file is read by one task, and large exports should come in many files.
    For exports known to hold no line breaks inside values, ``line_breaks=False`` lets many tasks share a file."""
    return (
        spark.read.schema(ACTIVITY_TEXT_SCHEMA)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .option("multiLine", str(line_breaks).lower())
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(list(paths))
    )


def typed_activity(text_rows: DataFrame) -> DataFrame:
    """Cast an all-text activity frame to the typed record; ``time`` and ``action`` stay raw text."""
    return text_rows.select(
        F.col("event_id").try_cast("bigint").alias("event_id"),
        "time",
        "action",
        F.col("user_id").try_cast("bigint").alias("user_id"),
        F.col("received_at").try_cast("timestamp_ntz").alias("received_at"),
        "source_file",
    )


def read_activity_export(spark: SparkSession, *paths: str) -> DataFrame:
    """Read an activity export with the declared all-text schema, from header CSV or from Parquet; all ``paths`` are of
    one kind.

    Parquet carries its own types; its columns are checked against the declared names (a missing column
    fails the read) and cast to text, so both formats enter the jobs identically."""
    if not paths[0].rstrip("/").endswith(".parquet"):
        return read_activity_csv(spark, *paths)
    df = spark.read.parquet(*paths)
    missing = [c for c in ACTIVITY_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"activity export at {paths[0]} lacks columns {missing}")
    return df.select(*[F.col(c).cast("string").alias(c) for c in ACTIVITY_COLUMNS])
