"""Streaming activity jobs: per-minute and per-period open/close counts and the peak period, kept
current as activity records land.

The source is a folder of landing files (Parquet, the typed activity record). Each micro-batch stores the
counts of its own rows, and readers add them up (see :mod:`eventtally.streaming.tables`), so rows arriving
days late still count in their own minute. Records whose time does not parse go to a quarantine folder
through a second query on the same source with Spark's exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventtally.functions.timeparse import parse_event_time
from eventtally.operators import activity as act
from eventtally.sources.activity_export import ACTIVITY_SCHEMA
from eventtally.streaming.tables import compact, read_batches, write_batch

_COUNTS = f"{act.KEY} string, {act.OPENS} bigint, {act.CLOSES} bigint"


def read_activity_landing(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landing under ``landing_dir`` (any depth) with the declared record schema."""
    reader = spark.readStream.schema(ACTIVITY_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def start_activity_counts(
    records: DataFrame, table_dir: str, checkpoint_dir: str, period_minutes: int = 1, available_now: bool = False
) -> StreamingQuery:
    """Start the counting query: every micro-batch adds its open and close counts per clock-aligned period
    (1 = per minute) to the table."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(act.time_bucket_totals(batch, period_minutes), table_dir, batch_id)

    writer = records.select("time", "action").writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(publish)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_activity_quarantine(
    records: DataFrame, quarantine_dir: str, checkpoint_dir: str, available_now: bool = False
) -> StreamingQuery:
    """Append records whose time is null or invalid, with the reason, to ``quarantine_dir``."""
    bad = records.where(parse_event_time("time").isNull()).select(
        "event_id",
        "time",
        "action",
        "source_file",
        F.when(F.col("time").isNull(), F.lit("null_time")).otherwise(F.lit("bad_time")).alias("reason"),
    )
    writer = bad.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).option("path", quarantine_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _added_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy(act.KEY).agg(*[F.sum(c).cast("bigint").alias(c) for c in (act.OPENS, act.CLOSES)])


def read_counts_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Opens and closes per period, over all complete micro-batches."""
    return _added_up(read_batches(spark, table_dir, _COUNTS))


def read_peak(spark: SparkSession, table_dir: str) -> DataFrame:
    """The periods tied for the most opens so far."""
    return act.peak_rows(read_counts_table(spark, table_dir))


def compact_counts(spark: SparkSession, table_dir: str) -> None:
    """Store the sums of all batches so far, so that readers have fewer files to add up."""
    compact(spark, table_dir, _COUNTS, _added_up)
