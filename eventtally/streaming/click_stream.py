"""Streaming click jobs: per-product daily impressions and clicks, and removal of impressions logged
twice.

Each micro-batch stores what it adds (see :mod:`eventtally.streaming.tables`). Daily counts are added up by
readers. Deduplication compares a batch with the stored rows of the same days of logging: copies carry the same
``logged_at``, so every copy meets its first occurrence there, after a restart too and however late it lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DateType, LongType, StructField, StructType, TimestampNTZType

from eventtally.operators.clicks import product_daily_clicks
from eventtally.streaming.tables import compact, read_batches, write_batch

# Typed click record as the log delivers it.
CLICK_SCHEMA = StructType(
    [
        StructField("impression_id", LongType(), True),
        StructField("product_id", LongType(), True),
        StructField("click", BooleanType(), True),
        StructField("date", DateType(), True),
        StructField("logged_at", TimestampNTZType(), True),
    ]
)

_DAILY = "product_id bigint, date date, impressions bigint, clicks bigint, unknown_clicks bigint"
_LOGGED = "impression_id bigint, product_id bigint, click boolean, date date, logged_at timestamp_ntz, logged_day string"


def read_click_landing(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CLICK_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def start_daily_clicks(
    clicks: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = False
) -> StreamingQuery:
    """Start the daily click counts: every micro-batch adds its impressions, true clicks and null clicks per
    product and day to the table."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(product_daily_clicks(batch), table_dir, batch_id)

    writer = clicks.select("product_id", "date", "click").writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(publish)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _daily_sums(counts: DataFrame) -> DataFrame:
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("impressions", "clicks", "unknown_clicks")]
    return counts.groupBy("product_id", "date").agg(*sums)


def read_daily_clicks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Impressions, true clicks and null clicks per product and day, over all complete micro-batches."""
    return _daily_sums(read_batches(spark, table_dir, _DAILY))


def compact_daily_clicks(spark: SparkSession, table_dir: str) -> None:
    """Store the sums of all batches so far, so that readers have fewer files to add up."""
    compact(spark, table_dir, _DAILY, _daily_sums)


def start_click_dedup(
    clicks: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = False
) -> StreamingQuery:
    """Pass each impression on once, into a table partitioned by the day of logging."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        day = F.coalesce(F.to_date("logged_at").cast("string"), F.lit("unknown"))
        rows = batch.dropDuplicates(["impression_id"]).withColumn("logged_day", day).persist()
        days = [row[0] for row in rows.select("logged_day").distinct().collect()]
        stored = read_batches(batch.sparkSession, table_dir, _LOGGED).where(F.col("logged_day").isin(days))
        fresh = rows.join(stored.select("impression_id"), "impression_id", "left_anti")
        write_batch(fresh, table_dir, batch_id, ("logged_day",))
        rows.unpersist()

    writer = clicks.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(publish)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_unique_clicks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every impression that the deduplication passed on."""
    return read_batches(spark, table_dir, _LOGGED).drop("logged_day")


def compact_unique_clicks(spark: SparkSession, table_dir: str) -> None:
    """Store the impressions of all batches so far together, so that a day has fewer files."""
    compact(spark, table_dir, _LOGGED, lambda rows: rows.repartition("logged_day", F.pmod(F.hash("impression_id"), F.lit(16))), ("logged_day",))
