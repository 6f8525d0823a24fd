"""A table that a stream fills, one micro-batch at a time.

Each micro-batch writes a folder of its own and changes nothing that was stored before. A folder counts once
its write is complete. A batch that is replayed after a stop leaves its complete folder alone, or writes a new
one if there is none. So a stop at any moment neither loses nor repeats rows, and rows count whatever date they
carry and however late they arrive.

Readers combine the batches. When there are many, :func:`compact` writes one folder that stands for all so far;
the folders that it replaces are no longer read and may be deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventtally.sources.paths import child_dirs, committed

_BATCH, _COMPACTED = "new", "upto"


def _new_folder(table_dir: str, batch_id: int, kind: str) -> str:
    return f"{table_dir}/batch={batch_id:012d}-{kind}-{uuid.uuid4().hex[:8]}"


def _completed(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Folders to read, by the number of their last batch: the newest compacted one and all later batches."""
    found = [(int(name[6:18]), name) for name in child_dirs(spark, table_dir)]
    complete = lambda name: committed(spark, f"{table_dir}/{name}")
    whole = next((x for x in sorted(found, reverse=True) if _COMPACTED in x[1] and complete(x[1])), None)
    batches = {n: name for n, name in found if _BATCH in name and (not whole or n > whole[0]) and complete(name)}
    return dict([whole] if whole else []) | batches


def _read(spark: SparkSession, table_dir: str, folders: list[str], schema: str) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    files = spark.read.schema(schema).option("basePath", table_dir)
    return files.parquet(*[f"{table_dir}/{name}" for name in folders]).drop("batch")


def write_batch(rows: DataFrame, table_dir: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Store what micro-batch ``batch_id`` adds to the table, unless an earlier run of it already did."""
    done = _completed(rows.sparkSession, table_dir)
    if batch_id > max(done, default=-1):
        rows.write.partitionBy(*partition_by).parquet(_new_folder(table_dir, batch_id, _BATCH))


def read_batches(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The rows of all complete batches; none if nothing is stored yet."""
    return _read(spark, table_dir, list(_completed(spark, table_dir).values()), schema)


def compact(
    spark: SparkSession, table_dir: str, schema: str, combine: Callable[[DataFrame], DataFrame], partition_by: tuple[str, ...] = ()
) -> None:
    """Write the combined rows of all batches so far as one folder. The stream may go on meanwhile."""
    done = _completed(spark, table_dir)
    if len(done) > 1:
        rows = combine(_read(spark, table_dir, list(done.values()), schema))
        rows.write.partitionBy(*partition_by).parquet(_new_folder(table_dir, max(done), _COMPACTED))
