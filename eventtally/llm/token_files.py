"""Write the token ids of a corpus as packed binary blocks in document order, and read them back.

A row of the Parquet files is a segment: successive documents, their token counts, and all their ids packed by
:mod:`eventtally.llm.simple8b`. ``part`` and ``part_start`` say where in the corpus the segment begins: parts
follow each other in the order of their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventtally.llm import simple8b
from eventtally.llm.encoding import encoder, with_end
from eventtally.llm.textarrays import chunks, utf8

SEGMENT = (
    "part int, part_start long, n_ids long, doc_ids array<long>, lengths array<int>, "
    "words binary, firsts binary, escapes binary"
)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id`` to each, and write the ids to ``path`` in ascending ``key`` order.

    ``tokenizer`` is a file that every worker can open. A null text is empty and gets ``end_id`` only; rows
    without a key come first; rows with equal keys keep no set order. Other columns are ignored. A task that
    is run again writes the same segments.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, start = encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for first, last in chunks(offsets):
                inside = offsets[first : last + 1]
                ids, lengths = with_end(*encode.encode(data[inside[0] : inside[-1]], inside - inside[0]), end_id)
                packed = simple8b.encode(ids)
                yield pa.RecordBatch.from_pylist(
                    [{
                        "part": part, "part_start": start, "n_ids": len(ids),
                        "doc_ids": batch.column(0)[first:last], "lengths": lengths,
                        **{n: x.tobytes() for n, x in zip(("words", "firsts", "escapes"), packed)},
                    }],
                    schema=pa.schema([
                        ("part", pa.int32()), ("part_start", pa.int64()), ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())),
                        ("words", pa.binary()), ("firsts", pa.binary()), ("escapes", pa.binary()),
                    ]),
                )
                start += len(ids)

    ordered = docs.select(F.col(key).cast("long"), text).repartitionByRange(F.col(key).asc_nulls_first())
    ordered.sortWithinPartitions(F.col(key).asc_nulls_first()).mapInArrow(segments, SEGMENT).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids``, its token ids as little-endian unsigned 32-bit integers."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                cell = {n: batch.column(n)[row] for n in batch.schema.names}
                words, firsts, escapes = (
                    np.frombuffer(cell[n].as_buffer(), t) for n, t in (("words", "<u8"), ("firsts", "<i8"), ("escapes", "<u8"))
                )
                ids = simple8b.decode(words, firsts, escapes, cell["n_ids"].as_py()).astype("<u4")
                lengths = cell["lengths"].values.to_numpy().astype(np.int64)
                ends = np.cumsum(lengths)
                bounds = np.concatenate([[0], ends]).astype(np.int32) * 4
                yield pa.RecordBatch.from_arrays(
                    [
                        cell["doc_ids"].values, pa.array(ends - lengths + cell["start"].as_py()), pa.array(lengths),
                        pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(bounds), pa.py_buffer(ids)]),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    files = spark.read.schema(SEGMENT).parquet(path)
    earlier = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    offsets = parts.select("part", F.coalesce(F.sum("part_ids").over(earlier), F.lit(0)).alias("part_offset"))
    # One small row for each task that wrote files, so the broadcast does not grow with the text of a task.
    placed = files.join(F.broadcast(offsets), "part").withColumn("start", F.col("part_start") + F.col("part_offset"))
    return placed.select("start", "n_ids", "doc_ids", "lengths", "words", "firsts", "escapes").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary"
    )
