"""Pack token sequences of limited length from documents, first-fit decreasing within random groups."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventtally.llm.encoding import encoder, with_end
from eventtally.llm.tables import unused
from eventtally.llm.textarrays import chunks, utf8


def token_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode every text, append ``end_id``, and cut it into pieces of ``capacity`` ids and a shorter last one.

    Columns: ``doc_id``, ``start`` (ids of the document before the piece), ``length``, ``doc_tokens`` (of the
    whole document) and ``ids``, little-endian unsigned 32-bit integers. A null text is empty: one piece with
    ``end_id``. Other columns are ignored.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for first, last in chunks(offsets):
                inside = offsets[first : last + 1]
                ids, tokens = with_end(*encode.encode(data[inside[0] : inside[-1]], inside - inside[0]), end_id)
                parts = -(-tokens // capacity)
                doc = np.repeat(np.arange(len(tokens)), parts)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)) * capacity
                length = np.minimum(tokens[doc] - start, capacity)
                bounds = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[first:last].take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(tokens[doc]),
                        pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(bounds), pa.py_buffer(ids.astype("<u4"))]),
                    ],
                    names=["doc_id", "start", "length", "doc_tokens", "ids"],
                )

    return docs.select(F.col(key).cast("long"), text).mapInArrow(
        pieces, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its offset there.

    Lengths are placed from the longest to the shortest, each into the first bin with enough room. The bins are
    the leaves of a tournament tree in which every node knows the most room below it, so finding and updating a
    bin takes as many steps as the tree has levels.
    """
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[i]), 1
        if length > capacity:
            raise ValueError(f"a piece of {length} does not fit into {capacity}")
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack(pieces: DataFrame, capacity: int, keys: tuple[str, ...], rows: int, group_rows: int = 4096, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset``: the sequence that holds each piece and the piece's place there.

    Pieces are dealt into groups of about ``group_rows`` by a hash of ``keys``, given roughly how many ``rows``
    there are, and each group is packed on its own. All but the last few sequences of a group come out nearly
    full, so groups cost little room and no task sees more than a few groups. Pieces longer than ``capacity``
    are an error. All other columns stay; existing ones named ``sequence_id`` or ``offset`` are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    group = unused(pieces, "_group")
    groups = max(1, math.ceil(rows / group_rows))

    def packed(table: pa.Table) -> pa.Table:
        bins, offsets = first_fit_decreasing(table[length].to_numpy(), capacity)
        number = table[group][0].as_py() << 32
        return table.drop_columns([group]).append_column("sequence_id", pa.array(bins + number)).append_column("offset", pa.array(offsets))

    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    dealt = pieces.withColumn(group, F.pmod(F.xxhash64(*keys), F.lit(groups)).cast("long"))
    return dealt.groupBy(group).applyInArrow(packed, schema)
