"""Words, hashes and shingles of whole batches of texts, as numpy operations over Arrow buffers.

Texts stay one run of UTF-8 bytes with the offsets of the documents; no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text that one set of temporary arrays covers; the arrays take about 40 times as much memory.
CHUNK_BYTES = 1 << 21
CHUNK_TEXTS = 1 << 15
_HASH_BYTES = 1 << 18
_BLOCK = 256
_STEP = 0x9E3779B97F4A7C15
_SOLID = np.ones(256, bool)
_SOLID[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit number over all of its bits."""
    x = x.astype(np.uint64)
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x ^= x >> np.uint64(33)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def seeded(count: int, seed: int) -> np.ndarray:
    """``count`` fixed odd 64-bit numbers."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(_STEP) + np.uint64(seed)) | np.uint64(1)


_BYTES = seeded(256, 1)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each, with the end last. A null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(offsets: np.ndarray, most_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of at most ``most_bytes`` together; a longer text makes a range of its own."""
    first, texts = 0, len(offsets) - 1
    while first < texts:
        end = int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1
        end = min(max(end, first + 1), first + CHUNK_TEXTS, texts)
        yield first, end
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word. Words do not cross from one text into the next."""
    solid = _SOLID[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


@lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(count, _STEP, np.uint64), np.full(count, pow(_STEP, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each span of bytes; ``fold_case`` takes A-Z as a-z. ``starts`` must ascend.

    Spans of more than ``_BLOCK`` bytes are hashed block by block, and the blocks' hashes are mixed with their numbers
    before they are added up: sums of powers alone cancel out in long spans that repeat a pattern at every scale.
    """
    out = _block_hashes(data, starts, np.minimum(ends, starts + _BLOCK), fold_case)
    long = np.flatnonzero(ends - starts > _BLOCK)
    if len(long):
        low, high = starts[long], ends[long]
        blocks = -(-(high - low) // _BLOCK)
        first, span = np.cumsum(blocks) - blocks, np.repeat(np.arange(len(long)), blocks)
        number = np.arange(len(span)) - first[span]
        begins = low[span] + number * _BLOCK
        order = np.argsort(begins, kind="stable")
        hashes = np.empty(len(span), np.uint64)
        hashes[order] = _block_hashes(data, begins[order], np.minimum(begins + _BLOCK, high[span])[order], fold_case)
        hashes = mix(hashes + number.astype(np.uint64) * np.uint64(_STEP))
        out[long] = mix(np.add.reduceat(hashes, first) + (high - low).astype(np.uint64))
    return out


def _block_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool) -> np.ndarray:
    """Hashes of spans of at most ``_BLOCK`` bytes.

    A span's value is the difference of two running sums of byte values times powers of an odd number, moved
    back to power 0. So the cost does not depend on how many spans overlap.
    """
    table, out, done = _FOLDED if fold_case else _BYTES, np.empty(len(starts), np.uint64), 0
    while done < len(starts):
        base = int(starts[done])
        upto = max(done + 1, int(np.searchsorted(starts, base + _HASH_BYTES)))
        size = int(ends[done:upto].max()) - base
        up, down = _powers(2 * _HASH_BYTES)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(table[data[base : base + size]] * up[:size], out=sums[1:])
        s, e = starts[done:upto] - base, ends[done:upto] - base
        out[done:upto] = (sums[e] - sums[s]) * down[s]
        done = upto
    return mix(out + (ends - starts).astype(np.uint64) * np.uint64(_STEP))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, as 48-bit hashes in ascending order, and the text number of each.

    A shingle is ``words`` successive words with A-Z in lower case. A text of fewer words, but at least one,
    has one shingle of all of them.
    """
    starts, ends, text = word_spans(data, offsets)
    hashes, place = span_hashes(data, starts, ends, fold_case=True), seeded(words, 2)
    size = np.bincount(text, minlength=len(offsets) - 1)
    last = max(len(hashes) - words + 1, 0)
    value = np.zeros(last, np.uint64)
    for i in range(words):
        value += hashes[i : last + i] * place[i]
    whole = text[:last] == text[len(text) - last :]
    value, owner = value[whole], text[:last][whole]
    first = np.cumsum(size) - size
    few = np.flatnonzero((size > 0) & (size < words))
    short = np.zeros(len(few), np.uint64)
    for i in range(words - 1):
        there = size[few] > i
        short[there] += hashes[first[few[there]] + i] * place[i]
    value = mix(np.concatenate([value, short + size[few].astype(np.uint64)]))
    keys = (np.concatenate([owner, few]).astype(np.uint64) << np.uint64(48)) | (value >> np.uint64(16))
    keys.sort()
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return keys & np.uint64((1 << 48) - 1), (keys >> np.uint64(48)).astype(np.int64)
