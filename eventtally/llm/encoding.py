"""Encode texts with a tokenizer file, looking each distinct piece of text up only once.

Byte-pair encoding never joins what the tokenizer's own split keeps apart. Both supported kinds of split cut
before a single space that a visible character follows, and between an ASCII letter and ASCII punctuation. So
texts are cut there, every piece not seen before goes through the tokenizer, and the ids are put together.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from eventtally.llm.textarrays import span_hashes

#: Distinct pieces that a Python worker remembers, at about 50 bytes each. Beyond it, the memory starts anew.
REMEMBERED = 2_000_000

_LETTER, _MARK, _VISIBLE = (np.zeros(256, bool) for _ in range(3))
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
#: Lead bytes C2, E1, E2 and E3 may begin a white-space character, so no cut is made before them.
_VISIBLE[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each range, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class Encoder:
    """Token ids of many texts at once; equal to ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        self.special = [t["content"].encode() for t in parts["added_tokens"]]
        self.fold_case = "Lowercase" in json.dumps(parts["normalizer"])
        self._forget()

    def _forget(self) -> None:
        self.keys, self.first, self.count = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int32)
        self.pool, self.used = np.empty(1 << 16, np.uint32), 0

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and how many each has, from :func:`~eventtally.llm.textarrays.utf8`."""
        if data.tobytes().find(b"<|") < 0:
            return self._encode_pieces(data, offsets)
        done = []
        for start, end in zip(offsets, offsets[1:]):
            text = data[start:end]
            if any(s in text.tobytes() for s in self.special):
                ids = self.tokenizer.encode(text.tobytes().decode("utf-8", "replace"), add_special_tokens=False).ids
                done.append(np.array(ids, np.uint32))
            else:
                done.append(self._encode_pieces(text, np.array([0, len(text)]))[0])
        return np.concatenate(done), np.array([len(x) for x in done])

    def _encode_pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        cut = np.zeros(len(data) + 1, bool)
        cut[: len(data) - 1] = (data[:-1] == 0x20) & _VISIBLE[data[1:]]
        cut[1 : len(data)] |= _LETTER[data[:-1]] & _MARK[data[1:]]
        cut[offsets] = True
        bounds = np.flatnonzero(cut)
        starts, ends = bounds[:-1], bounds[1:]
        found, example, piece = np.unique(
            span_hashes(data, starts, ends, self.fold_case), return_index=True, return_inverse=True
        )
        at = self._look_up(found, lambda new: [data[starts[i] : ends[i]].tobytes().decode("utf-8", "replace") for i in example[new]])
        lengths = self.count[at][piece].astype(np.int64)
        ids = self.pool[_ranges(self.first[at][piece], lengths)]
        before = np.concatenate([[0], np.cumsum(lengths)])
        return ids, np.diff(before[np.searchsorted(starts, offsets)])

    def _look_up(self, found: np.ndarray, texts) -> np.ndarray:
        """Where each hash stands among the remembered ones, after encoding those that are new."""
        if len(self.keys) + len(found) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.keys, found)
        new = np.ones(len(found), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != found[inside]
        if not new.any():
            return at
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts(np.flatnonzero(new)), add_special_tokens=False)]
        count = np.fromiter(map(len, encoded), np.int32, len(encoded))
        total = int(count.sum())
        if self.used + total > len(self.pool):
            self.pool = np.concatenate([self.pool, np.empty(max(len(self.pool), total), np.uint32)])
        self.pool[self.used : self.used + total] = np.fromiter(chain.from_iterable(encoded), np.uint32, total)
        first = self.used + np.cumsum(count) - count
        self.used += total
        keys = np.concatenate([self.keys, found[new]])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.first, self.count = np.concatenate([self.first, first])[order], np.concatenate([self.count, count])[order]
        return np.searchsorted(self.keys, found)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, kept from task to task.

    Spark runs one worker per core already, so the tokenizer starts no threads of its own unless
    ``TOKENIZERS_PARALLELISM`` is set.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)


def with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every text."""
    return np.insert(ids, np.cumsum(lengths), end_id).astype(np.uint32), lengths + 1
