"""Hashes of spans: equal for equal bytes, different for different ones, at any length."""

from __future__ import annotations

import numpy as np

from eventtally.llm.textarrays import span_hashes


def hashes(texts):
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    return span_hashes(data, ends - [len(t) for t in texts], ends)


def test_patterns_that_repeat_at_every_scale_differ():
    pattern = np.zeros(1, np.uint8)
    for _ in range(19):
        pattern = np.concatenate([pattern, 1 - pattern])
        pair = [(pattern + 97).tobytes(), (98 - pattern).tobytes()]
        assert len(set(hashes(pair).tolist())) == 2


def test_equal_bytes_hash_alike_wherever_they_stand():
    rng = np.random.default_rng(1)
    data = np.tile(rng.integers(97, 100, 5_000).astype(np.uint8), 2)
    for length in (1, 255, 256, 257, 600, 4_000):
        starts = np.arange(0, 10_000 - length, 7)
        texts = [data[s : s + length].tobytes() for s in starts]
        found = span_hashes(data, starts, starts + length)
        assert len(set(found.tolist())) == len(set(texts)) == len(set(zip(texts, found.tolist())))
