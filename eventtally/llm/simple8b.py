"""Simple-8b: pack varying counts of small numbers into 64-bit words.

The top four bits of a word select how many numbers it holds and how wide each is; together they fill the other
60 bits. Numbers of more than 60 bits stand in a list of escapes, and their word holds the place in that list.
Numbers are cut into blocks whose first words are known, so any block can be decoded alone, and all blocks are
encoded and decoded side by side.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
#: Numbers in a word for selectors 0, 1, ...; each gets 60 // count bits. The last selector marks an escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
WIDTHS = 60 // COUNTS
ESCAPE = len(COUNTS) - 1
_PAD = int(COUNTS.max())
_LIMITS = np.array([(1 << int(w)) - 1 for w in WIDTHS[:ESCAPE]], np.uint64)


def encode(values: np.ndarray, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The packed words, the place of each block's first word, and the escaped numbers."""
    values = np.asarray(values, np.uint64)
    rows = -(-len(values) // block)
    padded = np.zeros((rows, block + _PAD), np.uint64)
    flat = np.zeros(rows * block, np.uint64)
    flat[: len(values)] = values
    padded[:, :block] = flat.reshape(rows, block)
    need = np.searchsorted(_LIMITS, padded.reshape(-1)).astype(np.uint8).reshape(padded.shape)
    size = np.full(rows, block)
    if rows:
        size[-1] = len(values) - (rows - 1) * block

    # The best selector at a place is the first whose width suits the next numbers, counted up to its count.
    best = np.full((rows, block), ESCAPE, np.uint8)
    widest, seen = need[:, :block].copy(), 1
    for selector in range(ESCAPE - 1, -1, -1):
        for ahead in range(seen, int(COUNTS[selector])):
            np.maximum(widest, need[:, ahead : ahead + block], out=widest)
        seen = max(seen, int(COUNTS[selector]))
        best[widest <= selector] = selector

    at, row, chosen = np.zeros(rows, np.int64), np.arange(rows), []
    while len(row):
        selector = best[row, at]
        chosen.append((row, at, selector))
        at = at + COUNTS[selector]
        open_ = at < size[row]
        row, at = row[open_], at[open_]
    if not chosen:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.uint64)
    row, at, selector = (np.concatenate(x) for x in zip(*chosen))
    order = np.argsort(row, kind="stable")
    row, at, selector = row[order], at[order], selector[order]

    place = row * padded.shape[1] + at
    source, words = padded.reshape(-1), selector.astype(np.uint64) << np.uint64(60)
    for s in np.unique(selector):
        mine = np.flatnonzero(selector == s)
        if s == ESCAPE:
            escapes = source[place[mine]]
            words[mine] |= np.arange(len(mine), dtype=np.uint64)
            continue
        for i in range(int(COUNTS[s])):
            words[mine] |= source[place[mine] + i] << np.uint64(i * int(WIDTHS[s]))
    if ESCAPE not in selector:
        escapes = np.empty(0, np.uint64)
    return words, np.searchsorted(row, np.arange(rows)), escapes


def decode(words: np.ndarray, firsts: np.ndarray, escapes: np.ndarray, count: int, block: int = BLOCK) -> np.ndarray:
    """The ``count`` numbers that :func:`encode` packed."""
    rows = len(firsts)
    selector = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selector])
    begins = ends - COUNTS[selector]
    row = np.repeat(np.arange(rows), np.diff(np.append(firsts, len(words))))
    out = np.zeros((rows, block + _PAD), np.uint64)
    place = begins - begins[firsts][row] + row * out.shape[1] if rows else begins
    target = out.reshape(-1)
    for s in np.unique(selector):
        mine = np.flatnonzero(selector == s)
        if s == ESCAPE:
            target[place[mine]] = escapes[(words[mine] & np.uint64((1 << 60) - 1)).astype(np.int64)]
            continue
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for i in range(int(COUNTS[s])):
            target[place[mine] + i] = (words[mine] >> np.uint64(i * int(WIDTHS[s]))) & mask
    return out[:, :block].reshape(-1)[:count]
