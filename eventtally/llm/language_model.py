"""Score texts with a word model by deleted interpolation.

The probability of a word after another mixes three estimates: how often the word followed that one, how often it
occurs at all, and an equal part for every known word and one unknown. The mixing weights depend on how often the
context word was seen. They are learned by expectation-maximisation on training documents that are held out while
the estimates for learning are counted.

Counts are too many to send to every task, so tasks ask for those they need. Documents are dealt into blocks. A
block asks the *shards* that count words, then those that count word pairs, and each shard answers with totals
over all blocks. A question lists 64-bit hashes in ascending order, so an answer is only the list of counts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventtally.llm.textarrays import mix, seeded, span_hashes, utf8, word_spans

BLOCK_BYTES = 8 << 20
END, START = (int(x) for x in seeded(2, 5))
#: Contexts are bucketed by the number of binary digits of their count.
_BUCKETS = 48
_STEPS = 30
_QUESTION = "shard int, block long, keys binary, train binary, tuning binary, seen binary, size long, distinct long"
_ANSWER = "kind int, block long, shard int, train binary, tuning binary, size long, tuned long, distinct long, weights binary"


def _tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words and of the end of each text, in order, and the row of each."""
    data, offsets = utf8(table["text"])
    starts, ends, row = word_spans(data, offsets)
    at = np.searchsorted(row, np.arange(table.num_rows), side="right")
    return np.insert(span_hashes(data, starts, ends, fold_case=True), at, np.uint64(END)), np.insert(row, at, np.arange(table.num_rows))


def _pairs(token: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each token, and a hash of both."""
    before = np.full(len(token), START, np.uint64)
    before[1:] = np.where(row[1:] == row[:-1], token[:-1], np.uint64(START))
    first, second = seeded(2, 6)
    return before, mix(before * first + token * second)


def _flags(table: pa.Table, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return tuple(table[n].to_numpy(zero_copy_only=False).astype(bool)[row] for n in ("train", "tuning"))


def _totals(of: np.ndarray, flags: tuple[np.ndarray, np.ndarray], count: int) -> list[np.ndarray]:
    return [np.bincount(of[flag], minlength=count) for flag in flags]


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers as the lowest byte of each, then the second of each, and so on, as many as the largest has.

    Most are small, so the higher bytes are long runs of zeros that the compression of shuffled data takes out."""
    width = max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    planes = numbers.astype("<u8").reshape(-1, 1).view(np.uint8)[:, :width].T
    return bytes([width]) + planes.tobytes()


def _unpacked(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The numbers in each row of a column of :func:`_packed` ones."""
    rows = []
    for value in column.to_pylist():
        planes = np.frombuffer(value, np.uint8, offset=1).reshape(value[0], -1)
        numbers = np.zeros((planes.shape[1], 8), np.uint8)
        numbers[:, : value[0]] = planes.T
        rows.append(numbers.view("<u8").ravel().astype(np.int64))
    return rows


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *_unpacked(column)])


def _question(block: int, shard_bits: int, keys: np.ndarray, totals: list[np.ndarray], seen=None, size: int = 0, distinct: int = 0) -> pa.Table:
    """One row per shard. The top bits of a hash are the shard; of the next 48, the steps between keys are sent."""
    shards = 1 << shard_bits
    cuts = np.append(np.searchsorted(keys >> np.uint64(64 - shard_bits) if shard_bits else np.zeros(len(keys)), np.arange(shards)), len(keys))
    short = (keys << np.uint64(shard_bits)) >> np.uint64(16)
    columns = {n: [] for n in ("keys", "train", "tuning", "seen")}
    for a, b in zip(cuts, cuts[1:]):
        columns["keys"].append(_packed(np.diff(short[a:b], prepend=np.uint64(0))))
        columns["train"].append(_packed(totals[0][a:b]))
        columns["tuning"].append(_packed(totals[1][a:b]))
        columns["seen"].append(_packed(np.empty(0, np.int64) if seen is None else seen[a:b][totals[1][a:b] > 0].ravel()))
    fixed = {"shard": pa.array(range(shards), pa.int32()), "block": [block] * shards}
    return pa.table(fixed | {n: pa.array(v, pa.binary()) for n, v in columns.items()} | {"size": [size] * shards, "distinct": [distinct] * shards})


def _summed(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys of a shard, the place of every asked key among them, both totals, and the cuts between rows."""
    asked = [np.cumsum(steps) for steps in _unpacked(table["keys"])]
    keys, place = np.unique(np.concatenate(asked), return_inverse=True)
    train, tuning = (np.bincount(place, _numbers(table[n]), len(keys)).astype(np.int64) for n in ("train", "tuning"))
    return keys, place, train, tuning, np.cumsum([0, *map(len, asked)])


def _answer(table: pa.Table, kind: int, place, train, tuning, cuts, size=0, tuned=0, distinct=0, weights=b"") -> pa.Table:
    slices = lambda x: pa.array([_packed(x[place[a:b]]) for a, b in zip(cuts, cuts[1:])], pa.binary())
    n = table.num_rows
    return pa.table({
        "kind": pa.array([kind] * n, pa.int32()), "block": table["block"], "shard": table["shard"], "train": slices(train),
        "tuning": slices(tuning) if kind == 1 else pa.array([b""] * n, pa.binary()),
        "size": [size] * n, "tuned": [tuned] * n, "distinct": [distinct] * n, "weights": pa.array([weights] * n, pa.binary()),
    })


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(context.astype(np.float64))[1], _BUCKETS - 1)


def _estimates(pair, context, word, size: int, distinct: int) -> np.ndarray:
    """The three estimates, a row for each token."""
    ratio = lambda a, b: np.divide(a, b, out=np.zeros(len(word)), where=np.asarray(b) > 0)
    return np.stack([ratio(pair, context), ratio(word, np.full(len(word), size)), np.full(len(word), 1 / (distinct + 1))], axis=1)


def learned_weights(estimates: np.ndarray, bucket: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Expectation-maximisation: how many of the held-out tokens of each bucket each estimate accounts for."""
    share = np.full((_BUCKETS, estimates.shape[1]), 1 / estimates.shape[1])
    for _ in range(_STEPS):
        part = share[bucket] * estimates
        part *= (times / part.sum(axis=1))[:, None]
        tokens = np.stack([np.bincount(bucket, part[:, i], _BUCKETS) for i in range(part.shape[1])], axis=1)
        share = (tokens + 1e-9) / (tokens + 1e-9).sum(axis=1, keepdims=True)
    return tokens


def score_texts(docs: DataFrame, train: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The base-10 logarithm of each text's probability under a model of the rows where ``train`` is true.

    A text's tokens are its words, with A-Z in lower case, and one end. Columns: ``doc_id``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (single words with half a count added to
    each) and ``score`` (the model). A null text is empty; a null ``train`` is false; rows without a key are scored
    like others. Other columns are ignored.
    """
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_BYTES))
    bits = (blocks - 1).bit_length()
    spread = F.xxhash64(F.lit("block"), F.col(key), F.col(text))
    is_train = F.coalesce(train, F.lit(False))
    texts = docs.select(
        F.pmod(spread, F.lit(blocks)).alias("block"), F.col(key).cast("long").alias("id"), F.col(text).alias("text"),
        is_train.alias("train"), (is_train & (F.pmod(F.xxhash64(F.lit("tuning"), F.col(key)), F.lit(8)) == 0)).alias("tuning"),
    )

    def words_of(table: pa.Table) -> tuple[np.ndarray, ...]:
        """Tokens, their rows, and the distinct words; every text also counts one start, the first token's context."""
        token, row = _tokens(table)
        words, place = np.unique(np.append(token, np.full(table.num_rows, START, np.uint64)), return_inverse=True)
        return token, row, words, place

    def ask_words(table: pa.Table) -> pa.Table:
        _, row, words, place = words_of(table)
        flags = _flags(table, np.append(row, np.arange(table.num_rows)))
        return _question(table["block"][0].as_py(), bits, words, _totals(place, flags, len(words)))

    def count_words(table: pa.Table) -> pa.Table:
        keys, place, train, tuning, cuts = _summed(table)
        start = (START << bits & (1 << 64) - 1) >> 16 if table["shard"][0].as_py() == START >> 64 - bits else -1
        word = np.ones(len(keys), bool) if start < 0 else keys != start
        return _answer(table, 1, place, train, tuning, cuts, int(train[word].sum()), int(tuning[word].sum()), int((train[word] > 0).sum()))

    def told(answers: pa.Table, kind: int) -> pa.Table:
        return answers.filter(pa.compute.equal(answers["kind"], kind)).sort_by("shard")

    def ask_pairs(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _question(0, 0, np.empty(0, np.uint64), [np.empty(0)] * 2).slice(0, 0)
        token, row, words, place = words_of(table)
        answers = told(answers, 1)
        size, distinct = sum(answers["size"].to_pylist()) - sum(answers["tuned"].to_pylist()), sum(answers["distinct"].to_pylist())
        known = _numbers(answers["train"]) - _numbers(answers["tuning"])
        before, pair = _pairs(token, row)
        pairs, example, of = np.unique(pair, return_index=True, return_inverse=True)
        context, word = known[np.searchsorted(words, before[example])], known[place[example]]
        seen = np.stack([context, word], axis=1)
        return _question(table["block"][0].as_py(), bits, pairs, _totals(of, _flags(table, row), len(pairs)), seen, size, distinct)

    def count_pairs(table: pa.Table) -> pa.Table:
        _, place, train, tuning, cuts = _summed(table)
        times = _numbers(table["tuning"])
        held = np.flatnonzero(times)
        context, word = _numbers(table["seen"]).reshape(-1, 2).T
        estimates = _estimates((train - tuning)[place[held]], context, word, table["size"][0].as_py(), table["distinct"][0].as_py())
        weights = learned_weights(estimates, _bucket(context), times[held])
        return _answer(table, 2, place, train, tuning, cuts, weights=weights.astype("<f8").tobytes())

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        token, row, words, place = words_of(table)
        known, pairs = told(answers, 1), told(answers, 2)
        size, distinct = sum(known["size"].to_pylist()), sum(known["distinct"].to_pylist())
        count = _numbers(known["train"])
        before, pair = _pairs(token, row)
        word, context = count[place[: len(token)]], count[np.searchsorted(words, before)]
        together = _numbers(pairs["train"])[np.unique(pair, return_inverse=True)[1]]
        # Where nothing was held out, the last estimates carry the text.
        weights = np.frombuffer(b"".join(pairs["weights"].to_pylist())).reshape(-1, _BUCKETS, 3).sum(axis=0) + [0, 0.5, 0.5]
        weights[0, 0] = 0
        share = weights / weights.sum(axis=1, keepdims=True)
        chance = (share[_bucket(context)] * _estimates(together, context, word, size, distinct)).sum(axis=1)
        base = np.log10((word + 0.5) / (size + 0.5 * (distinct + 1)))
        summed = lambda x: np.bincount(row, x, table.num_rows)
        return pa.table({
            "doc_id": table["id"], "n_tokens": np.bincount(row, minlength=table.num_rows), "n_known": summed(word > 0).astype(np.int64),
            "train_tokens": [size] * table.num_rows, "base_score": summed(base), "score": summed(np.log10(chance)),
        })

    dealt = lambda: texts.groupBy("block")
    words = dealt().applyInArrow(ask_words, _QUESTION).groupBy("shard").applyInArrow(count_words, _ANSWER)
    pairs = dealt().cogroup(words.groupBy("block")).applyInArrow(ask_pairs, _QUESTION).groupBy("shard").applyInArrow(count_pairs, _ANSWER)
    return dealt().cogroup(words.union(pairs).groupBy("block")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
