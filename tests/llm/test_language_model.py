"""Scores of the word model against plain counts in dictionaries."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventtally.llm import language_model


def words(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None]


def pairs(text):
    tokens = words(text)
    return list(zip(["start", *tokens], tokens))


def plain_scores(texts, train, tuning):
    """Interpolation of pair, word and even chances, with weights for each number of binary digits of the context."""
    chosen = lambda rows, split: [x for i in sorted(rows) for x in split(texts[i])]

    def chances(rows):
        word = Counter(chosen(rows, words))
        before = word + Counter({"start": len(rows)})
        both, size = Counter(chosen(rows, pairs)), sum(word.values())
        return before, lambda a, b: (both[a, b] / before[a] if before[a] else 0.0, word[b] / size, 1 / (len(word) + 1))

    # Word chances of the kept part count all training words as known.
    before, kept = chances(train - tuning)
    known = len(Counter(chosen(train, words)))
    held = Counter(chosen(tuning, pairs))
    share = {}
    digits = {before[a].bit_length() for a, _ in held}
    for digit in digits:
        mine = {pair: n for pair, n in held.items() if before[pair[0]].bit_length() == digit}
        weights = [1 / 3] * 3
        for _ in range(30):
            taken = [1e-9] * 3
            for pair, n in mine.items():
                a, b, _ = kept(*pair)
                parts = [w * p for w, p in zip(weights, (a, b, 1 / (known + 1)))]
                taken = [t + n * p / sum(parts) for t, p in zip(taken, parts)]
            weights = [t / sum(taken) for t in taken]
        share[digit] = [t - 1e-9 for t in taken]
    before, final = chances(train)
    scores = []
    for text in texts:
        total = 0.0
        for a, b in pairs(text):
            digit = before[a].bit_length()
            weights = [w + extra for w, extra in zip(share.get(digit, [0.0] * 3), (0, 0.5, 0.5))]
            if digit == 0:
                weights[0] = 0.0
            total += math.log10(sum(w * p for w, p in zip(weights, final(a, b))) / sum(weights))
        scores.append(total)
    return scores


def test_scores_equal_plain_ones(spark):
    rng = random.Random(8)
    pool = "a B c the and of to it we go".split()
    texts = [" ".join(rng.choices(pool, weights=range(1, 11), k=rng.randrange(30))) for _ in range(200)] + [None, "", "new words"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    draw = F.pmod(F.xxhash64(F.lit("tuning"), F.col("doc_id")), F.lit(8)) == 0
    tuning = {r["doc_id"] for r in df.where(draw).where("doc_id % 5 != 1").select("doc_id").collect()}
    train = {i for i in range(len(texts)) if i % 5 != 1}
    expected = plain_scores(texts, train, tuning)
    got = {r["doc_id"]: r["score"] for r in language_model.score_texts(df, F.col("doc_id") % 5 != 1).collect()}
    assert [got[i] for i in range(len(texts))] == pytest.approx(expected, rel=1e-6)
