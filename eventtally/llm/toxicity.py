"""Find toxic texts by the subsequences of letters that their words share with known insults.

The kernel of two words counts the letter subsequences of length 3 that both contain, each weighted by ``DECAY``
for every letter that it spans. So an insult with letters inserted, left out or appended stays close to the plain
one. Every word is compared with a few landmark words (the Nyström method), and a linear support vector machine
weighs the results. A text is as toxic as its worst words.

Labels say which texts are toxic, not which words. Training starts with the words whose beginnings are most
typical of toxic texts, and then lets the machine choose again. Innocent words that begin like an insult are
landmarks too, so that an insult made of a plain word and an ending is told from the plain word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from eventtally.llm.tables import unit_draw
from eventtally.llm.textarrays import chunks, shingle_sets, span_hashes, utf8, word_spans

DECAY = 0.6
#: Landmarks among likely insults, and among innocent words that begin like them.
LANDMARKS, INNOCENT_LANDMARKS = 32, 12
#: Longest landmark in bytes.
_LANDMARK = 12
#: Most words that landmarks are chosen from.
_CANDIDATES = 1000
#: Words are suspects from this log-likelihood ratio on: the best of 100,000 beginnings seldom has it by chance.
_SUSPECT = 12.0
#: Clean texts that may hold a suspect, for each toxic one that does.
_CLEAN_SHARE = 0.1
#: Fewest letters, in bytes, of a beginning that is not a whole word.
_BEGINNING = 4
#: Labelled texts of each kind that training uses at most, by the order of a hash of their id.
TOXIC_SAMPLE, CLEAN_SAMPLE = 800, 1200
#: Distinct words whose values a Python worker remembers, at 12 bytes each.
REMEMBERED = 4_000_000
_FIRST, _LAST, _PIECE, _STRIDE = 1, 2, 48, 32
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[65:91] += 32


def _symbols(words: Sequence[bytes]) -> np.ndarray:
    """A row of bytes for each word, between a mark for its start and one for its end, filled up with zeros."""
    out = np.zeros((len(words), max(map(len, words), default=0) + 2), np.uint8)
    for row, word in zip(out, words):
        row[: len(word) + 2] = np.frombuffer(bytes([_FIRST]) + word + bytes([_LAST]), np.uint8)
    return out


class Kernel:
    """Values of the subsequence kernel between any words and the landmarks."""

    def __init__(self, landmarks: Sequence[bytes]) -> None:
        self.landmarks, marks = list(landmarks), _symbols(landmarks)
        self.shape = marks.shape
        match = np.zeros((256, *marks.shape), np.float32)
        row, column = np.nonzero(marks)
        match[marks[row, column], row, column] = 1
        steps = np.arange(marks.shape[1])
        ahead = steps - steps[:, None]
        #: From the weight of subsequences that end at a letter of a landmark to that of all before a letter.
        self.spread = np.where(ahead > 0, DECAY ** np.maximum(ahead - 1.0, 0), 0).astype(np.float32)
        self.match, self.single = match.reshape(256, -1), (match @ self.spread).reshape(256, -1)
        self.per_landmark = np.repeat(np.eye(len(marks), dtype=np.float32), marks.shape[1], axis=0)
        own = self.values(marks)
        self.scale = 1 / np.sqrt(np.diag(own))
        self.among = (own * self.scale * self.scale[:, None]) ** 2

    def values(self, symbols: np.ndarray) -> np.ndarray:
        """The weight of all common subsequences of length 3, for each word and landmark.

        Words advance letter by letter. ``one`` and ``two`` hold the weight of common subsequences of these
        lengths so far, for what stands before each letter of each landmark."""
        one, two, three = (np.zeros((len(symbols), self.match.shape[1]), np.float32) for _ in range(3))
        width = self.shape[1]
        for column in symbols.T:
            match = self.match[column]
            three += match * two
            match *= one
            two *= DECAY
            two += (match.reshape(-1, width) @ self.spread).reshape(two.shape)
            one *= DECAY
            one += self.single[column]
        return three @ self.per_landmark

    def __call__(self, symbols: np.ndarray, batch: int = 512) -> np.ndarray:
        """The square of the kernel, itself a kernel, which sets likely words further apart; landmarks have length 1."""
        parts = [self.values(symbols[i : i + batch]) for i in range(0, len(symbols), batch)]
        return np.square(np.concatenate(parts or [np.empty((0, self.shape[0]), np.float32)]) * self.scale)


def _separate(features: np.ndarray, positive: np.ndarray, smooth: float = 1e-3) -> np.ndarray:
    """Weights, with the constant last, of a linear support vector machine with squared hinge loss.

    Both kinds weigh the same. Newton's method: rows inside the margin form a least-squares problem, solved until
    the same rows stay inside."""
    x, sign = np.column_stack([features, np.ones(len(features))]), np.where(positive, 1.0, -1.0)
    cost = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1))
    ridge, weights, inside = smooth * np.eye(x.shape[1]), np.zeros(x.shape[1]), None
    ridge[-1, -1] *= 1e-3
    for _ in range(50):
        now = sign * (x @ weights) < 1
        if inside is not None and (now == inside).all():
            break
        inside = now
        part = x[inside] * cost[inside][:, None]
        weights = np.linalg.solve(ridge + part.T @ x[inside], part.T @ sign[inside])
    return weights


def _logistic(features: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Logistic regression with a little shrinkage, constant last."""
    x, weights = np.column_stack([features, np.ones(len(features))]), np.zeros(features.shape[1] + 1)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        bend = x.T @ (x * (chance * (1 - chance))[:, None]) + 0.05 * np.eye(x.shape[1])
        weights = weights + np.linalg.solve(bend, x.T @ (positive - chance) - 0.05 * weights)
    return weights


@dataclass
class Model:
    """Landmark words, their weights and a constant; and how the words' values make a text's score."""

    landmarks: list[bytes]
    weights: np.ndarray
    text_weights: np.ndarray

    def values(self, kernel: Kernel, symbols: np.ndarray) -> np.ndarray:
        return (kernel(symbols) @ self.weights[:-1] + self.weights[-1]).astype(np.float32)

    def score(self, summary: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(summary @ self.text_weights[:-1] + self.text_weights[-1], -30, 30)))


def _summary(values: np.ndarray, firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per text: the worst word's value, and the share and number of words that look like insults."""
    worst = np.maximum.reduceat(np.clip(values, -2, 2), firsts)
    bad = np.add.reduceat((values > 0).astype(np.float64), firsts)
    return np.column_stack([worst, np.log1p(bad), np.log1p(100 * bad / sizes)])


def _letter_words(text: str) -> list[bytes]:
    data, offsets = utf8(pa.array([text]))
    letters, starts, ends, _ = _pieces(data, offsets)
    return list(dict.fromkeys(letters[a:b].tobytes() for a, b in zip(starts, ends)))


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """The letters of all words in lower case, and the bounds and text of each word. Very long words come as
    overlapping pieces."""
    starts, ends, text = word_spans(data, offsets)
    keep = _LETTERS[data]
    place = np.concatenate([[0], np.cumsum(keep)])
    starts, ends = place[starts], place[ends]
    some = ends > starts
    starts, ends, text = starts[some], ends[some], text[some]
    parts = 1 + np.maximum(0, -(-(ends - starts - _PIECE) // _STRIDE))
    if (parts > 1).any():
        step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, ends, text = np.repeat(starts, parts) + step * _STRIDE, np.repeat(ends, parts), np.repeat(text, parts)
        ends = np.minimum(ends, starts + _PIECE)
    return _SMALL[data[keep]], starts, ends, text


def _typical(texts: list[list[bytes]], toxic: np.ndarray) -> dict[bytes, float]:
    """For the words of toxic texts, the best log-likelihood ratio of their beginnings, up to the whole word: how
    much better their counts are explained if toxic texts hold the beginning more often than clean ones."""

    def beginnings(word: bytes) -> list[bytes]:
        marked = word + bytes([_LAST])
        return [marked[:n] for n in range(min(_BEGINNING, len(marked)), len(marked) + 1)]

    counts = {kind: Counter() for kind in (True, False)}
    for words, kind in zip(texts, toxic.tolist()):
        counts[kind].update(set().union(*map(beginnings, words)))
    some, others = toxic.sum(), (~toxic).sum()
    part, above = some / (some + others), {}
    for beginning, n in counts[True].items():
        m = counts[False][beginning]
        own = n / (n + m)
        gain = n * np.log(own / part) + (m * np.log((1 - own) / (1 - part)) if m else 0)
        above[beginning] = gain if own > part else 0.0
    return {w: max(map(above.get, beginnings(w))) for words, kind in zip(texts, toxic.tolist()) if kind for w in words}


def _landmarks(words: Counter, count: int) -> list[bytes]:
    """The words that stand for the given ones best: each next one adds the most likeness to words, by their
    frequency, beyond what those before have."""
    known = [w for w, _ in words.most_common(_CANDIDATES)]
    symbols, times = _symbols([w[:_LANDMARK] for w in known]), np.array([words[w] for w in known], float)
    alike = np.concatenate([Kernel([w[:_LANDMARK] for w in known[i : i + 64]])(symbols) for i in range(0, len(known), 64)], axis=1)
    alike /= np.diag(alike)[:, None]
    chosen, covered = [], np.zeros(len(known))
    while len(chosen) < min(count, len(known)):
        gain = times @ np.maximum(alike - covered[:, None], 0)
        if gain.max() <= 1e-6:
            break
        chosen.append(int(gain.argmax()))
        covered = np.maximum(covered, alike[:, chosen[-1]])
    return list(dict.fromkeys(known[i][:_LANDMARK] for i in chosen))


def _without_copies(texts: Sequence[str]) -> list[int]:
    """The texts of which earlier ones do not already hold half of the three-word shingles: a text copied many
    times would make its own words look typical."""
    values, owner = shingle_sets(*utf8(pa.array(texts, pa.string())), words=3)
    cuts, seen, kept = np.searchsorted(owner, np.arange(len(texts) + 1)), set(), []
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        own = values[a:b].tolist()
        if 2 * sum(v in seen for v in own) <= len(own):
            kept.append(i)
            seen.update(own)
    return kept


def fit(texts: Sequence[str], toxic: Sequence[bool], landmarks: int = LANDMARKS, rounds: int = 3) -> Model:
    """Train on labelled texts. If they do not tell toxic from clean ones, every score is the share of toxic ones."""
    kept = _without_copies(texts)
    toxic, words = np.asarray(toxic, bool)[kept], [_letter_words(texts[i]) for i in kept]
    some = np.array([len(w) > 0 for w in words], bool)
    words, toxic = [w for w in words if w], toxic[some]
    typical = _typical(words, toxic) if toxic.any() and not toxic.all() else {}
    held = {k: Counter(w for ws, kind in zip(words, toxic.tolist()) if kind == k for w in ws) for k in (True, False)}
    clean = {w for w, n in held[False].items() if n > _CLEAN_SHARE * held[True][w]}
    # Suspects: up to five words of each toxic text, the most typical ones. Innocents: words of clean texts.
    suspects = Counter()
    for ws, kind in zip(words, toxic.tolist()):
        if kind:
            suspects.update(sorted((w for w in ws if typical[w] > _SUSPECT and w not in clean), key=lambda w: (-typical[w], w))[:5])
    if not suspects:
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        return Model([b"none"], np.zeros(2), np.array([0, 0, 0, np.log(share / (1 - share))]))
    alike = Counter({w: held[False][w] for w in sorted(clean) if typical.get(w, 0) > _SUSPECT})
    kernel = Kernel(list(dict.fromkeys(_landmarks(suspects, landmarks) + (_landmarks(alike, INNOCENT_LANDMARKS) if alike else []))))
    # Coordinates in which the landmarks' own kernel values are inner products.
    size, axes = np.linalg.eigh(kernel.among.astype(np.float64))
    root = axes / np.sqrt(np.maximum(size, 1e-3 * size[-1]))

    table = sorted(set().union(*words), key=lambda w: (len(w), w))
    place = {w: i for i, w in enumerate(table)}
    features = np.concatenate([kernel(_symbols(table[i : i + 4096])) for i in range(0, len(table), 4096)])
    bad, good = np.array([place[w] for w in sorted(suspects)]), np.array(sorted(place[w] for w in clean))
    innocent = good[:: max(1, len(good) // 5000)]
    for _ in range(rounds):
        rows = np.concatenate([bad, innocent])
        weights = _separate(features[rows] @ root, np.arange(len(rows)) < len(bad))
        weights = np.append(root @ weights[:-1], weights[-1])
        value = features @ weights[:-1] + weights[-1]
        # The clean words that look worst join the innocents; suspects that look clean are dropped.
        innocent = np.union1d(innocent, good[np.argsort(-value[good])[:2000]])
        bad = bad[value[bad] > -0.5] if (value[bad] > -0.5).any() else bad
    sizes = np.array([len(w) for w in words])
    summary = _summary(value[[place[w] for ws in words for w in ws]], np.cumsum(sizes) - sizes, sizes)
    return Model(kernel.landmarks, weights, _logistic(summary, toxic))


class _Scorer:
    """Scores texts with a model, looking each distinct word up only once per worker."""

    def __init__(self, model: Model) -> None:
        self.model, self.kernel = model, Kernel(model.landmarks)
        self.keys, self.known = np.empty(0, np.uint64), np.empty(0, np.float32)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        letters, starts, ends, text = _pieces(data, offsets)
        summary = np.tile([-2.0, 0.0, 0.0], (len(offsets) - 1, 1))
        if len(starts):
            found, example, of = np.unique(span_hashes(letters, starts, ends), return_index=True, return_inverse=True)
            values = self._values(found, letters, starts[example], ends[example])[of]
            sizes = np.bincount(text, minlength=len(summary))
            some = sizes > 0
            summary[some] = _summary(values, (np.cumsum(sizes) - sizes)[some], sizes[some])
        return self.model.score(summary)

    def _values(self, found: np.ndarray, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self.keys) + len(found) > REMEMBERED:
            self.keys, self.known = self.keys[:0], self.known[:0]
        new = ~np.isin(found, self.keys, assume_unique=True)
        size = (ends - starts)[new]
        values, order = np.empty(len(size), np.float32), np.argsort(size, kind="stable")
        for part in np.array_split(order, max(1, len(order) // 4096)):
            if len(part):
                longest = int(size[part].max())
                column = np.arange(longest)
                symbols = np.zeros((len(part), longest + 2), np.uint8)
                inside = column < size[part][:, None]
                symbols[:, 0], symbols[:, 1:-1][inside] = _FIRST, letters[(starts[new][part][:, None] + column)[inside]]
                symbols[np.arange(len(part)), size[part] + 1] = _LAST
                values[part] = self.model.values(self.kernel, symbols)
        keys = np.concatenate([self.keys, found[new]])
        order = np.argsort(keys, kind="stable")
        self.keys, self.known = keys[order], np.concatenate([self.known, values])[order]
        return self.known[np.searchsorted(self.keys, found)]


def fit_labelled(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """Train on a sample of the labelled rows: at most ``TOXIC_SAMPLE`` toxic and ``CLEAN_SAMPLE`` other texts."""
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(F.col(key), (F.col(label) == 1).alias("_toxic"))
    draw = unit_draw(F.lit("toxicity"), F.col(key))
    sample = known.where("_toxic").orderBy(draw).limit(TOXIC_SAMPLE).union(known.where("not _toxic").orderBy(draw).limit(CLEAN_SAMPLE))
    rows = docs.select(key, text).where(F.col(text).isNotNull()).join(F.broadcast(sample), key).select(key, text, "_toxic").collect()
    rows.sort(key=lambda r: (r[0], r[1]))
    return fit([r[1] for r in rows], [r[2] for r in rows])


def score_toxicity(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text", name: str = "toxicity") -> DataFrame:
    """``docs`` with the column ``name``: how likely each text is toxic, 0 to 1. A null text is scored as empty.
    An existing column of that name is replaced."""
    docs = docs.drop(name)
    schema = StructType([*docs.schema.fields, StructField(name, DoubleType())])
    at = docs.columns.index(text)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _worker_scorer(model)
        for batch in batches:
            data, offsets = utf8(batch.column(at))
            parts = [np.empty(0)]
            for first, last in chunks(offsets):
                inside = offsets[first : last + 1]
                parts.append(score(data[inside[0] : inside[-1]], inside - inside[0]))
            yield batch.append_column(name, pa.array(np.concatenate(parts)))

    return docs.mapInArrow(scored, schema)


_SCORERS: dict[bytes, _Scorer] = {}


def _worker_scorer(model: Model) -> _Scorer:
    """The worker's scorer for a model, kept from task to task."""
    name = b"\0".join(model.landmarks) + model.weights.tobytes()
    if name not in _SCORERS:
        _SCORERS.clear()
        _SCORERS[name] = _Scorer(model)
    return _SCORERS[name]
