"""Document quality by a generalised additive model with pairwise interactions.

Shallow trees are boosted in cycles, one feature at a time with a small step,
on what the others leave unexplained. A feature's trees add up to one table of
scores by bin. Then the pairs of features that explain most of the rest get
tables of their own in the same way. Scoring a text looks up one number per
table and adds them, so each table shows what its feature contributes.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.sampling import sample_per_label
from shoplake.llm.text import map_text, mix, utf8, word_hashes, word_spans

_CLASSES = {
    "lower": range(0x61, 0x7B), "upper": range(0x41, 0x5B), "digit": range(0x30, 0x3A), "space": (0x20, 0x09, 0x0D),
    "newline": (0x0A,), "sentence": map(ord, ".,;:'\"()-?"), "beyond_ascii": range(0x80, 0x100),
}
_CLASS_OF = np.full(256, len(_CLASSES), np.uint8)
for _i, _members in enumerate(_CLASSES.values()):
    _CLASS_OF[list(_members)] = _i
FEATURES = (*_CLASSES, "symbol", "log_words", "word_length", "distinct_words", "symbol_runs", "word_end_symbols")


def features(column: pa.Array) -> np.ndarray:
    """One row per text and one column per name in ``FEATURES``; all zero for null and empty texts."""
    data, offsets = utf8(column)
    lengths, texts = np.diff(offsets), len(column)
    owner = np.repeat(np.arange(texts), lengths)
    kinds, other = _CLASS_OF[data], len(_CLASSES)
    shares = np.bincount(owner * (other + 1) + kinds, minlength=texts * (other + 1)).reshape(texts, -1)
    shares = shares / np.maximum(lengths, 1)[:, None]

    starts, ends = word_spans(data, offsets)
    of_word = owner[starts]
    words = np.bincount(of_word, minlength=texts)
    letters = np.bincount(of_word, ends - starts, texts)
    keys = np.sort(mix(word_hashes(data, starts, ends) + of_word.astype(np.uint64)) & np.uint64(~0xFFFFFF & (1 << 64) - 1) | of_word.astype(np.uint64))
    new = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
    distinct = np.bincount((keys[new] & np.uint64(0xFFFFFF)).astype(np.int64), minlength=texts)

    symbol = kinds == other
    runs = np.flatnonzero(symbol[1:] & symbol[:-1] & (owner[1:] == owner[:-1]))
    last = ends[ends < len(data)]
    closed = last[symbol[last]]
    count = np.maximum(words, 1)
    rest = [
        np.log1p(words), letters / count, distinct / count,
        np.bincount(owner[runs], minlength=texts) / count, np.bincount(owner[closed], minlength=texts) / count,
    ]
    return np.column_stack([shares, *rest])


class AdditiveModel:
    """Bin edges per feature, and tables of scores per feature and per pair of features."""

    def __init__(self, values: np.ndarray, labels: np.ndarray, bins: int = 32, cycles: int = 150, pairs: int = 6, step: float = 0.2):
        self.edges = [np.unique(np.quantile(v, np.linspace(0, 1, bins + 1)[1:-1])) for v in values.T]
        at, width = self.bins(values), bins
        rate = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(rate / (1 - rate)))
        self.single = np.zeros((values.shape[1], width))
        score = np.full(len(labels), self.base)
        for _ in range(cycles):
            for f, place in enumerate(at.T):
                table = step * _shallow_tree(*_sums(place, labels, score, width))
                self.single[f] += table
                score += table[place]
        coarse = at // 4
        gains = {}
        for a, b in combinations(range(values.shape[1]), 2):
            residual, weight = _sums(coarse[:, a] * width + coarse[:, b], labels, score, width * width)
            gains[a, b] = (residual**2 / (weight + 5)).sum()
        self.pairs = sorted(gains, key=lambda p: (-gains[p], p))[:pairs]
        self.joint = np.zeros((len(self.pairs), width * width))
        for _ in range(cycles // 3):
            for p, (a, b) in enumerate(self.pairs):
                place = at[:, a] * width + at[:, b]
                residual, weight = (s.reshape(width, width) for s in _sums(place, labels, score, width * width))
                table = step * _shallow_pair_tree(residual, weight).ravel()
                self.joint[p] += table
                score += table[place]

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, v, "left") for e, v in zip(self.edges, values.T)])

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        at, width = self.bins(values), self.single.shape[1]
        total = self.base + sum(table[place] for table, place in zip(self.single, at.T))
        for (a, b), table in zip(self.pairs, self.joint):
            total = total + table[at[:, a] * width + at[:, b]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _sums(place: np.ndarray, labels: np.ndarray, score: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Per bin, what is left to explain and how much it weighs."""
    p = 1 / (1 + np.exp(-score))
    return np.bincount(place, labels - p, size), np.bincount(place, p * (1 - p), size)


def _leaf(residual, weight):
    return residual / (weight + 5.0)


def _best_cut(residual: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """The gain of the best cut of a row of bins, and its place."""
    r, w = np.cumsum(residual)[:-1], np.cumsum(weight)[:-1]
    if not len(r):
        return 0.0, 0
    gain = r * _leaf(r, w) + (residual.sum() - r) * _leaf(residual.sum() - r, weight.sum() - w)
    best = int(gain.argmax())
    return float(gain[best] - residual.sum() * _leaf(residual.sum(), weight.sum())), best + 1


def _shallow_tree(residual: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree with three leaves over the bins of one feature, as a table."""
    bounds = [0, len(residual)]
    for _ in range(2):
        cuts = [(*_best_cut(residual[a:b], weight[a:b]), a) for a, b in zip(bounds, bounds[1:])]
        gain, cut, start = max(cuts)
        if gain > 1e-9:
            bounds = sorted({*bounds, start + cut})
    table = np.empty(len(residual))
    for a, b in zip(bounds, bounds[1:]):
        table[a:b] = _leaf(residual[a:b].sum(), weight[a:b].sum())
    return table


def _pair_cuts(residual: np.ndarray, weight: np.ndarray) -> tuple[float, int, list[int]]:
    """The best cut of the rows together with the best cut of the columns on either side of it."""
    r, w = (np.cumsum(np.cumsum(t, 0), 1) for t in (residual, weight))
    gains, places = np.zeros(len(r) - 1), []
    for part, heavy in ((r[:-1], w[:-1]), (r[-1] - r[:-1], w[-1] - w[:-1])):
        left, beside = part[:, :-1], heavy[:, :-1]
        right = part[:, -1:] - left
        gain = left * _leaf(left, beside) + right * _leaf(right, heavy[:, -1:] - beside)
        gains += gain.max(1)
        places.append(gain.argmax(1) + 1)
    best = int(gains.argmax())
    return float(gains[best]), best + 1, [int(p[best]) for p in places]


def _shallow_pair_tree(residual: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree that cuts one feature, then the other on either side, as a table."""
    gain, cut, across = _pair_cuts(residual, weight)
    if _pair_cuts(residual.T, weight.T)[0] > gain + 1e-9:
        return _shallow_pair_tree(residual.T, weight.T).T
    table = np.empty(residual.shape)
    for side, at in zip((slice(0, cut), slice(cut, None)), across):
        for half in (slice(0, at), slice(at, None)):
            table[side, half] = _leaf(residual[side, half].sum(), weight[side, half].sum())
    return table


def learn_quality(
    docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id", per_label: int = 4000
) -> AdditiveModel | None:
    """Fit on at most ``per_label`` whole texts of either label; None if there is no labelled text.

    The labels are sampled before their texts are looked up, so texts are not shuffled.
    """
    sample = sample_per_label(labels.select(key, label).where(F.col(label).isin(0, 1)), label, key, per_label)
    rows = docs.select(key, text).join(F.broadcast(sample), key)
    names = [f"f{i}" for i in range(len(FEATURES))]

    def compute(column: pa.Array) -> list[pa.Array]:
        return [pa.array(v) for v in features(column).T]

    found = map_text(rows, text, ", ".join(f"{n} double" for n in names), compute, (text,)).orderBy(key).toPandas()
    return AdditiveModel(found[names].to_numpy(), found[label].to_numpy(float)) if len(found) else None


def score_quality(docs: DataFrame, model: AdditiveModel | None, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is good; 0.5 if nothing was learned.

    Null counts as empty, and empty texts are scored too.
    """

    def compute(column: pa.Array) -> list[pa.Array]:
        return [pa.array(model.score(features(column)) if model else np.full(len(column), 0.5))]

    return map_text(docs, text, "score double", compute, () if keep_text else (text,))
