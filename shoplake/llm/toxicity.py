"""Toxicity by the nearest labelled examples, with those examples as evidence.

Terms are words and their beginnings, so that unseen endings of a known stem
still match. Terms that occur about equally often under both labels say nothing
and are left out. Texts are compared with the examples by exact TF-IDF cosine.
The examples' inverted index keeps the largest weight of every term in every
block of examples. Blocks are read in the order of what they can reach at most,
until no other block can hold a nearer example.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.sampling import sample_per_label
from shoplake.llm.text import blocks, map_text, utf8, word_hashes, word_spans

BEGINNINGS = (4, 5, 6, 7, 9)  # bytes
LEAST_SURPRISE = 30.0  # likelihood ratio that a term needs; chance gives one in tens of millions that much
BLOCK = 32
READ_AT_ONCE = 4


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed terms of all texts, and the text that each occurrence is in."""
    data, offsets = utf8(column)
    starts, ends = word_spans(data, offsets)
    owner = np.searchsorted(offsets, starts, "right") - 1
    found, owners = [word_hashes(data, starts, ends)], [owner]
    for size in BEGINNINGS:
        longer = ends - starts > size
        found.append(word_hashes(data, starts[longer], starts[longer] + size))
        owners.append(owner[longer])
    return np.concatenate(found), np.concatenate(owners)


def _counted(column: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place in the sorted terms ``known`` and number of occurrences, by text and term."""
    terms, owners = _terms(column)
    at = np.minimum(np.searchsorted(known, terms), len(known) - 1) if len(known) else np.zeros(len(terms), np.int64)
    hit = known[at] == terms if len(known) else np.zeros(len(terms), bool)
    codes, n = np.unique(owners[hit] * max(len(known), 1) + at[hit], return_counts=True)
    return codes // max(len(known), 1), codes % max(len(known), 1), n


@dataclass
class Neighbour:
    example: str
    similarity: float
    toxic: bool


class ToxicityModel:
    """Labelled examples in an inverted index, and what their votes are worth."""

    def __init__(self, terms, idf, keys, toxic, weight, example, term, count, neighbours: int = 15):
        """``example``, ``term`` and ``count`` give the examples' terms; ``weight`` tells how many labelled texts an example stands for."""
        self.terms, self.idf, self.neighbours = terms, idf, neighbours
        silent = np.ones(len(keys), bool)
        silent[example] = False
        self.unknown = float(((weight * toxic)[silent].sum() + 0.1) / (weight[silent].sum() + 1)) if len(keys) else 0.0
        value = (1 + np.log(count)) * idf[term]
        value = value / np.sqrt(np.bincount(example, value**2, len(keys)))[example]
        heaviest = np.full(len(keys), len(terms))
        by_value = np.argsort(value, kind="stable")
        heaviest[example[by_value]] = term[by_value]
        order = np.argsort(heaviest, kind="stable")  # examples of one kind share a block
        place = np.empty(len(keys), np.int64)
        place[order] = np.arange(len(keys))
        self.keys, self.toxic, self.weight = [keys[i] for i in order], toxic[order], weight[order]
        self.blocks = max(1, -(-len(keys) // BLOCK))
        example = place[example]
        cell = term * self.blocks + example // BLOCK
        order = np.argsort(cell, kind="stable")
        self.posting, self.value = example[order], value[order]
        self.cells = np.searchsorted(cell[order], np.arange(len(terms) * self.blocks + 1))
        self.peak = np.zeros(len(terms) * self.blocks)
        np.maximum.at(self.peak, cell, value)
        self.peak = self.peak.reshape(len(terms), self.blocks)
        self._calibrate(example, term, value)

    def nearest(self, term: np.ndarray, value: np.ndarray, but: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples and their cosines, nearest first; ``but`` leaves one example out."""
        reach = value @ self.peak[term]
        order = np.argsort(-reach, kind="stable")
        order = order[reach[order] > 0]
        found, cosines, least = np.empty(0, np.int64), np.empty(0), 0.0
        for first in range(0, len(order), READ_AT_ONCE):
            if len(found) == self.neighbours and reach[order[first]] < least - 1e-12:
                break
            cell = (term[:, None] * self.blocks + order[first : first + READ_AT_ONCE]).ravel()
            start, size = self.cells[cell], self.cells[cell + 1] - self.cells[cell]
            at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
            asked = np.repeat(np.repeat(value, len(cell) // len(term)), size)
            new, which = np.unique(self.posting[at], return_inverse=True)
            sums = np.bincount(which, asked * self.value[at])
            found, cosines = np.concatenate([found, new[new != but]]), np.concatenate([cosines, sums[new != but]])
            best = np.lexsort((found, -cosines))[: self.neighbours]
            found, cosines = found[best], cosines[best]
            least = cosines[-1] if len(cosines) else 0.0
        return found, cosines

    def vote(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """The toxic share of the neighbours, nearer ones counting more."""
        weight = self.weight[found] * cosines**2
        return float((weight * self.toxic[found]).sum() / weight.sum()) if weight.sum() > 0 else 0.0

    def _calibrate(self, example: np.ndarray, term: np.ndarray, value: np.ndarray) -> None:
        """How often examples are toxic whose neighbours, themselves left out, vote alike."""
        order = np.argsort(example, kind="stable")
        who, first = np.unique(example[order], return_index=True)
        votes = np.array([
            self.vote(*self.nearest(term[order[a:b]], value[order[a:b]], but=i)) for i, a, b in zip(who, first, [*first[1:], len(order)])
        ])
        ten = np.minimum((votes * 10).astype(int), 9) if len(votes) else np.empty(0, int)
        toxic = np.bincount(ten, (self.weight * self.toxic)[who], 10)
        middle = np.arange(0.05, 1, 0.1)
        self.shares = np.maximum.accumulate((toxic + middle) / (np.bincount(ten, self.weight[who], 10) + 1))

    def score(self, column: pa.Array) -> tuple[np.ndarray, list[list[Neighbour]]]:
        """Per text its probability of being toxic, and its nearest examples."""
        owners, term, count = _counted(column, self.terms)
        scores, evidence = np.full(len(column), self.unknown), [[] for _ in range(len(column))]
        who, first = np.unique(owners, return_index=True)
        for i, a, b in zip(who, first, [*first[1:], len(owners)]):
            value = (1 + np.log(count[a:b])) * self.idf[term[a:b]]
            found, cosines = self.nearest(term[a:b], value / np.sqrt((value**2).sum()))
            scores[i] = np.interp(self.vote(found, cosines), np.arange(0.05, 1, 0.1), self.shares)
            evidence[i] = [Neighbour(self.keys[f], float(c), bool(self.toxic[f])) for f, c in zip(found[:3], cosines)]
        return scores, evidence


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id", per_label: int = 4000
) -> ToxicityModel | None:
    """Index at most ``per_label`` whole texts of either label; None if there is no labelled text.

    How many texts a term is in is counted over all of ``docs``. Repeated labels count once.
    """
    known = labels.select(key, label).where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).dropDuplicates([key])
    there = {r[0]: r[1] for r in known.groupBy(label).count().collect()}
    sample = F.broadcast(sample_per_label(known, label, key, per_label))
    rows = docs.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"), key).join(sample, key).select("key", F.col(label).cast("int").alias("label"), "text")

    def texts_with_terms(batches):
        for batch in batches:
            for block in blocks(batch, "text"):
                terms, owners = _terms(block.column("text"))
                toxic = block.column("label").to_numpy()[owners]
                pairs = np.unique(np.rec.fromarrays([terms, owners, toxic]))
                terms, at = np.unique(pairs["f0"], return_inverse=True)
                n1 = np.bincount(at, pairs["f2"], len(terms)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n1), pa.array(np.bincount(at, minlength=len(terms)) - n1)], names=["term", "n1", "n0"])

    size = {r[0]: r[1] for r in rows.groupBy("label").count().collect()}
    if not size:
        return None
    counted = rows.mapInArrow(texts_with_terms, "term long, n1 long, n0 long").groupBy("term").agg(F.sum("n1").alias("n1"), F.sum("n0").alias("n0"))
    share = F.lit(size.get(1, 0) / sum(size.values()))
    seen = F.col("n1") + F.col("n0")
    part = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    surprise = 2 * (part(F.col("n1"), seen * share) + part(F.col("n0"), seen * (1 - share)))
    terms = np.sort(np.array([r[0] for r in counted.where(surprise >= LEAST_SURPRISE).select("term").collect()], np.int64).view(np.uint64))

    def document_counts(batches):
        total, texts = np.zeros(len(terms), np.int64), 0
        for batch in batches:
            for block in blocks(batch, "text"):
                total += np.bincount(_counted(block.column("text"), terms)[1], minlength=len(terms))
                texts += len(block)
        yield pa.RecordBatch.from_arrays([pa.array([*range(len(terms)), -1], pa.int64()), pa.array([*total, texts], pa.int64())], names=["term", "n"])

    spread = docs.select(F.col(text).alias("text")).mapInArrow(document_counts, "term long, n long").groupBy("term").agg(F.sum("n"))
    spread = {r[0]: r[1] for r in spread.collect()}
    idf = np.log((1 + spread[-1]) / (1 + np.array([spread[i] for i in range(len(terms))], float))) + 1

    def example_terms(batches):
        for batch in batches:
            for block in blocks(batch, "text"):
                owners, term, n = _counted(block.column("text"), terms)
                cuts = np.searchsorted(owners, np.arange(len(block) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(cuts), pa.array(v.astype(np.int64))) for v in (term, n)]
                yield pa.RecordBatch.from_arrays([block.column("key"), block.column("label"), *lists], names=["key", "label", "terms", "counts"])

    found = sorted(rows.mapInArrow(example_terms, "key string, label int, terms array<long>, counts array<long>").collect())
    toxic = np.array([r.label for r in found])
    weight = np.where(toxic == 1, there.get(1, 0) / size.get(1, 1), there.get(0, 0) / size.get(0, 1))
    flat = lambda name: np.array([v for r in found for v in r[name]], np.int64)
    return ToxicityModel(
        terms, idf, [r.key for r in found], toxic, weight, np.repeat(np.arange(len(found)), [len(r.terms) for r in found]), flat("terms"), flat("counts")
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is toxic, and ``evidence``, its three nearest examples.

    A text without any telling term, such as null or an empty one, gets the
    toxic share of such examples and no evidence. If nothing was learned, all scores are 0.
    """
    new = "score double, evidence array<struct<example: string, similarity: double, toxic: boolean>>"
    kind = pa.list_(pa.struct([("example", pa.string()), ("similarity", pa.float64()), ("toxic", pa.bool_())]))

    def compute(column: pa.Array) -> list[pa.Array]:
        scores, evidence = shared.value.score(column) if shared.value else (np.zeros(len(column)), [[]] * len(column))
        return [pa.array(scores), pa.array([[vars(n) for n in found] for found in evidence], kind)]

    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the examples per label
    return map_text(docs, text, new, compute, () if keep_text else (text,))
