"""Benchmark decontamination by a full-text index over the documents of each task.

The words of a block of documents become one sequence of symbols. Its FM-index
(the Burrows-Wheeler transform with the rank function of a wavelet matrix, and
sampled suffix positions) finds every occurrence of every benchmark phrase by
backward search. Overlapping occurrences merge into removal spans.

Only words that occur in a phrase have a symbol of their own. A stretch of such
words that is shorter than every phrase cannot hold an occurrence and is left
out of the index.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.text import map_text, utf8, word_hashes, word_spans

PHRASE_WORDS = 10
SAMPLED = 8  # every so many positions, the index keeps a suffix position
BLOCK_BYTES = 8_000_000


class FMIndex:
    """Index of a sequence of symbols from 1 up; each 0 parts stretches that no phrase spans."""

    def __init__(self, symbols: np.ndarray):
        self.n = len(symbols)
        order = self._suffixes(symbols)
        self.bwt = symbols[order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.bits = max(1, int(self.first.size - 1).bit_length())
        self.zeros = []
        level = self.bwt
        for bit in range(self.bits - 1, -1, -1):
            up = (level >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~up)]))
            level = np.concatenate([level[~up], level[up]])
        # walks end at a sampled position, or where a stretch begins
        self.sampled = (order % SAMPLED == 0) | (self.bwt == 0)
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    @staticmethod
    def _suffixes(symbols: np.ndarray) -> np.ndarray:
        """Suffix order by prefix doubling; separators differ by position, so it ends soon."""
        n, gaps = len(symbols), symbols == 0
        rank = np.where(gaps, np.cumsum(gaps) - 1, symbols + gaps.sum()).astype(np.int64)
        width = 1
        while True:
            after = np.zeros(n, np.int64)
            after[: n - width] = rank[width:] + 1
            key = rank * (n + rank.max() + 2) + after
            order = np.argsort(key)
            fresh = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
            rank = np.empty(n, np.int64)
            rank[order] = fresh
            if fresh[-1] == n - 1:
                return order
            width *= 2

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place of the transform."""
        start = np.zeros_like(at)
        for bit, zeros in zip(range(self.bits - 1, -1, -1), self.zeros):
            up = (symbol >> bit & 1).astype(bool)
            start = np.where(up, zeros[-1] + start - zeros[start], zeros[start])
            at = np.where(up, zeros[-1] + at - zeros[at], zeros[at])
        return at - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence: the phrase's number, and its position. Phrases are rows, filled up with -1."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n)
        for back in range(phrases.shape[1]):
            on = np.flatnonzero((lengths > back) & (low < high))
            symbol = phrases[on, lengths[on] - 1 - back]
            known = symbol < len(self.first) - 1
            high[on[~known]] = low[on[~known]]
            on, symbol = on[known], symbol[known]
            low[on], high[on] = self.first[symbol] + self.rank(symbol, low[on]), self.first[symbol] + self.rank(symbol, high[on])
        count = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(phrases)), count)
        rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - low, count)
        steps = np.zeros(len(rows), np.int64)
        while True:
            on = np.flatnonzero(~self.sampled[rows])
            if not len(on):
                return phrase, self.samples[self.sample_rank[rows]] + steps
            symbol = self.bwt[rows[on]]
            rows[on] = self.first[symbol] + self.rank(symbol, rows[on])
            steps[on] += 1


@dataclass
class Phrases:
    """Phrases of one block of benchmark items, over the words that occur in them."""

    vocabulary: np.ndarray
    phrases: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    names: list

    @classmethod
    def of(cls, names: list, texts: list[str], words: int) -> Phrases:
        data, offsets = utf8(pa.array(texts, pa.string()))
        starts, ends = word_spans(data, offsets)
        hashes = word_hashes(data, starts, ends)
        vocabulary, symbols = np.unique(hashes, return_inverse=True)
        bounds, rows, items = np.searchsorted(starts, offsets), [], []
        for item, (a, b) in enumerate(zip(bounds, bounds[1:])):
            for at in range(a, max(b - words, a) + 1 if b > a else a):
                row = np.full(words, -1)
                row[: min(words, b - at)] = symbols[at : min(b, at + words)] + 1
                rows.append(row)
                items.append(item)
        phrases = np.array(rows).reshape(-1, words)
        return cls(vocabulary, phrases, (phrases > 0).sum(1), np.array(items, np.int64), names)

    def find(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, first word and length of every occurrence in texts whose words lie between ``bounds``."""
        nothing = np.empty(0, np.int64)
        if not len(self.phrases) or not len(hashes):
            return nothing, nothing, nothing
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = np.zeros(len(hashes) + 2, bool)
        known[1:-1] = self.vocabulary[at] == hashes
        edge = np.zeros(len(hashes) + 1, bool)
        edge[bounds] = True
        begins = np.flatnonzero(known[1:-1] & (edge[:-1] | ~known[:-2]))
        closes = np.flatnonzero(known[1:-1] & (edge[1:] | ~known[2:])) + 1
        long = closes - begins >= self.lengths.min()
        begins, sizes = begins[long], (closes - begins)[long]
        if not len(begins):
            return nothing, nothing, nothing
        # each stretch after a separator; source says which word a place of the sequence is
        place = np.cumsum(sizes + 1) - sizes
        source = np.full(int((sizes + 1).sum()) + 1, -1)
        source[np.repeat(place - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())] = np.repeat(
            begins - np.cumsum(sizes) + sizes, sizes
        ) + np.arange(sizes.sum())
        symbols = np.where(source >= 0, at[source] + 1, 0)
        phrase, position = FMIndex(symbols).search(self.phrases, self.lengths)
        return self.items[phrase], source[position], self.lengths[phrase]


def _merged(first: np.ndarray, last: np.ndarray, words: int) -> np.ndarray:
    """Which words any of the spans covers."""
    change = np.zeros(words + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, last, -1)
    return np.cumsum(change[:-1]) > 0


_SPAN = ("first_word", "end_word", "first_byte", "end_byte")


def _find_in_block(docs: DataFrame, text: str, phrases: Phrases, block: int, keep_text: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(phrases)

    def compute(column: pa.Array) -> list[pa.Array]:
        known = shared.value
        data, offsets = utf8(column)
        starts, ends = word_spans(data, offsets)
        bounds = np.searchsorted(starts, offsets)
        items, first, length = known.find(word_hashes(data, starts, ends), bounds)
        covered = _merged(first, first + length, len(starts))
        before = np.concatenate([[False], covered[:-1]])
        before[bounds[:-1][bounds[:-1] < len(starts)]] = False
        opens = np.flatnonzero(covered & ~before)
        after = np.concatenate([covered[1:], [False]])
        after[bounds[1:][bounds[1:] > 0] - 1] = False
        closes = np.flatnonzero(covered & ~after)
        owner = np.searchsorted(bounds, opens, "right") - 1
        spans = [[] for _ in range(len(column))]
        for text_no, a, b in zip(owner, opens, closes):
            base = offsets[text_no]
            spans[text_no].append((int(a - bounds[text_no]), int(b + 1 - bounds[text_no]), int(starts[a] - base), int(ends[b] - base)))
        hit: list[set] = [set() for _ in range(len(column))]
        for text_no, item in zip(np.searchsorted(bounds, first, "right") - 1, items):
            hit[text_no].add(known.names[item])
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in _SPAN]))
        rows = [[dict(zip(_SPAN, s)) for s in found] for found in spans]
        names = [sorted(h - {None}) + [None] * (None in h) for h in hit]
        return [pa.array(np.diff(bounds)), pa.array(rows, kind), pa.array(names, pa.list_(pa.string()))]

    span = ", ".join(f"{n}: long" for n in _SPAN)
    new = f"n_words long, _spans{block} array<struct<{span}>>, _items{block} array<string>"
    return map_text(docs, text, new, compute, () if keep_text else (text,))


def _merge_spans(spans: Column) -> Column:
    """Sorted spans, with those that touch made one."""

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last.first_word, F.greatest(last.end_word, span.end_word).alias("end_word"), last.first_byte, F.greatest(last.end_byte, span.end_byte).alias("end_byte"))
        touches = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1)).end_word >= span.first_word)
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), add)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
    phrase_words: int = PHRASE_WORDS, block_bytes: int = BLOCK_BYTES, keep_text: bool = True,
) -> DataFrame:
    """``docs`` with ``n_words``, ``spans`` and the ``items`` found, sorted as strings.

    A phrase is ``phrase_words`` words in a row of an item, or all its words if
    it has fewer. Words are runs of ASCII letters and digits and of anything
    outside ASCII; A-Z count as lower case. ``spans`` are the covered words and
    bytes. Null and empty texts have no words, and items without words are
    never found. Those without an id cover words like others and are one null at
    the end of ``items``. The benchmark is searched for in blocks of about
    ``block_bytes``, so a large one needs more passes but no more memory.
    """
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).where("text IS NOT NULL")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // block_bytes + 1
    outputs = ("n_words", "spans", "items")
    found = docs.select(*[docs[c] for c in docs.columns if c.lower() not in outputs])
    kept = [c for c in found.columns if keep_text or c != text]
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).orderBy("item", "text").collect()
        phrases = Phrases.of([r.item for r in rows], [r.text for r in rows], phrase_words)
        found = _find_in_block(found, text, phrases, block, keep_text or block < blocks - 1)
    spans, names = F.col("_spans0"), F.col("_items0")
    if blocks > 1:
        spans = _merge_spans(F.concat(*[f"_spans{b}" for b in range(blocks)]))
        names = F.array_sort(F.array_distinct(F.concat(*[f"_items{b}" for b in range(blocks)])))
    return found.select(*kept, "n_words", spans.alias("spans"), names.alias("items"))


def remove_spans(text: Column, spans: Column) -> Column:
    """``text`` without the bytes of the merged ``spans``; all else stays as it is."""
    data = F.encode(text, "UTF-8")
    starts = F.concat(F.array(F.lit(0).cast("long")), spans.end_byte)
    ends = F.concat(spans.first_byte, F.array(F.octet_length(text).cast("long")))
    kept = F.zip_with(starts, ends, lambda a, b: F.decode(F.substring(data, (a + 1).cast("int"), (b - a).cast("int")), "UTF-8"))
    return F.when(F.size(spans) > 0, F.array_join(kept, "")).otherwise(text)
