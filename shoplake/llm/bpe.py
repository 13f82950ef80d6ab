"""Byte-pair encoding and decoding that reuses what texts share.

A rolling hash over the bytes cuts each text where its content says so, hence
passages that texts share fall into the same chunks wherever they stand. A
cut that falls inside a word is widened to the white space around it, beyond
which the tokenizer starts afresh. Each distinct word is encoded once per
task, and a chunk's ids are those of its words in order.
"""

from __future__ import annotations

import os
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shoplake.llm.text import map_text

CHUNK_MASK = 0x3FF  # a cut about every thousand bytes
WINDOW = 8
KEPT_WORDS = 400_000
WORDS_AT_ONCE = 20_000


def _cuts(text: str) -> list[int]:
    """Places where the hash of the last characters ends in zeros."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if len(points) < WINDOW:
        return []
    rolled, width = points, 1
    while width < WINDOW:  # doubles the window that each value covers
        rolled = rolled[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + rolled[width:]
        width *= 2
    return (np.flatnonzero((rolled >> np.uint64(40)) & np.uint64(CHUNK_MASK) == 0) + WINDOW).tolist()


def _chunks(text: str) -> list[str]:
    """The text in order, as joins and the chunks between them, split only at white space."""
    text = text.replace("\n", " ")
    pieces, done = [], 0
    for cut in _cuts(text):
        before, after = text.rfind(" ", done, cut), text.find(" ", cut)
        if before > done and after > 0:
            pieces += [text[done:before], text[before:after]]
            done = after
    return [*pieces, text[done:]]


def _within(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places ``first``, ``first + 1``, ... of every span, one span after the other."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


class ChunkEncoder:
    """Encodes and decodes texts; a chunk that texts share is put together once, and each word is encoded once."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.decoded: list[str] = []
        self.ids, self.sizes = np.empty(0, np.int32), np.empty(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode words that have no ids yet, in the order of their places."""
        ids, sizes = [self.ids], [self.sizes]
        for i in range(0, len(words), WORDS_AT_ONCE):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(words[i : i + WORDS_AT_ONCE], add_special_tokens=False)]
            ids.append(np.fromiter(chain.from_iterable(found), np.int32))
            sizes.append(np.fromiter(map(len, found), np.int64))
            self.decoded += self.tokenizer.decode_batch(found, skip_special_tokens=False)
        self.ids, self.sizes = np.concatenate(ids), np.concatenate(sizes)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """The number of tokens of each text, all their ids in order, and what they decode to."""
        if len(self.places) > KEPT_WORDS:
            self._forget()
        known, places, learned = {}, self.places, len(self.places)
        parts = [[known.setdefault(c, len(known)) for c in _chunks(t)] for t in texts]
        chunks = [[places.setdefault(w, len(places)) for w in c.split(" ")] for c in known]
        self._learn(list(islice(places, learned, None)))
        decoded = [" ".join(filter(None, map(self.decoded.__getitem__, c))) for c in chunks]

        sizes = np.fromiter(map(len, chunks), np.int64)
        order = np.fromiter(chain.from_iterable(parts), np.int64)
        words = np.fromiter(chain.from_iterable(chunks), np.int64)[_within((np.cumsum(sizes) - sizes)[order], sizes[order])]
        first = np.cumsum(self.sizes) - self.sizes
        ends = np.cumsum(sizes[order])[np.cumsum([len(p) for p in parts]) - 1]  # in words; every text has a chunk
        upto = np.concatenate([[0], np.cumsum(self.sizes[words])])
        counts = np.diff(upto[ends], prepend=0)
        return counts, self.ids[_within(first[words], self.sizes[words])], [" ".join(filter(None, map(decoded.__getitem__, p))) for p in parts]


def encode_documents(docs: DataFrame, tokenizer: str, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_tokens``, ``token_ids`` and ``decoded``.

    Whole texts are encoded without special tokens of the template, and decoded
    with special tokens kept, exactly as the tokenizer does with the full text.
    Null counts as empty, and an empty text has no tokens. ``tokenizer`` is a
    file for the tokenizers library, found under that path on every executor.
    It must drop white space between words and decode words apart by a space.
    """

    encoder: list[ChunkEncoder] = []  # filled in each task and freed with it

    def compute(column: pa.Array) -> list[pa.Array]:
        if not encoder:
            encoder.append(ChunkEncoder(tokenizer))
        counts, ids, decoded = encoder[0].encode(column.fill_null("").to_pylist())
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        return [pa.array(counts), pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)), pa.array(decoded, pa.string())]

    return map_text(docs, text, "n_tokens long, token_ids array<int>, decoded string", compute, () if keep_text else (text,))
