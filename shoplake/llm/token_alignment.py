"""Alignment of two tokenizers' tokens over the same text.

Side A is byte-level BPE, side B sentencepiece. The bytes that each token stands
for add up to the text, so their sizes say where tokens end, also inside a character.

Neither side has a token that runs over a single space between two words, so
each distinct word of a block of texts is aligned once. Only the block's distinct
pairs of ids travel to be counted over the corpus, and what they count comes
back to the texts of the block. Every text stays a row of its own, so no row grows
with the block.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from shoplake.llm.graph import stored
from shoplake.llm.text import blocks

BLOCK_BYTES = 3 << 20
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
RESULT = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
# of a text: its counts, its groups, which of the block's pairs it uses and how often; and its share of the block's list of pairs
ALIGNED = (
    "n_a long, n_b long, n_groups long, n_links long, groups string, used array<int>, times array<int>, "
    "pairs array<long>, totals array<long>"
)
WORDS_AT_ONCE = 200
WORDS_IN_MEMORY = 20_000  # more are aligned in halves


def _byte_of_symbol() -> dict[str, int]:
    """The printable characters by which byte-level BPE writes bytes."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Aligned:
    """Words and, per word, how many tokens, groups and links it has; links follow each other in ``link_a`` and ``link_b``."""

    counts: np.ndarray  # rows: tokens of A, tokens of B, groups, links
    link_a: np.ndarray
    link_b: np.ndarray
    texts: list[str]


class Aligner:
    """Both tokenizers, and the bytes that each of their ids stands for."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        byte = _byte_of_symbol()
        with open(byte_level, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_a[i] = bytes(byte[c] for c in token if c in byte)
        n = self.b.get_piece_size()
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(self.b.id_to_piece, range(n)))
        ]
        self.sizes = [np.array([len(t) for t in side]) for side in (self.bytes_a, self.bytes_b)]
        self.marks = [f"{i}{end}" for side, ends in ((self.bytes_a, ",|"), (self.bytes_b, ",;")) for i in range(len(side)) for end in ends]
        self.mark_sizes = np.array([len(m) for m in self.marks])

    def _cut(self, words: Sequence[str]):
        """Ids and ends of both sides over the words, or None where a side's bytes are not the words'."""
        texts = _joined(words)
        data = "".join(f" {t}" for t in texts).encode()
        a = _flat(f.ids for f in self.a.encode_batch_fast([f" {t}" for t in texts], add_special_tokens=False))
        b = _flat(self.b.encode(texts, num_threads=1, out_type=int))  # B adds the leading space itself
        if any(b"".join(map(known.__getitem__, ids.tolist())) != data for known, ids in ((self.bytes_a, a), (self.bytes_b, b))):
            return None
        return a, np.cumsum(self.sizes[0][a]), b, np.cumsum(self.sizes[1][b]), len(data)

    def align(self, words: Sequence[str]) -> Aligned:
        """Align words that each follow a space; a word that a side cannot give back has no tokens."""
        found = self._cut(words) if 0 < len(words) <= WORDS_IN_MEMORY else None
        if found is None:
            if len(words) < 2:
                return Aligned(np.zeros((4, len(words)), np.int64), np.empty(0, np.int64), np.empty(0, np.int64), [""] * len(words))
            half = len(words) // 2
            left, right = self.align(words[:half]), self.align(words[half:])
            return Aligned(
                np.hstack([left.counts, right.counts]), np.concatenate([left.link_a, right.link_a]),
                np.concatenate([left.link_b, right.link_b]), left.texts + right.texts,
            )
        a, end_a, b, end_b, size = found
        ends = np.zeros((4, size + 1), bool)
        ends[0, end_a] = ends[1, end_b] = True
        ends[2], ends[3] = ends[0] & ends[1], ends[0] | ends[1]  # groups, and links: stretches between neighbouring cuts
        upto = np.cumsum(ends, axis=1, dtype=np.int32)
        bounds = np.cumsum([len(w.encode()) + 1 for w in words])
        cuts = np.flatnonzero(ends[3])
        before = upto - ends
        texts = self._texts((a, b), (end_a, end_b), ends[2], before[2], upto[0, bounds] + upto[1, bounds])
        return Aligned(np.diff(upto[:, bounds], axis=1, prepend=0), a[before[0, cuts]], b[before[1, cuts]], texts)

    def _texts(self, ids, ends, closes: np.ndarray, group: np.ndarray, tokens: np.ndarray) -> list[str]:
        """Each word's groups, written one after the other; ``tokens`` counts the tokens up to each word's end."""
        codes = [i * 2 + closes[e] for i, e in zip(ids, ends)]
        codes = np.concatenate([codes[0], codes[1] + 2 * len(self.bytes_a)])
        order = np.argsort(np.concatenate([group[e] * 2 + side for side, e in enumerate(ends)]), kind="stable")
        codes = codes[order]
        written = "".join(map(self.marks.__getitem__, codes.tolist()))
        bounds = [0, *np.cumsum(self.mark_sizes[codes])[tokens - 1].tolist()]
        return [written[i:j] for i, j in zip(bounds, bounds[1:])]


def _joined(words: Sequence[str]) -> list[str]:
    """The words in texts of a few hundred; white space at a word's end or beginning never meets another word's space."""
    texts, held = [], []
    for word in words:
        if held and (len(held) == WORDS_AT_ONCE or held[-1][-1].isspace() or word[0].isspace()):
            texts.append(" ".join(held))
            held = []
        held.append(word)
    return [*texts, " ".join(held)]


def _flat(parts: Iterable[Iterable[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(parts), np.int64)


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: str) -> Aligner:
    return Aligner(byte_level, pieces)


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(values, kind))


def _align_block(aligner: Aligner, texts: list[str | None], written: Callable[[str], str]) -> list[pa.Array]:
    """The columns of ``ALIGNED`` for one block of texts."""
    places: dict[str, int] = {}
    words = [[places.setdefault(w, len(places)) for w in BETWEEN_WORDS.split(t)] if t else [] for t in texts]
    known = aligner.align(list(places))
    broken = set(np.flatnonzero(known.counts[0] == 0).tolist())
    if broken:  # a text with such a word has no tokens at all
        words = [[] if broken.intersection(w) else w for w in words]
    groups = ["".join(map(known.texts.__getitem__, w))[:-1] for w in words]
    sizes, words = [len(w) for w in words], _flat(words)
    starts = np.cumsum([0, *sizes])
    sums = np.concatenate([np.zeros((4, 1), np.int64), np.cumsum(known.counts[:, words], axis=1, dtype=np.int64)], axis=1)[:, starts]

    pair, place = _numbered(known.link_a << 32 | known.link_b)
    size = known.counts[3][words]
    first = np.cumsum(known.counts[3]) - known.counts[3]
    links = place[np.repeat(first[words] - np.cumsum(size) + size, size) + np.arange(size.sum())]
    owner = np.repeat(np.arange(len(texts)), np.diff(sums[3]))
    used = np.sort(owner * len(pair) + links)  # links of a text with one pair stand together
    new = np.flatnonzero(np.diff(used, prepend=-1))
    times = np.diff(new, append=len(used))
    owner, used = used[new] // max(len(pair), 1), used[new] % max(len(pair), 1)
    totals = np.bincount(used, times, len(pair)).astype(np.int64)
    sizes = np.bincount(owner, minlength=len(texts))
    shares = np.diff(np.arange(len(texts) + 1) * len(pair) // len(texts))
    return [
        *map(pa.array, np.diff(sums)), pa.array([written(g) for g in groups], pa.string()),
        _lists(used, sizes, pa.int32()), _lists(times, sizes, pa.int32()),
        _lists(pair, shares, pa.int64()), _lists(totals, shares, pa.int64()),
    ]


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and the place of each value among them."""
    order = np.argsort(values)
    new = np.diff(values[order], prepend=-1) != 0
    place = np.empty(len(values), np.int64)
    place[order] = np.cumsum(new) - 1
    return values[order][new], place


def _count_links(texts: pa.Table, found: pa.Table) -> list[pa.Array]:
    """``n_best`` and ``count_sum`` of one block's texts, from the corpus-wide counts of its pairs."""
    found = found.sort_by("pair")
    used, times = (pc.list_flatten(texts[c]).to_numpy() for c in ("used", "times"))
    upto = np.concatenate([[0], np.cumsum(pc.list_value_length(texts["used"]).to_numpy())])
    sums = (np.concatenate([[0], np.cumsum(times * found[c].to_numpy()[used], dtype=np.int64)]) for c in ("best", "n"))
    return [pa.array(np.diff(s[upto])) for s in sums]


def align_tokens(
    docs: DataFrame, byte_level: str, pieces: str, text: str = "text", written: Callable[[str], str] = str
) -> DataFrame:
    """``docs`` without their text, but with the alignment of its tokens.

    ``byte_level`` is a byte-level BPE file of the tokenizers library (A) and
    ``pieces`` a sentencepiece model that puts a space before a text (B). Both are
    found under these paths on every executor. A reads a space and the text.

    Places where tokens of both sides end cut them into groups. ``groups`` writes
    them as ``a1,a2|b1;a3|b2,b3``, ids in order;
    ``written`` may turn that into something shorter where it is made. Tokens whose bytes overlap are
    linked; ``n_links`` counts the links, ``count_sum`` adds up how often their pairs of
    ids are linked in all of ``docs``, and ``n_best`` counts those whose pair is the
    most frequent of its B id, ties included.

    Null and empty texts, and texts that a side's tokens do not give back byte by
    byte, have no tokens. A column named like a new one is replaced.
    """
    added = StructType.fromDDL(RESULT)
    gone = {text.lower(), *(n.lower() for n in added.names)}
    kept = StructType([f for f in docs.schema.fields if f.name.lower() not in gone])
    row = F.struct(*[docs[n] for n in kept.names]) if kept.names else F.struct(F.lit(0).alias("_"))
    rows = docs.select(row.alias("row"), docs[text].alias("text"))
    schema = StructType([*StructType.fromDDL("block long"), rows.schema["row"], *StructType.fromDDL(ALIGNED)])
    result = StructType(kept.fields + added.fields)
    types = to_arrow_schema(result)

    def align(batches):
        aligner, part, count = _aligner(byte_level, pieces), TaskContext.get().partitionId(), 0
        for batch in batches:
            for block in blocks(batch, "text", BLOCK_BYTES):
                columns = _align_block(aligner, block.column("text").to_pylist(), written)
                number = pa.array(np.full(len(block), part << 32 | count))
                yield pa.RecordBatch.from_arrays([number, block.column("row"), *columns], names=schema.names)
                count += 1

    def count(texts: pa.Table, found: pa.Table) -> pa.Table:
        held = texts["row"].flatten() if kept.names else []
        counts = [texts[c] for c in ("n_a", "n_b", "n_groups", "n_links")]
        return pa.table([*held, *counts, *_count_links(texts, found), texts["groups"]], names=result.names).cast(types)

    held = stored(rows.mapInArrow(align, schema), "aligned-texts")
    listed = held.select("block", F.explode(F.arrays_zip("pairs", "totals")).alias("p")).select("block", F.col("p.pairs").alias("pair"), "p.totals")
    pairs = stored(listed.groupBy("pair").agg(F.sum("totals").alias("n")), "token-pairs").withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    most = pairs.groupBy("b").agg(F.max("n").alias("most"))  # one row per id of B's vocabulary
    pairs = pairs.join(F.broadcast(most), "b").select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))
    answers = listed.select(F.col("block").alias("asked_by"), "pair").join(pairs, "pair")
    texts = held.drop("pairs", "totals")
    return texts.groupBy("block").cogroup(answers.groupBy("asked_by")).applyInArrow(count, result)
