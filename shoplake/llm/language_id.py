"""Language identification by cross-parsing against labelled text.

A suffix automaton of each language's sample accepts every string that occurs
in it. A text is parsed greedily into the longest phrases that the automaton
accepts. Text in the sample's own language needs few, long phrases. Each phrase
costs the bits that point into the sample, so samples of unequal length compare
fairly, and the cheapest language wins.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.sampling import sample_per_label
from shoplake.llm.text import columns_of_bytes, map_text, utf8

UNDETERMINED = "und"
PIECE = 256  # bytes of a text that are parsed in one go, beside all its other pieces

# letters and bytes outside ASCII stay, in lower case; everything else separates words
_FOLD = np.full(256, 0x20, np.uint8)
_FOLD[0x61:0x7B] = _FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)
_FOLD[0x80:] = np.arange(0x80, 0x100)
_PAD = 0


def _fold(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters with single spaces between words."""
    data = _FOLD[data]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 0x20) | (data[:-1] != 0x20)
    kept = np.concatenate([[0], np.cumsum(keep)])
    return data[keep], kept[offsets]


def suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts exactly the substrings of ``sample``."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in sample:
        new, at = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[target] > length[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
                link[target] = copy
                target = copy
            link[new] = target
        last = new
    return moves


@lru_cache(maxsize=2)
def _parser(samples: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One table for all languages: four times the next entry, plus the phrases that end on the way.

    Symbol 0 pads and changes nothing; symbol 1 stands for bytes that no sample has.
    """
    seen = sorted(set(b"".join(samples)))
    codes = np.ones(256, np.int64)
    codes[_PAD] = 0
    codes[seen] = np.arange(2, len(seen) + 2)
    tables, roots, base = [], [], 0
    for sample in samples:
        moves = suffix_automaton(sample)
        root = np.full(len(seen) + 2, 2, np.int64)  # an unknown symbol is a phrase of its own
        for symbol, target in moves[0].items():
            root[codes[symbol]] = target * 4 * len(root) + 1
        table = np.tile(root, (len(moves), 1))
        table[0, 1:] = 1
        for state, row in enumerate(moves):
            for symbol, target in row.items():
                table[state, codes[symbol]] = target * 4 * len(root)
        table[:, 0] = np.arange(len(moves)) * 4 * len(root)
        tables.append((table + 4 * base).ravel())
        roots.append(base)
        base += table.size
    return np.concatenate(tables).astype(np.int32), codes, np.array(roots, np.int32)


def phrase_counts(data: np.ndarray, offsets: np.ndarray, samples: tuple[bytes, ...]) -> np.ndarray:
    """Phrases that each text (column) needs in each language (row).

    All pieces of all texts are parsed at once, as if each began a phrase. Then
    those that begin inside a phrase are parsed again from where the piece before
    them ended, until every piece continues the one before it.
    """
    table, codes, roots = _parser(samples)
    strips, owner = columns_of_bytes(*_fold(data, offsets), PIECE, _PAD)
    symbols, pieces = codes[strips].astype(np.int32), len(owner)
    continues = np.tile(np.concatenate([[False], owner[1:] == owner[:-1]])[:pieces], len(samples))
    start = np.repeat(roots, pieces)
    end, ended = start.copy(), np.zeros(len(start), np.int32)
    todo, again = np.arange(len(start)), False
    while len(todo):
        at, count, column = start[todo], np.zeros(len(todo), np.int32), todo % pieces
        for row in symbols:
            step = table[at + row[column]]
            count += step & 3
            at = step >> 2
        end[todo], ended[todo] = at, count
        before = np.roll(end, 1)
        wrong = continues & (start != before)
        # few pieces depend on more than the one before; of a run of those, only the first is sure of its start
        todo, again = np.flatnonzero(wrong & ~np.roll(wrong, 1) if again else wrong), True
        start[todo] = before[todo]
    last = np.tile(np.concatenate([owner[1:] != owner[:-1], [True]])[:pieces], len(samples))
    ended += last & (end != np.repeat(roots, pieces))  # the phrase that the text's end leaves open
    return np.stack([np.bincount(owner, row, len(offsets) - 1) for row in ended.reshape(len(samples), pieces)])


def learn_languages(
    labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", sample_bytes: int = 40_000
) -> dict[str, bytes]:
    """About ``sample_bytes`` of folded text per language: a piece from anywhere in each of 20 texts or more.

    This sample bounds the model; rows without text or language are skipped.
    """
    rows = labelled.where(F.length(text) > 0).select(F.col(key), F.col(lang), F.col(text))
    found: dict[str, list[bytes]] = {}
    per_text = sample_bytes // 20
    chosen = sample_per_label(rows, lang, key, 60)
    begin = F.pmod(F.xxhash64(key, F.lit("piece")), F.greatest(F.char_length(text) - per_text, F.lit(0)) + 1) + 1
    piece = F.substring(F.col(text), begin.cast("int"), F.lit(per_text))
    for row in chosen.select(lang, piece).orderBy(lang, F.xxhash64(key)).collect():
        data, _ = _fold(np.frombuffer(row[1].encode(), np.uint8), np.array([0, 0]))
        found.setdefault(row[0], []).append(data.tobytes())
    return {k: b" ".join(v)[:sample_bytes] for k, v in sorted(found.items()) if b"".join(v).strip()}


def identify_language(docs: DataFrame, samples: dict[str, bytes], text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``.

    ``lang_pred`` is ``und`` with score 0 where the text is null or has no
    letter, or where no language was learned. Equal costs go to the language
    first in the alphabet. ``score`` is the winner's share of the likelihood
    that the code lengths imply, between 0 and 1.
    """
    names, texts = list(samples), tuple(samples.values())

    def compute(column: pa.Array) -> list[pa.Array]:
        data, offsets = utf8(column)
        lettered = np.array([any(map(str.isalpha, t)) for t in column.fill_null("").to_pylist()], bool)
        if not names:
            return [pa.array([UNDETERMINED] * len(column)), pa.array(np.zeros(len(column)))]
        bits = phrase_counts(data, offsets, texts) * np.log2([len(t) + 1 for t in texts])[:, None]
        best = bits.argmin(axis=0)
        share = 1 / np.exp2(np.maximum(bits.min(axis=0) - bits, -1000)).sum(axis=0)
        return [
            pa.array([names[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]),
            pa.array(np.where(lettered, share, 0.0)),
        ]

    return map_text(docs, text, "lang_pred string, score double", compute, () if keep_text else (text,))
