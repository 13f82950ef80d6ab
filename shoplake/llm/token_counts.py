"""Token counts under a unigram model, with the forward scores of shared prefixes computed once.

Distinct words form a trie. Each node has the best score of any segmentation of
the string that leads to it, and that segmentation's number of tokens. Words with
a common beginning share these nodes, so only the rest of a new word costs work.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.text import map_text

KEPT_WORDS = 300_000
WORD_START = "▁"


def piece_scores(docs: DataFrame, vocabulary: str, text: str = "text") -> dict[str, float]:
    """A log probability per vocabulary piece, from its share of the pieces of all texts.

    The vocabulary file holds no unigram probabilities. Its own tokenizer splits
    each word, and the pieces are counted over the whole corpus. One is added to
    every count, so that no piece is impossible.
    """

    def count(batches):
        model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
        totals, words = np.zeros(model.get_piece_size(), np.int64), Counter()

        def split_words() -> None:
            pieces = model.encode(list(words))
            each = np.repeat(np.fromiter(words.values(), np.int64), [len(p) for p in pieces])
            np.add.at(totals, np.fromiter(chain.from_iterable(pieces), np.int64), each)
            words.clear()

        for batch in batches:
            for t in batch.column(0).fill_null("").to_pylist():
                words.update(t.split())
            if len(words) > KEPT_WORDS:
                split_words()
        if words:
            split_words()
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], names=["piece", "n"])

    counts = dict(docs.select(text).mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n")).collect())
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = sum(counts.get(i, 0) + 1 for i in plain)
    return {model.id_to_piece(i): math.log((counts.get(i, 0) + 1) / total) for i in plain}


class ForwardTrie:
    """Walks the trie of sorted words and scores every node once.

    Words that share a beginning follow each other, so only the path to the last
    word is held: per prefix, the best score of any segmentation and minus its number of tokens.
    """

    def __init__(self, scores: dict[str, float]):
        # endings of pieces that are no pieces themselves have no score; beyond them nothing longer can match
        self.scores = {p[i:]: None for p in scores for i in range(1, len(p))} | scores
        self.byte_score = min(scores.values(), default=0.0) - 10  # a byte is the last resort

    def count(self, words: Iterable[str]) -> Iterator[tuple[str, int]]:
        """Every word with the tokens of its best segmentation; of equally good ones, that with fewest tokens."""
        get, byte_score, beyond = self.scores.get, self.byte_score, object()
        path, before = [(0.0, 0)], ""
        for plain in sorted(words):
            word = WORD_START + plain
            known = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                known += 1
            del path[known + 1 :]
            for end in range(known + 1, len(word) + 1):
                last = word[end - 1]
                size = 1 if last < "\x80" else len(last.encode("utf-8", "surrogatepass"))
                score, tokens = path[end - 1]
                best = (score + size * byte_score, tokens - size)
                for start in range(end - 1, -1, -1):
                    piece = get(word[start:end], beyond)
                    if piece is beyond:
                        break
                    if piece is not None:
                        score, tokens = path[start]
                        score += piece
                        if score > best[0] or (score == best[0] and tokens - 1 > best[1]):
                            best = (score, tokens - 1)
                path.append(best)
            before = word
            yield plain, -path[-1][1]


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_tokens``, the tokens of the whole text.

    Words are what white space separates, each led by a word-start mark. Null
    and empty texts have no tokens. The pieces' probabilities are learned from
    all of ``docs`` first. ``vocabulary`` is a sentencepiece model
    file, found under that path on every executor.
    """

    shared = docs.sparkSession.sparkContext.broadcast(piece_scores(docs, vocabulary, text))

    trie: list[ForwardTrie] = []  # these two are filled in each task and freed with it
    counts: dict[str, int] = {}

    def compute(column: pa.Array) -> list[pa.Array]:
        if not trie:
            trie.append(ForwardTrie(shared.value))
        texts = [t.split() for t in column.fill_null("").to_pylist()]
        if len(counts) > KEPT_WORDS:
            counts.clear()
        counts.update(trie[0].count(set(chain.from_iterable(texts)).difference(counts)))
        return [pa.array([sum(map(counts.__getitem__, words)) for words in texts], pa.int64())]

    return map_text(docs, text, "n_tokens long", compute, () if keep_text else (text,))
