"""Token alignment against a version that walks through every byte of whole texts."""

from __future__ import annotations

import json
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shoplake.llm import token_alignment
from shoplake.llm.token_alignment import align_tokens

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))

# made up for the test: several scripts, unusual white space, and texts that one side cannot give back
TEXTS = [
    None, "", " ", "  ", "a", "plain words, and more words", " leading and trailing ", "two  spaces   three", "line\nbreaks \n\n and\ttabs \t x",
    "naïve façade — “quotes” 漢字かな 🦄🧑‍🚀 ñandú", "no break   wide", "piece mark ▁ inside", "<|endoftext|> and <s> </s>", "x\x1cy \x1f z \x85 w",
    "don't can't it's we'll 12345 67,890.12", "words " * 400, "ab" * 3000, "\U0001F600" * 50, "plain words, and more words", "é combining", "\r\n windows \r\n lines",
]


def plain(texts):
    """The same results from the bytes that each token covers."""
    tokenizer, model = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    tokenizer.encode_special_tokens = True
    symbols = dict(zip((ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(i))[0][0][-1] for i in range(128)), range(128)))
    names = {i: t for t, i in json.load(open(A, encoding="utf-8"))["model"]["vocab"].items()}
    for i in range(0x80, 0x800):  # two-byte characters show how the remaining bytes are written
        for symbol, byte in zip(ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(i))[0][0], chr(i).encode()):
            symbols[symbol] = byte
    for lead, char in ((0xE0 + i, chr(max(0x800, i << 12))) for i in range(16)):
        symbols[ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(char)[0][0][0]] = lead
    for char in ("\U00010000", "\U00040000", "\U00080000", "\U000C0000", "\U00100000"):
        symbols[ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(char)[0][0][0]] = char.encode()[0]
    found = []
    for text in texts:
        sides = []
        if text:
            ids = tokenizer.encode(" " + text, add_special_tokens=False).ids
            sides.append([(i, bytes(symbols[c] for c in names[i])) for i in ids])
            ids = model.encode(text)
            sides.append([(i, bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()) for i in ids])
            if any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
                sides = []
        covers = [[n for n, (_, t) in enumerate(side) for _ in t] for side in sides]
        links = [(sides[0][a][0], sides[1][b][0]) for a, b in dict.fromkeys(zip(*covers))]
        groups, last = [], (0, 0)
        for at in range(1, len(covers[0]) + 1 if sides else 0):
            if at == len(covers[0]) or all(c[at] != c[at - 1] for c in covers):
                now = tuple(c[at - 1] + 1 for c in covers)
                groups.append("|".join(",".join(str(i) for i, _ in side[p:q]) for side, p, q in zip(sides, last, now)))
                last = now
        found.append(([len(s) for s in sides] or [0, 0], groups, links))
    count = Counter(pair for _, _, links in found for pair in links)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    return [
        (*sizes, len(groups), len(links), sum(count[p] == most[p[1]] for p in links), sum(count[p] for p in links), ";".join(groups))
        for sizes, groups, links in found
    ]


def test_alignment_equals_a_walk_over_bytes(spark):
    rows = [(None if i == 3 else i % 18, t, "mine") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string").repartition(3)
    found = align_tokens(docs, A, B).collect()
    assert found[0].__fields__[:2] == ["doc_id", "pairs"]
    assert sorted((str(r.doc_id), *r[2:]) for r in found) == sorted((str(r[0]), *p) for r, p in zip(rows, plain(TEXTS)))


def test_white_space_at_the_end_of_a_text_leaves_the_next_text_alone(spark):
    texts = ["ends in a space ", "next words", "and more  ", " begins with one", "ends in a line\n", "last"]  # made up for the test
    found = align_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), A, B).collect()
    assert [tuple(r[1:]) for r in sorted(found)] == plain(texts)


def test_stored_rows_hold_one_text_each(spark, monkeypatch):
    sizes, stored = [], token_alignment.stored
    monkeypatch.setattr(token_alignment, "stored", lambda rows, name: sizes.append(stored(rows, name)) or sizes[-1])
    docs = spark.range(500).selectExpr("id AS doc_id", "concat('text number ', id) AS text").coalesce(1)
    assert align_tokens(docs, A, B).count() == 500
    assert sizes[0].count() == 500


def test_empty_table(spark):
    assert align_tokens(spark.createDataFrame([], "text string"), A, B).count() == 0
