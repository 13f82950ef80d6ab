"""Row-wise text operators against plain re-computations, on small made-up texts with odd cases."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm import bpe, decontamination, language_id, ppm, quality, token_counts
from shoplake.llm.text import utf8, word_hashes, word_spans

SCHEMA = "doc_id long, text string, lang string, score string, text_ string"
GERMAN = "der hund und die katze sind nicht im haus weil es regnet und der garten nass ist "
ENGLISH = "the dog and the cat are not in the house because it rains and the garden is wet "


def table(spark, texts, langs=None):
    """Made-up documents, with columns whose names clash with outputs and inner names."""
    langs = langs or [None] * len(texts)
    return spark.createDataFrame([(i, t, l, "x", "y") for i, (t, l) in enumerate(zip(texts, langs))], SCHEMA)


ODD = [None, "", " ", "\n\n", "One two  three\tfour five", "É à́ ŒUVRE İstanbul ΣΑΣ", "a" * 3000, "x\x00y \x1c z\x85w",
       "don't <|endoftext|> stop<|startoftext|>", "日本語のテキスト 123,456", "same words " * 400, "🙂👍🏽 ok", "同じ " * 5]


def test_words_match_the_pattern():
    column = pa.array(ODD, pa.string())
    data, offsets = utf8(column)
    starts, ends = word_spans(data, offsets)
    want = [w for t in ODD for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))]
    got = [bytes(data[a:b]).decode() for a, b in zip(starts, ends)]
    assert [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in got] == want
    hashes = word_hashes(data, starts, ends).tolist()
    assert len(set(zip(want, hashes))) == len(set(want)) == len(set(hashes))


def test_language_is_found_and_rejected(spark):
    learn = table(spark, [GERMAN * 20, ENGLISH * 20, None, "?"], ["de", "en", "de", None])
    samples = language_id.learn_languages(learn)
    docs = table(spark, ["the cat is in the garden", "Die Katze ist nass, und der Hund", None, "", "12 %", "日本", ENGLISH * 3000])
    rows = {r.doc_id: r for r in language_id.identify_language(docs, samples).collect()}
    assert [rows[i].lang_pred for i in (0, 1, 2, 3, 4, 6)] == ["en", "de", "und", "und", "und", "en"]
    assert rows[5].lang_pred in ("de", "en") and all(0 <= r.score <= 1 for r in rows.values())
    assert rows[0].text_ == "y" and set(language_id.identify_language(docs, {}).select("lang_pred").distinct().first()) == {"und"}
    assert language_id.identify_language(docs.limit(0), samples).count() == 0


def test_automaton_accepts_exactly_the_substrings():
    sample = b"abcbcabbabcab"
    moves = language_id.suffix_automaton(sample)

    def accepts(text):
        state = 0
        for c in text:
            if c not in moves[state]:
                return False
            state = moves[state][c]
        return True

    rng = np.random.default_rng(1)
    for _ in range(2000):
        text = bytes(rng.choice(list(b"abc"), rng.integers(1, 7)))
        assert accepts(text) == (text in sample)


def greedy_phrases(text, sample):
    count, at = 0, 0
    while at < len(text):
        size = 0
        while at + size < len(text) and text[at : at + size + 1] in sample:
            size += 1
        at += max(size, 1)
        count += 1
    return count


def test_phrase_counts_equal_a_greedy_parse():
    words = np.random.default_rng(4).choice("the cat sat on a mat and saw der hund katze im haus".split(), 3000).tolist()
    long = " ".join(words)
    samples = (b"the cat sat on the mat", b"der hund und die katze", long[4000:7000].encode(), b"la " * 300)
    texts = ["the hund sat", "xyz", "katze on the mat and hund", "", long, long[4500:5445], "la " * 1500 + "x", "a" * 256, "la " * 86, long[:512]]
    got = language_id.phrase_counts(*utf8(pa.array(texts)), samples)
    assert got.tolist() == [[greedy_phrases(t.encode(), s) for t in texts] for s in samples]
    assert got[2, 5] == 1  # one phrase, however long


def test_tokens_equal_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    texts = [*ODD, "Shared passage of some length, told again. " * 90, "New start. " + "Shared passage of some length, told again. " * 90]
    for r in bpe.encode_documents(table(spark, texts), path).collect():
        ids = whole.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.token_ids == ids and r.n_tokens == len(ids)
        assert r.decoded == whole.decode(ids, skip_special_tokens=False)


def test_token_counts_equal_the_best_of_all_segmentations(spark):
    scores = {"▁": -2.0, "a": -1.5, "b": -1.7, "ab": -2.2, "▁a": -2.4, "ba": -2.0, "bab": -3.1}
    trie = token_counts.ForwardTrie(scores)

    def best(word):
        options = [(0.0, 0)] if not word else []
        for end in range(1, len(word) + 1):
            piece = word[:end]
            score = scores.get(piece, len(piece.encode()) * trie.byte_score if end == 1 else None)
            if score is not None:
                rest = best(word[end:])
                options.append((score + rest[0], rest[1] - (1 if piece in scores else len(piece.encode()))))
        return max(options, key=lambda o: (round(o[0], 9), o[1]))

    words = ("abab", "ba", "abba", "é", "babab", "aba", "")
    assert dict(trie.count(words)) == {w: -best(f"▁{w}")[1] for w in words}
    assert dict(trie.count(["ab" * 100_000, "ab"])) == {"ab" * 100_000: 100_000, "ab": 2}  # ▁a, then ba, and bab at the end
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(table(spark, ODD), path).collect()}
    assert rows[0] == rows[1] == rows[2] == 0 and rows[10] == 400 * (rows[10] // 400) > 0


def test_piece_scores_are_learned_from_the_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scores = token_counts.piece_scores(table(spark, ["dog dog cat", None, "dog"]), path)
    assert math.isclose(scores["▁dog"] - scores["▁cat"], math.log(4 / 2)) and math.isclose(sum(map(math.exp, scores.values())), 1)


def test_quality_model_holds_out_of_sample(spark):
    rng = np.random.default_rng(3)
    good = [" ".join(rng.choice(ENGLISH.split(), 40)) + "." for _ in range(150)]
    bad = [" ".join(w + "$$$" for w in rng.choice(ENGLISH.split(), 40)) for _ in range(150)]  # made-up junk
    docs = table(spark, good + bad + [None])
    labels = docs.select("doc_id", (F.col("doc_id") < 150).cast("int").alias("quality"), F.lit("x").alias("text"))
    labels = labels.union(spark.sql("select 5000L, 1, 'no text' union all select 2L, null, ''"))
    model = quality.learn_quality(docs, labels.where("doc_id % 3 > 0"))
    rows = quality.score_quality(docs.where("doc_id % 3 = 0 and text is not null"), model).collect()
    assert all((float(r.score) > 0.5) == (r.doc_id < 150) for r in rows)
    odd = quality.score_quality(table(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert quality.learn_quality(docs, labels.limit(0)) is None


def test_pair_tables_learn_an_interaction():
    rng = np.random.default_rng(4)
    values = rng.random((3000, 3))
    labels = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)
    model = quality.AdditiveModel(values[:2000], labels[:2000])
    assert ((model.score(values[2000:]) > 0.5) == labels[2000:]).mean() > 0.95


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("block_bytes", [10**6, 150])
def test_contamination_equals_a_direct_search(spark, block_bytes):
    rng = np.random.default_rng(5)
    pool = [f"w{i}" for i in range(12)]
    items = [" ".join(rng.choice(pool, n)) for n in (14, 10, 3, 12, 25, 40)] + ["w1 W2, w1 w2", "", None, "..."]
    texts = [" ".join(rng.choice(pool, 60)) for _ in range(40)] + ODD
    texts += [f"zz {items[0].upper()} zz {items[1]} {items[1]}", items[4] + " qq " + items[4], "w1 w2 w1", "w2", "w1 w2. w1-w2"]
    bench = spark.createDataFrame([(100 - i, t) for i, t in enumerate(items)], "item_id long, text string")
    rows = decontamination.find_contamination(table(spark, texts), bench, block_bytes=block_bytes).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words, hit, found = words_of(texts[r.doc_id]), set(), set()
        for i, item in enumerate(items):
            phrase = words_of(item)
            size = min(10, len(phrase))
            for a in range(len(phrase) - size + 1 if size else 0):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == phrase[a : a + size]:
                        hit |= set(range(at, at + size))
                        found.add(str(100 - i))
        assert r.n_words == len(words) and r["items"] == sorted(found)
        assert {w for s in r.spans for w in range(s.first_word, s.end_word)} == hit
        assert all(a.end_word < b.first_word for a, b in zip(r.spans, r.spans[1:]))
        data = (texts[r.doc_id] or "").encode()
        assert all(words_of(data[s.first_byte : s.end_byte].decode()) == words[s.first_word : s.end_word] for s in r.spans)


@pytest.mark.parametrize("block_bytes", [1 << 20, 12])
def test_items_without_an_id_are_found_too(spark, block_bytes):
    bench = spark.createDataFrame([(None, "one two"), (None, "five six"), (7, "three four")], "item_id long, text string")
    docs = table(spark, ["one two three four five six", "five six", "three four"])
    found = decontamination.find_contamination(docs, bench, block_bytes=block_bytes).orderBy("doc_id").collect()
    assert [r["items"] for r in found] == [["7", None], [None], ["7"]] and [len(r.spans) for r in found] == [1, 1, 1]


def test_spans_are_cut_out_of_texts(spark):
    text = "ab é cd ef"
    docs = spark.sql(f"select '{text}' t, array(named_struct('first_byte', 3L, 'end_byte', 8L)) s union all select '{text}', array() union all select '{text}', null")
    assert sorted(r[0] for r in docs.select(decontamination.remove_spans(F.col("t"), F.col("s"))).collect()) == ["ab  ef", text, text]


def test_word_baseline_and_contexts(spark):
    texts = ["The cat  sat", "the dog", None, "", "new words\x0bthe CAT É é", "a b the"]
    docs = table(spark, texts)
    train = F.col("doc_id") % 5 != 4
    counts = Counter()
    split = [re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    for i, words in enumerate(split):
        counts.update(words if i % 5 != 4 else [])
    total = sum(counts.values())
    for common in (2, 1000):
        for r in ppm.score_words(docs, train, common=common).collect():
            words = split[r.doc_id]
            want = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
            assert math.isclose(r.base_score, want, rel_tol=1e-12)


def plain_ppm(texts, order=ppm.ORDER):
    """Symbol-by-symbol prediction by partial matching with exclusion."""
    seen: dict[bytes, Counter] = {}
    for text in texts:
        line = b"A" * order + text + b"A"
        for i in range(order, len(line)):
            for k in range(order + 1):
                seen.setdefault(line[i - k : i], Counter())[line[i]] += 1

    def score(text):
        line, total = b"A" * order + text + b"A", 0.0
        for i in range(order, len(line)):
            excluded, left = set(), 1.0
            for k in range(order, -1, -1):
                next_ = {s: n for s, n in seen.get(line[i - k : i], {}).items() if s not in excluded}
                if not next_:
                    continue
                whole = sum(next_.values()) + len(next_)
                if line[i] in next_:
                    total += math.log10(left * next_[line[i]] / whole)
                    break
                left *= len(next_) / whole
                excluded |= set(next_)
            else:
                total += math.log10(left / (256 - len(excluded)))
        return total

    return score


def test_context_scores_equal_plain_ppm(spark):
    texts = [ENGLISH, "the cat", "", None, "the the the " * 120, GERMAN]
    docs = table(spark, texts)
    want = plain_ppm([(t or "").lower().encode() for t in texts[:5]])
    for size in (1 << 24, 50):
        rows = ppm.score_text(docs, F.col("doc_id") < 5, block_bytes=size).collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert math.isclose(r.score, want((texts[r.doc_id] or "").lower().encode()), rel_tol=1e-9)
    assert all(np.isfinite(r.score) for r in ppm.score_text(docs, F.lit(False)).collect())
    assert ppm.score_text(docs.limit(0), F.lit(True)).count() == 0


def test_rare_contexts_are_learned_from_many(spark):
    rng = np.random.default_rng(8)
    texts = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 3000)) for _ in range(20)]  # over 40,000 contexts, most seen once
    want = plain_ppm([t.encode() for t in texts])
    for r in ppm.score_text(table(spark, texts), F.lit(True)).collect():
        assert math.isclose(r.score, want(texts[r.doc_id].encode()), rel_tol=1e-9)
