"""Language-model scoring by prediction by partial matching, beside a word-frequency baseline.

A context of bytes predicts each next byte it has seen by its count, and
otherwise escapes to the context shorter by one byte, where bytes already ruled
out are excluded. Escape probability is the number of distinct successors over
that number plus all successors. Every context of the training text counts, so
the model grows with it. Its probabilities are therefore a table, computed by
joins. Texts are scored in blocks of bounded size, and each block is joined with
the part of the table that it needs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from shoplake.llm.graph import stored
from shoplake.llm.text import LOWER, blocks, utf8

ORDER = 4
END = 0x41  # the letter A marks the end of a text, as text is scored in lower case
_SPACE = "[ \\t-\\r]+"


def _counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts of equal keys."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _with_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lower-cased texts, each led by end marks that fill its first context and closed by one."""
    texts = len(offsets) - 1
    flat = np.full(len(data) + texts * (ORDER + 1), END, np.uint8)
    flat[np.arange(len(data)) + np.repeat(np.arange(texts) * (ORDER + 1) + ORDER, np.diff(offsets))] = LOWER[data]
    return flat


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Every byte of the texts with the ``ORDER`` bytes before it, as one number."""
    flat = _with_ends(data, offsets).astype(np.uint64)
    keys = np.zeros(max(0, len(flat) - ORDER), np.uint64)
    for i in range(ORDER + 1):
        keys = (keys << np.uint64(8)) | flat[i : len(flat) - ORDER + i]
    keep = np.ones(len(keys), bool)  # windows that start before one text's end and close in the next are no context
    closes = np.cumsum(np.diff(offsets) + ORDER + 1)[:-1] - ORDER
    keep[(closes[:, None] + np.arange(ORDER)).ravel()] = False
    return keys[keep].astype(np.int64)


def gram_counts(docs: DataFrame, training: Column, text: str) -> DataFrame:
    """``gram`` (context and next byte as a number) for all texts, and ``n``, how often it occurs where ``training`` holds."""

    def count(batches):
        held = (np.empty(0, np.int64), np.empty(0, np.int64))
        waiting, size = [], 0
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            learned = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            for at in range(0, len(offsets) - 1, 1000):
                part = offsets[at : at + 1001]
                grams = _grams(data[part[0] : part[-1]], part - part[0])
                grams = grams << 1 | np.repeat(learned[at : at + 1000], np.diff(part) + 1)
                grams.sort()
                first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
                waiting.append((grams[first], np.diff(np.append(first, len(grams)))))
                size += len(first)
                if size > 2_000_000:
                    held, size = _counted(*map(np.concatenate, zip(held, *waiting))), 0
                    waiting = []
        grams, n = _counted(*map(np.concatenate, zip(held, *waiting)))
        yield pa.RecordBatch.from_arrays([pa.array(grams >> 1), pa.array(n * (grams & 1))], names=["gram", "n"])

    rows = docs.select(text, F.coalesce(training, F.lit(False)).alias("learned"))
    return rows.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def log_probabilities(grams: DataFrame) -> DataFrame:
    """``gram`` and ``log_p``, log10 of the probability of its last byte after the others.

    Goes from the shortest contexts to the longest. ``rest`` is the probability
    of a byte that its context has not seen, once that context has escaped. All
    successors of a context also follow the next shorter one, so what is excluded
    there can be subtracted from its totals.
    """
    n, context = F.col("n"), Window.partitionBy(F.shiftright("gram", 8))
    total, kinds = F.sum("n").over(context), F.count_if(n > 0).over(context)
    rows = None
    for k in range(ORDER + 1):
        longer = grams.groupBy(F.col("gram").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("gram")).agg(F.sum("n").alias("n"))
        if rows is None:
            rows = longer.select("gram", "n", total.alias("total"), kinds.alias("kinds"))
            rows = rows.withColumn("rest", 1.0 / F.greatest(256 - F.col("kinds"), F.lit(1)))
            continue
        before = rows.select(F.col("gram").alias("suffix"), *[F.col(c).alias(f"{c}_") for c in ("n", "total", "kinds", "rest")])
        rows = longer.join(before, F.col("gram").bitwiseAND((1 << 8 * k) - 1) == F.col("suffix"))
        excluded = F.sum(F.when(n > 0, F.col("n_")).otherwise(0)).over(context)
        rows = rows.select("*", total.alias("total"), kinds.alias("kinds"), (F.col("total_") - excluded).alias("left"))
        rows = rows.withColumn("rest", _predicted(F.col("n_"), F.col("left"), F.col("kinds_") - F.col("kinds"), F.col("rest_")))
        rows = rows.select("gram", "n", "total", "kinds", "rest")
    return rows.select("gram", F.log10(_predicted(n, F.col("total"), F.col("kinds"), F.col("rest"))).alias("log_p"))


def _predicted(n: Column, total: Column, kinds: Column, rest: Column) -> Column:
    """Probability of a byte seen ``n`` times among ``total`` successors of ``kinds`` kinds, or by escape."""
    return F.when(total == 0, rest).otherwise(F.when(n > 0, n).otherwise(kinds * rest) / F.nullif(total + kinds, F.lit(0)))


def _looked_up(data: np.ndarray, offsets: np.ndarray, grams: np.ndarray, log_p: np.ndarray) -> np.ndarray:
    """Sum of ``log_p`` over every text's bytes and its end; ``grams`` are sorted, and others count as 0."""
    texts = len(offsets) - 1
    keys = _grams(data, offsets).astype(np.uint64) << np.uint64(24)
    keys |= np.repeat(np.arange(texts, dtype=np.uint64), np.diff(offsets) + 1)
    keys.sort()
    found = (keys >> np.uint64(24)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
    at = np.minimum(np.searchsorted(grams, found[first]), len(grams) - 1)
    each = np.where(grams[at] == found[first], log_p[at], 0.0)
    owner = (keys & np.uint64((1 << 24) - 1)).astype(np.int64)
    return np.bincount(owner, np.repeat(each, np.diff(np.append(first, len(found)))), texts)


def _in_blocks(docs: DataFrame, text: str, key: str, size: int) -> DataFrame:
    """``block``, ``id`` and ``text``; texts that lie together share a block of about ``size`` bytes."""

    def number(batches):
        first, before = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            _, offsets = utf8(batch.column("text"))
            yield batch.append_column("block", pa.array(first + (before + offsets[:-1]) // size))
            before += int(offsets[-1])

    rows = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    return rows.mapInArrow(number, StructType([*rows.schema.fields, StructField("block", LongType())]))


def _grams_of_blocks(texts: DataFrame) -> DataFrame:
    """``block`` and every ``gram`` in it; a block that several tasks read may name one more than once."""

    def collect(batches):
        block, held = None, np.empty(0, np.int64)
        for batch in batches:
            owners = batch.column("block").to_numpy()
            for rows in np.split(np.arange(len(owners)), np.flatnonzero(np.diff(owners)) + 1):
                if not len(rows):
                    continue
                if block is not None and owners[rows[0]] != block:
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(held), block)), pa.array(held)], names=["block", "gram"])
                    held = held[:0]
                block = owners[rows[0]]
                for part in blocks(batch.slice(rows[0], len(rows)), "text"):
                    held = np.union1d(held, _grams(*utf8(part.column("text"))))
        if block is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(held), block)), pa.array(held)], names=["block", "gram"])

    return texts.select("block", "text").mapInArrow(collect, "block long, gram long")


def score_text(docs: DataFrame, training: Column, text: str = "text", key: str = "doc_id", block_bytes: int = 1 << 24) -> DataFrame:
    """Per key: ``score``, the log10 probability of the whole lower-cased text and its end.

    The model learns from the rows where ``training`` holds. A task holds about
    ``block_bytes`` of text, or one longer text, and the probabilities that occur
    in it. Null counts as empty. Rows that share a key are added up.
    """
    table = stored(log_probabilities(stored(gram_counts(docs, training, text), "grams")), "gram-scores")
    texts = stored(_in_blocks(docs, text, key, block_bytes), "text-blocks")
    needed = _grams_of_blocks(texts).join(table, "gram").select("block", "gram", "log_p")

    def score(rows: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("gram")
        grams, log_p = found["gram"].to_numpy(), found["log_p"].to_numpy()
        parts = [part for batch in rows.to_batches() for part in blocks(batch, "text")]
        scores = [_looked_up(*utf8(part.column("text")), grams, log_p) for part in parts]
        return pa.table({"id": pa.chunked_array([part.column("id") for part in parts]), "score": np.concatenate(scores)})

    result = StructType([texts.schema["id"], StructField("score", DoubleType())])
    scored = texts.groupBy("block").cogroup(needed.groupBy("block")).applyInArrow(score, result)
    return scored.groupBy(F.col("id").alias(key)).agg(F.sum("score").alias("score"))


def _words(text: Column) -> Column:
    """Hashes of the words that ASCII white space separates, with A-Z in lower case."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    ascii_only = F.octet_length(text) == F.char_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, capitals, capitals.lower()))
    return F.transform(F.filter(F.split(lower, _SPACE), lambda w: w != ""), lambda w: F.xxhash64(w))


def score_words(docs: DataFrame, training: Column, text: str = "text", key: str = "doc_id", common: int = 100_000) -> DataFrame:
    """Per key: ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    The baseline gives each word, and the end of a text, its add-one-smoothed
    frequency in the rows where ``training`` holds. Words are told apart by
    64-bit hashes. The ``common`` most frequent words are looked up where the
    text lies, so only rare words are shuffled, and none of them is a hot key.
    Rows that share a key are added up.
    """
    docs = docs.select(F.col(key), training.alias("_training"), F.coalesce(text, F.lit("")).alias("_text"))
    words = docs.select(key, "_training", F.explode(_words(F.col("_text"))).alias("word"))
    counts = stored(words.where("_training").groupBy("word").agg(F.count("*").alias("c")), "word-counts")
    seen = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    ends = docs.where("_training").count()
    tokens, distinct = seen[0] + ends, seen[1] + (ends > 0)

    top = stored(counts.orderBy(F.desc("c"), "word").limit(common), "common-words")
    rest = counts.join(F.broadcast(top), "word", "left_anti")
    log = F.log10(F.coalesce("c", F.lit(0)) + 1.0)
    found = (
        words.join(F.broadcast(top), "word", "left")
        .groupBy(key, F.when(F.col("c").isNull(), F.col("word")).alias("word"))
        .agg(F.count("*").alias("n"), F.sum(log).alias("log"), F.count("c").alias("known"))
    )
    rare = found.where("word IS NOT NULL").select(key, "word", "n").join(rest, "word", "left")
    rare = rare.select(key, "n", (F.col("n") * log).alias("log"), F.when(F.col("c").isNotNull(), F.col("n")).otherwise(0).alias("known"))
    end = docs.select(key, F.lit(1).alias("n"), F.lit(float(np.log10(ends + 1.0))).alias("log"), F.lit(int(ends > 0)).alias("known"))
    parts = found.where("word IS NULL").select(key, "n", "log", "known").union(rare).union(end)
    return parts.groupBy(key).agg(
        F.sum("n").alias("n_tokens"),
        F.sum("known").alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.sum("log") - F.sum("n") * float(np.log10(tokens + distinct + 1.0))).alias("base_score"),
    )
