"""Near-duplicate documents by order min-hashing, verified by banded alignment.

A text's k-mers are its runs of five words, numbered where they repeat. Each of
several hash functions picks the few k-mers with the lowest values and keeps
them in text order. Two texts are candidates if any of these short sequences
agrees, which takes common passages in the same order. A candidate pair is
verified by aligning the k-mers of both texts within the band of shifts that
the required similarity allows.

Equal texts are joined first and then count as one. In a large group of
candidates, everything is first compared with a few members only. That usually
settles the group. Where members are still apart, all of them meet in bounded
tiles, in which one matrix product counts what every two of them share.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.graph import components, stored
from shoplake.llm.text import map_text, mix, utf8, word_hashes, word_spans

WORDS = 5
SKETCHES = 24
PICKED = 4
CENTRES = 3
TILE_TEXTS = 700
_NONE = np.uint64(2**64 - 1)
_SEEDS = np.random.default_rng(5).integers(1, 2**63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def kmers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all k-mers and where each text's begin. A shorter text with any word is one k-mer."""
    starts, ends = word_spans(data, offsets)
    hashes, bounds = word_hashes(data, starts, ends), np.searchsorted(starts, offsets)
    words = np.diff(bounds)
    counts = np.where(words >= WORDS, words - WORDS + 1, words > 0)
    places = np.concatenate([[0], np.cumsum(counts)])
    first = np.arange(places[-1]) + np.repeat(bounds[:-1] - places[:-1], counts)
    end = np.minimum(first + WORDS, np.repeat(bounds[1:], counts))
    found = np.zeros(len(first), np.uint64)
    for i in range(WORDS):
        at = np.minimum(first + i, max(len(hashes) - 1, 0))
        found = found * np.uint64(0x9E3779B97F4A7C15) + np.where(first + i < end, hashes[at], np.uint64(i + 1)) if len(first) else found
    return _numbered(mix(found), np.repeat(np.arange(len(words)), counts)), places


def _numbered(found: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Tell the second, third ... occurrence of a k-mer in a text from the first."""
    key = found ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key)
    same = np.flatnonzero(key[order][1:] == key[order][:-1])
    if not len(same):
        return found
    again = np.unique(np.concatenate([order[same], order[same + 1]]))
    again = again[np.argsort(key[again], kind="stable")]
    new = np.concatenate([[True], key[again][1:] != key[again][:-1]])
    nth = np.arange(len(again)) - np.maximum.accumulate(np.where(new, np.arange(len(again)), 0))
    found = found.copy()
    found[again] = np.where(nth > 0, mix(found[again] + nth.astype(np.uint64)), found[again])
    return found


def sketches(found: np.ndarray, places: np.ndarray) -> np.ndarray:
    """One hash per text and hash function, of the picked k-mers in text order."""
    full = np.flatnonzero(np.diff(places))
    result = np.zeros((len(places) - 1, SKETCHES), np.uint64)
    if not len(full):
        return result
    begins, order = places[:-1][full], np.arange(len(found), dtype=np.uint64)
    low = np.uint64((1 << 24) - 1)
    base = np.repeat(begins, np.diff(places)[full]).astype(np.uint64)
    near = (order - base) & low  # the place in the text, kept in the low bits of a value
    for s, seed in enumerate(_SEEDS):
        values = (found * seed ^ (found >> np.uint64(29))) * seed & ~low | near
        picked = np.empty((PICKED, len(full)), np.uint64)
        for i in range(PICKED):
            best = np.minimum.reduceat(values, begins)
            picked[i] = np.where(best == _NONE, _NONE, (best & low) + begins.astype(np.uint64))
            values[picked[i][best != _NONE].astype(np.int64)] = _NONE
        picked.sort(axis=0)
        joined = np.full(len(full), seed)
        for row in picked:
            joined = joined * np.uint64(0x9E3779B97F4A7C15) + np.where(row == _NONE, _NONE, found[np.minimum(row, np.uint64(len(found) - 1)).astype(np.int64)])
        result[full, s] = mix(joined)
    return result


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shared k-mers in a best alignment over all k-mers of both; 0 if that is under ``least``."""
    if min(len(a), len(b)) < least * max(len(a), len(b)) or not len(a) or not len(b):
        return 0.0
    need = least / (1 + least) * (len(a) + len(b))
    band = len(a) + len(b) - 2 * need  # a k-mer cannot shift by more than the k-mers left over
    _, i, j = np.intersect1d(a, b, return_indices=True)
    j = j[np.argsort(i)][np.abs(np.sort(i) - j[np.argsort(i)]) <= band + 1e-9]
    shared = len(j)
    if shared >= need - 1e-9 and (np.diff(j) < 0).any():
        tails: list[int] = []
        for x in j.tolist():
            at = bisect_left(tails, x)
            tails[at : at + 1] = [x]
        shared = len(tails)
    similarity = shared / (len(a) + len(b) - shared)
    return similarity if similarity >= least - 1e-12 else 0.0


def _verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs ``u`` and ``v`` whose texts are similar enough."""
    both = pairs.join(texts.select(F.col("id").alias("u"), F.col("text").alias("a")).hint("merge"), "u")
    both = both.join(texts.select(F.col("id").alias("v"), F.col("text").alias("b")).hint("merge"), "v").select("u", "v", "a", "b")

    def verify(batches):
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                (left, a), (right, b) = (kmers(*utf8(part.column(c))) for c in ("a", "b"))
                ok = [aligned_similarity(left[a[i] : a[i + 1]], right[b[i] : b[i + 1]], least) > 0 for i in range(len(part))]
                yield part.select(["u", "v"]).filter(pa.array(ok, pa.bool_()))

    return both.mapInArrow(verify, "u long, v long")


def _links_within(least: float):
    """For the texts of one group: edges that connect all that are similar and not yet connected."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found, places = kmers(*utf8(pa.array(group.text, pa.string())))
        sizes, texts = np.diff(places), len(group)
        _, column, times = np.unique(found, return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(texts), sizes)
        common = times[column] > 1
        column, owner = np.unique(column[common], return_inverse=True)[1], owner[common]
        order = np.argsort(column)
        column, owner = column[order], owner[order]
        shared = np.zeros((texts, texts), np.float32)
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            part = slice(*np.searchsorted(column, [first, first + 4096]))
            held = np.zeros((texts, 4096), np.float32)
            held[owner[part], column[part] - first] = 1
            shared += held @ held.T
        need = least / (1 + least) * (sizes[:, None] + sizes) - 1e-3
        label, ids, edges = group.component.to_numpy().copy(), group.id.to_numpy(), []
        for i, j in zip(*np.nonzero(np.triu(shared >= need, 1) & (label[:, None] != label))):
            if label[i] != label[j]:
                if aligned_similarity(found[places[i] : places[i + 1]], found[places[j] : places[j + 1]], least):
                    edges.append((ids[i], ids[j]))
                    label[label == label[j]] = label[i]
        return pd.DataFrame(edges, columns=["u", "v"], dtype="int64")

    return compare


def group_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", similarity: float = 0.8) -> DataFrame:
    """``key`` and ``class_id`` per row of ``docs``: the smallest key of the near-duplicates it belongs to.

    Texts are linked if, of all runs of five words in either, at least
    ``similarity`` are shared in order; classes are what links connect. Case,
    punctuation and white space do not matter. Texts without words, null ones
    included, are in classes of their own. Keys should be distinct longs; rows
    with a null key get a null class.
    """
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")

    def compute(column: pa.Array) -> list[pa.Array]:
        data, offsets = utf8(column)
        found, places = kmers(data, offsets)
        keys = sketches(found, places)
        # the order of all k-mers tells texts apart; two sums of 64 bits leave no room for chance
        spread = np.repeat(places[:-1], np.diff(places))
        at = (np.arange(len(found)) - spread + 1).astype(np.uint64)
        whole = [np.concatenate([[np.uint64(0)], np.cumsum(mix(found + at * np.uint64(m)))]) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]
        whole = [(w[places[1:]] - w[places[:-1]]).view(np.int64) for w in whole]
        flat = pa.array(keys.view(np.int64).ravel())
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1, dtype=np.int32) * SKETCHES), flat)
        return [pa.array(np.diff(places)), pa.array(whole[0]), pa.array(whole[1]), lists]

    marked = stored(map_text(source, "text", "n long, h1 long, h2 long, sketches array<long>", compute, ("text",)), "sketches")
    copies = marked.where("n > 0").groupBy("h1", "h2", "n").agg(F.min("id").alias("copy_of"))
    copies = stored(copies, "copies")
    members = stored(marked.select("id", "h1", "h2", "n").join(copies, ["h1", "h2", "n"]).select("id", "copy_of"), "members")
    first = marked.join(copies.select(F.col("copy_of").alias("id")), "id", "left_semi")
    entries = first.select("id", "n", F.explode("sketches").alias("bucket"))
    centre = [F.min_by(F.struct("id", "n"), F.xxhash64("id", F.lit(i))).alias(f"c{i}") for i in range(CENTRES)]
    shared = stored(entries.groupBy("bucket").agg(F.count("*").alias("size"), *centre).where("size > 1"), "buckets")
    entries = stored(entries.join(shared.select("bucket"), "bucket", "left_semi"), "candidates")
    fits = F.expr(f"least(n, m) >= {similarity} * greatest(n, m) AND id <> other")
    pair = [F.greatest("id", "other").alias("u"), F.least("id", "other").alias("v")]

    tested = entries.join(shared, "bucket").select("id", "n", F.explode(F.array(*[f"c{i}" for i in range(CENTRES)])).alias("c"))
    tested = tested.select("id", "n", F.col("c.id").alias("other"), F.col("c.n").alias("m")).where(fits).select(*pair).distinct()
    tested = stored(tested, "centre-pairs")
    wanted = entries.select("id").distinct().hint("merge")
    texts = stored(source.join(wanted, "id", "left_semi"), "candidate-texts")
    links = stored(_verified(tested, texts, similarity), "links")
    groups = stored(components(links), "groups")

    apart = entries.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    apart = stored(apart, "placed")
    open_ = apart.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"))
    tiles = F.ceil(F.col("size") / TILE_TEXTS).cast("int").alias("tiles")
    # a large bucket is dealt over tiles, and two of them meet in a task
    apart = apart.join(stored(open_.where("low < high").select("bucket", tiles), "open-buckets"), "bucket")
    apart = apart.withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int"))
    apart = apart.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).where("tiles = 1 OR other <> tile")
    apart = apart.select("id", "component", "bucket", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"))
    met = apart.join(texts.hint("merge"), "id").groupBy("bucket", "a", "b")
    more = stored(met.applyInPandas(_links_within(similarity), "u long, v long"), "more-links")
    if not more.isEmpty():
        groups = stored(components(links.union(more)), "groups")

    classes = members.join(groups.withColumnRenamed("node", "copy_of"), "copy_of", "left")
    classes = classes.select("id", F.coalesce("component", "copy_of").alias("class_id"))
    return docs.select(F.col(key).alias("id")).join(classes.distinct().hint("merge"), "id", "left").select(
        F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id")
    )
