"""Near-duplicate embeddings: all vectors compared, tile by tile.

Vectors are dealt over tiles of bounded size, and each pair of tiles is one task.
There a product in single precision finds what may link, and the cosine in double
precision decides. Each vector travels once per tile, not once per pair, and no
task grows with the data. Tasks return link counts and a few edges that keep
linked vectors connected, not the pairs themselves.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from shoplake.llm.graph import components, stored

STRIP = 128  # rows of a tile compared at once
LEAST_TILES = 8  # so that few vectors are spread over tasks too
LINKS = "id long, links long, other long"


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # squares of extreme values stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _links(left: np.ndarray, right: np.ndarray, rough: tuple[np.ndarray, np.ndarray], cosine: float):
    """Rows and columns that link with any, and which of them do; ``rough`` has both sides in single precision."""
    near = rough[0] @ rough[1].T >= cosine - 1e-5 - 1e-7 * left.shape[1]
    rows, cols = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
    return rows, cols, left[rows] @ right[cols].T >= cosine


def _join_tiles(cosine: float, kind: str):
    """For a group of one or two tiles: link counts, and edges that keep what is linked connected."""

    def join(group: pd.DataFrame) -> pd.DataFrame:
        unit = _unit(np.frombuffer(b"".join(group.payload), kind).reshape(len(group), -1))
        rough = unit.astype(np.float32)
        same, home = bool((group.a == group.b).iloc[0]), (group.tile == group.a).to_numpy()
        ids, copies = group.id.to_numpy(), group.copies.to_numpy()
        first = np.flatnonzero(home)
        other = first if same else np.flatnonzero(~home)
        unit_other, rough_other = unit[other], rough[other]
        links, edges = np.zeros(len(group), np.int64), []
        for at in range(0, len(first), STRIP):
            strip = first[at : at + STRIP]
            rows, cols, linked = _links(unit[strip], unit_other, (rough[strip], rough_other), cosine)
            rows, cols = strip[rows], other[cols]
            if same:
                linked &= rows[:, None] != cols
            links[rows] += linked @ copies[cols]
            if not same:
                links[cols] += copies[rows] @ linked
            rows, cols, linked = rows[linked.any(1)], cols[linked.any(0)], linked[linked.any(1)][:, linked.any(0)]
            if len(rows):
                edges.append(_forest(ids[rows], ids[cols], linked))
        seen = links > 0
        counted = pd.DataFrame({"id": ids[seen], "links": links[seen], "other": -1})
        return pd.concat([counted, *[pd.DataFrame({"id": u, "links": 0, "other": v}) for u, v in edges]])

    return join


def _forest(rows: np.ndarray, cols: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One edge per vector, to the smallest id that it reaches within this piece."""
    top = np.iinfo(np.int64).max
    low_rows, low_cols = rows.copy(), cols.copy()
    while True:
        new_cols = np.minimum(low_cols, np.where(linked, low_rows[:, None], top).min(0))
        new_rows = np.minimum(low_rows, np.where(linked, new_cols, top).min(1))
        if (new_rows == low_rows).all() and (new_cols == low_cols).all():
            return np.concatenate([rows, cols]), np.concatenate([low_rows, low_cols])
        low_rows, low_cols = new_rows, new_cols


def _joined(distinct: DataFrame, total: int, kind: str, cosine: float, tile_rows: int) -> DataFrame:
    """Link counts and connecting edges among ``total`` distinct vectors of one length."""
    tiles = max(LEAST_TILES, math.ceil(total / tile_rows))

    def pack(batches):
        for batch in batches:
            payload = [np.asarray(v, kind).tobytes() for v in batch.vector]
            yield pd.DataFrame({"id": batch.id, "copies": batch.copies, "payload": payload})

    packed = distinct.select("id", "copies", "vector").mapInPandas(pack, "id long, copies long, payload binary")
    dealt = packed.withColumn("tile", F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int"))
    met = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    met = met.select("id", "copies", "payload", "tile", F.least("tile", "with").alias("a"), F.greatest("tile", "with").alias("b"))
    return met.groupBy("a", "b").applyInPandas(_join_tiles(cosine, kind), LINKS)


def link_embeddings(
    vectors: DataFrame,
    key: str = "vec_id",
    embedding: str = "embedding",
    cosine: float = 0.95,
    tile_rows: int = 32_768,
) -> DataFrame:
    """One row per input row: its key, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked where their cosine, in double precision, is at least
    ``cosine``. ``n_links`` counts a vector's links to other rows, and
    ``component_id`` is the smallest key reachable by links. Null, empty and
    zero vectors and those with a null or non-finite component link with
    nothing. Vectors of different lengths are never linked, and each length is
    joined by itself, so lengths should be few. Keys should be distinct longs;
    equal vectors are joined once and counted as often as they occur.
    ``tile_rows`` bounds the memory of a task; larger tiles mean less to shuffle.
    """
    floats = F.col(embedding).cast("array<double>")
    ok = F.forall(floats, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(floats, lambda x: x != 0)
    rows = vectors.select(F.col(key).alias("id"), F.when(ok, floats).alias("vector"))
    usable = rows.where("vector IS NOT NULL AND id IS NOT NULL")
    distinct = usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = stored(distinct.withColumn("length", F.size("vector")), "distinct-vectors")
    lengths = distinct.groupBy("length").count().where("count > 1").orderBy("length").collect()
    kind = "float32" if vectors.schema[embedding].dataType.elementType == FloatType() else "float64"
    found = vectors.sparkSession.createDataFrame([], LINKS)
    for length, total in lengths:
        found = found.union(_joined(distinct.where(F.col("length") == length), total, kind, cosine, tile_rows))
    found = stored(found, "embedding-links")

    groups = components(found.where("other >= 0").select(F.col("id").alias("u"), F.col("other").alias("v")))
    counts = found.where("other < 0").groupBy("id").agg(F.sum("links").alias("links"))
    per_vector = (
        distinct.join(counts, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    return (
        rows.join(stored(per_vector, "vector-links"), "vector", "left")
        .select(
            F.col("id").alias(key),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
    )
