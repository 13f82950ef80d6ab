"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import work_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared work folder and read back, which cuts their lineage.

    Later steps survive lost executors, and joins know the table's real size.
    """
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for nodes with an edge.

    ``edges`` has long columns ``u`` and ``v``. In turn, every node's larger and
    smaller neighbours are tied to the smallest node around it, until nothing
    changes: then each component is a star around its smallest node. Only
    minima are aggregated, so a node with very many neighbours is no burden.
    """
    edges = stored(_oriented(edges), "edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = stored(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "lowest")
        large = _oriented(both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        large = stored(large, "large-star")
        lowest = stored(large.groupBy("u").agg(F.min("v").alias("m")), "lowest")
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(lowest)
        edges = stored(_oriented(small), "small-star")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 40))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _oriented(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, without loops."""
    return edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
