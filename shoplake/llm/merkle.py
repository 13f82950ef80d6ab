"""A Merkle manifest of a dataset, with a proof for every row.

Rows are hashed to leaves. Per group, sixteen neighbours at a time are hashed to
one node, until one node is left; the groups' last nodes are hashed in the same
way to one root. Whoever knows the root can check a single row with the few
digests of its proof.

Only every second level is written. Proofs read the written nodes below a gap in
aligned subtrees of 256, compute the missing level again, use it and forget it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.graph import stored

FAN = 16
SUBTREE = FAN * FAN  # nodes below one gap of a level that is not written
PROOF = "array<struct<before: string, after: string>>"


def digest(*values: Column) -> Column:
    """SHA-256 of fields in order: ``-`` for null, else the length in bytes, a colon and the text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def proof_digests(proof: Column) -> Column:
    """The digests of a proof in order, as one text."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), "")


@dataclass
class Manifest:
    """``root`` (None for an empty dataset) and the written levels, leaves first.

    Each level has ``grp``, ``idx`` (place in the group), ``n`` (nodes of the
    group on that level) and ``node``. The last level has one node per group.
    Leaves also have the columns given as ``carry``, in one struct.
    """

    root: str | None
    levels: list[DataFrame]
    groups: "Manifest | None"


def build_manifest(
    rows: DataFrame, leaf: str, order: Sequence[str], carry: Sequence[str], group: str | None = None
) -> Manifest:
    """Hash ``rows`` to one root.

    ``leaf`` names the column of leaf digests. Within a group, leaves ascend by
    ``order`` (null first), then by digest, so that repeated rows are interchangeable.
    Groups ascend too, null first. Without ``group``, all rows are one group.
    """
    grp = F.col(group) if group else F.lit(None).cast("string")
    leaves = rows.select(
        grp.alias("grp"), F.struct(*order).alias("place"), F.col(leaf).alias("node"), F.struct(*carry).alias("carried")
    )
    levels = [_placed(leaves)]
    while (levels[-1].agg(F.max("n")).first()[0] or 1) > 1:
        parents = _subtrees(levels[-1].select("grp", "idx", "n", "node")).select(
            "grp", "idx", F.ceil(F.col("n") / SUBTREE).alias("n"), _top(F.col("nodes"), F.col("n")).alias("node")
        )
        levels.append(stored(parents, "manifest-level"))
    if group is None:
        last = levels[-1].select("node").first()
        return Manifest(last and last[0], levels, None)
    groups = build_manifest(levels[-1].select("grp", "node"), "node", ["grp"], ["grp"])
    return Manifest(groups.root, levels, groups)


def _placed(leaves: DataFrame) -> DataFrame:
    """Leaves with their place in the group, which a sort over all tasks gives without one task holding a group."""
    by = ("grp", "place", "node")
    ordered = stored(
        leaves.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("pos", F.monotonically_increasing_id()), "manifest-order"
    )
    part = F.shiftright("pos", 33).alias("part")
    runs = ordered.groupBy("grp", part).agg(F.count("*").alias("size"), F.min("pos").alias("first"))
    before = Window.partitionBy("grp").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("grp").alias("g"), F.col("part").alias("p"), (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("size").over(Window.partitionBy("grp")).alias("n"),
    )
    found = ordered.withColumn("part", part).join(runs, F.col("grp").eqNullSafe(F.col("g")) & (F.col("part") == F.col("p")))
    return stored(found.select("grp", (F.col("pos") + F.col("shift")).alias("idx"), "n", "node", "carried"), "manifest-leaves")


def _subtrees(level: DataFrame) -> DataFrame:
    """Aligned runs of up to 256 nodes in order, as ``members`` and their digests ``nodes``."""
    runs = level.groupBy("grp", F.floor(F.col("idx") / SUBTREE).alias("at"), "n").agg(
        F.sort_array(F.collect_list(F.struct("idx", *[c for c in level.columns if c not in ("grp", "idx", "n")]))).alias("members")
    )
    return runs.select("grp", F.col("at").alias("idx"), "n", "members", F.col("members.node").alias("nodes"))


def _between(nodes: Column) -> Column:
    """The level that is not written: one digest for every sixteen nodes."""
    starts = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FAN).cast("int"))
    return F.transform(starts, lambda i: F.sha2(F.array_join(F.slice(nodes, i * FAN + 1, FAN), ""), 256))


def _top(nodes: Column, n: Column) -> Column:
    """The digest of a run; a group with one node is finished and a small one lacks the level between."""
    whole = lambda found: F.sha2(F.array_join(found, ""), 256)
    return F.when(n == 1, nodes[0]).when(n <= FAN, whole(nodes)).otherwise(whole(_between(nodes)))


def _step(nodes: Column, at: Column) -> Column:
    """The siblings of the node at place ``at`` (from 0), before and after it."""
    first = F.floor(at / FAN).cast("int") * FAN
    return F.struct(
        F.array_join(F.slice(nodes, first + 1, at - first), "").alias("before"),
        F.array_join(F.slice(nodes, at + 2, first + FAN - 1 - at), "").alias("after"),
    )


def prove(manifest: Manifest) -> DataFrame:
    """Every ``leaf`` with its ``subroot``, the ``root``, its ``proof`` and the carried columns as the struct ``row``.

    The proof holds, for every level up to the root, the siblings before and
    after the node that the leaf is part of.
    """
    top = manifest.levels[-1].select("grp", "idx", F.col("node").alias("subroot"))
    if manifest.groups is None:
        above = top.withColumn("proof", F.array().cast(PROOF))
    else:
        proofs = prove(manifest.groups).select(F.col("row.grp").alias("g"), "proof")
        above = top.join(proofs, F.col("grp").eqNullSafe(F.col("g"))).drop("g")
    for level in reversed(manifest.levels[:-1] or manifest.levels):
        runs = _subtrees(level).withColumn("between", F.when(F.col("n") > FAN, _between(F.col("nodes"))))
        parents = above.select(F.col("grp").alias("g"), F.col("idx").alias("i"), "subroot", F.col("proof").alias("upper"))
        runs = runs.join(parents, F.col("grp").eqNullSafe(F.col("g")) & (F.col("idx") == F.col("i")))
        members = runs.select("grp", "n", "nodes", "between", "subroot", "upper", F.posexplode("members").alias("at", "member"))
        steps = (
            F.when(F.col("n") == 1, F.array().cast(PROOF))
            .when(F.col("n") <= FAN, F.array(_step(F.col("nodes"), F.col("at"))))
            .otherwise(F.array(_step(F.col("nodes"), F.col("at")), _step(F.col("between"), F.floor(F.col("at") / FAN).cast("int"))))
        )
        above = members.select("grp", "subroot", F.concat(steps, "upper").alias("proof"), "member.*")
    return above.select(
        F.col("node").alias("leaf"), "subroot", F.lit(manifest.root).alias("root"), "proof", F.col("carried").alias("row")
    )
