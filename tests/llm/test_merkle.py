"""The Merkle manifest against a plain recursive version on small made-up tables."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shoplake.llm.merkle import build_manifest, digest, fold, proof_digests, prove


def h(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def reduce_nodes(nodes: list[str]) -> tuple[str, list[str]]:
    """The last node, and the joined siblings of every first node on its way there."""
    proofs, held = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, holds = [], []
        for start in range(0, len(nodes), 16):
            run = nodes[start : start + 16]
            for at in range(len(run)):
                for i in held[start + at]:
                    proofs[i] += "".join(run[:at] + run[at + 1 :])
            above.append(h("".join(run)))
            holds.append([i for part in held[start : start + 16] for i in part])
        nodes, held = above, holds
    return nodes[0], proofs


def plain_manifest(rows):
    """Per row (key, group, text): leaf, subroot, root and joined siblings."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    found, subroots = {}, []
    for name in names:
        members = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r)))
        subroot, proofs = reduce_nodes([leaf(*r) for r in members])
        subroots.append(subroot)
        found[name] = (subroot, list(zip(members, proofs)))
    root, upper = reduce_nodes(subroots)
    return sorted(
        (str(r[0]), leaf(*r), found[n][0], root, proof + upper[i]) for i, n in enumerate(names) for r, proof in found[n][1]
    )


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16}, {None: 17, "b": 1}, {"big": 600, None: 1, "é": 256, "e": 257, "": 33}, {f"g{i}": 2 for i in range(20)}])
def test_manifest_equals_a_plain_one(spark, sizes):
    rows = [(i * 7 % 1000, g, f"text {i}" if i % 5 else None) for g, n in sizes.items() for i in range(n)]
    rows += [(None, g, "x") for g in sizes if g == "big"] * 2 + rows[:1] * 2
    random.Random(3).shuffle(rows)
    table = spark.createDataFrame(rows, "id long, grp string, node string").withColumn("leaf", digest(F.col("id"), F.col("grp"), F.col("node")))
    manifest = build_manifest(table, "leaf", ["id"], ["id", "leaf"], "grp")
    found = prove(manifest).select("row.id", "leaf", "subroot", "root", proof_digests(F.col("proof")).alias("p"), fold(F.col("leaf"), F.col("proof")).alias("r"))
    got = found.collect()
    assert sorted((str(r.id), r.leaf, r.subroot, r.root, r.p) for r in got) == plain_manifest(rows)
    assert all(r.r == r.root for r in got)


def test_altered_rows_do_not_lead_to_the_root(spark):
    table = spark.range(300).withColumn("leaf", digest(F.col("id")))
    found = prove(build_manifest(table, "leaf", ["id"], ["id"]))
    wrong = found.select((fold(digest(F.col("row.id") + 1), F.col("proof")) == F.col("root")).alias("same"))
    assert wrong.where("same").count() == 0 and wrong.count() == 300


def test_empty_table_has_no_root(spark):
    table = spark.range(0).withColumn("leaf", digest(F.col("id"))).withColumn("g", F.lit("x"))
    manifest = build_manifest(table, "leaf", ["id"], ["id"], "g")
    assert manifest.root is None and prove(manifest).count() == 0
