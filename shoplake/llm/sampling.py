"""Bounded samples of labelled rows, drawn alike whatever the table's size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_label(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """At most ``per_label`` rows of every label, those whose hashed key comes first.

    Rows without a label are left out. The labels themselves must be few, such
    as languages or classes. A first pass counts them, so that the second sorts
    only a small share of a large table.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, (3 * per_label + 30) / n))])
    rank = F.xxhash64(F.col(key))
    uniform = F.pmod(rank, F.lit(1_000_003)) / 1_000_003.0
    order = Window.partitionBy(label).orderBy(rank)
    return (
        rows.where(uniform < share[F.col(label)])
        .withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= per_label)
        .drop("_rank")
    )
