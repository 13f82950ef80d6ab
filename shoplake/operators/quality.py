"""Declarative data-quality checks: not-null, unique, accepted values, relationships.

Each check yields offending values with their row counts; a check passes when it
yields none. NULL values are only ever reported by not-null checks. All not-null
and accepted-value checks of one table run in a single scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    """One declared check on ``table.column``."""

    table: str
    column: str
    kind: str  # not_null, unique, accepted_values or relationships
    values: tuple[str, ...] = field(default=())
    parent: tuple[str, str] | None = None  # (table, column) for relationships


# The checks declared on the gold star.
STAR_CHECKS: tuple[Check, ...] = (
    Check("dim_customer", "customer_sk", "unique"),
    Check("dim_customer", "customer_sk", "not_null"),
    Check("dim_customer", "customer_id", "not_null"),
    Check("dim_customer", "customer_profile", "accepted_values", ("both_systems", "core_system_only", "clickstream_only")),
    Check("dim_date", "date_id", "unique"),
    Check("dim_date", "date_id", "not_null"),
    Check("dim_exchange_rates", "rate_sk", "unique"),
    Check("dim_exchange_rates", "rate_sk", "not_null"),
    Check("dim_exchange_rates", "exchange_rate_to_usd", "not_null"),
    Check("fact_orders", "order_id", "unique"),
    Check("fact_orders", "order_id", "not_null"),
    Check("fact_orders", "customer_sk", "not_null"),
    Check("fact_orders", "customer_sk", "relationships", parent=("dim_customer", "customer_sk")),
    Check("fact_orders", "rate_sk", "not_null"),
    Check("fact_orders", "rate_sk", "relationships", parent=("dim_exchange_rates", "rate_sk")),
    Check("fact_clickstream", "event_id", "not_null"),
    Check("fact_clickstream", "customer_sk", "not_null"),
    Check("fact_clickstream", "customer_sk", "relationships", parent=("dim_customer", "customer_sk")),
)

OFFENDER_SCHEMA = "table_name string, column_name string, check_name string, value string, rows bigint"


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their counts."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Rows whose non-NULL value lies outside ``values``."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Non-NULL child keys without a parent row, with the number of ``rows`` carrying each.

    Rows are counted per key before the anti join, so a busy key is one row in it.
    """
    keys = parent.select(F.col(field_name).alias(col)).where(F.col(col).isNotNull()).distinct()
    used = child.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    return used.join(keys, col, "left_anti")


def _label(c: Check):
    return F.lit(c.table).alias("table_name"), F.lit(c.column).alias("column_name"), F.lit(c.kind).alias("check_name")


def offending_values(tables: Mapping[str, DataFrame], checks: Sequence[Check] = STAR_CHECKS) -> DataFrame:
    """One row per check and offending value with the number of rows carrying it."""
    parts: list[DataFrame] = []
    for c in checks:
        df = tables[c.table]
        if c.kind == "not_null":
            part = check_not_null(df, c.column).agg(F.count(F.lit(1)).alias("rows")).where("rows > 0").select(
                *_label(c), F.lit(None).cast("string").alias("value"), "rows"
            )
        elif c.kind == "unique":
            part = check_unique(df, c.column).select(*_label(c), F.col(c.column).cast("string").alias("value"), "rows")
        elif c.kind == "accepted_values":
            part = check_accepted_values(df, c.column, c.values).groupBy(c.column).agg(
                F.count(F.lit(1)).alias("rows")
            ).select(*_label(c), F.col(c.column).cast("string").alias("value"), "rows")
        elif c.kind == "relationships":
            ptable, pcol = c.parent
            part = check_relationships(df, c.column, tables[ptable], pcol).select(
                *_label(c), F.col(c.column).cast("string").alias("value"), "rows"
            )
        else:
            raise ValueError(f"unknown check kind {c.kind}")
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(
    spark: SparkSession, tables: Mapping[str, DataFrame], checks: Sequence[Check] = STAR_CHECKS
) -> DataFrame:
    """One row per check: failures (NULL rows, duplicated values, rows outside the list, orphan rows) and passed.

    For unique checks, failures count distinct duplicated values; for the others, rows.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        by_table.setdefault(c.table, []).append(c)
    for table, cs in by_table.items():
        df = tables[table]
        scan = [c for c in cs if c.kind in ("not_null", "accepted_values")]
        if scan:
            aggs = []
            for i, c in enumerate(scan):
                bad = F.col(c.column).isNull() if c.kind == "not_null" else (
                    F.col(c.column).isNotNull() & ~F.col(c.column).isin(list(c.values))
                )
                aggs.append(F.count_if(bad).alias(f"_c{i}"))
            counts = df.agg(*aggs)
            stacked = counts.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(c.table).alias("table_name"),
                                F.lit(c.column).alias("column_name"),
                                F.lit(c.kind).alias("check_name"),
                                F.col(f"_c{i}").alias("failures"),
                            )
                            for i, c in enumerate(scan)
                        ]
                    )
                ).alias("r")
            ).select("r.*")
            parts.append(stacked)
        for c in cs:
            if c.kind == "unique":
                n = check_unique(df, c.column).agg(F.count(F.lit(1)).alias("failures"))
            elif c.kind == "relationships":
                ptable, pcol = c.parent
                n = check_relationships(df, c.column, tables[ptable], pcol).agg(
                    F.coalesce(F.sum("rows"), F.lit(0)).alias("failures")
                )
            else:
                continue
            parts.append(n.select(*_label(c), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", "column_name", "check_name", F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )
