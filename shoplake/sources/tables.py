"""Access to the landing tables: one Parquet dataset per raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw feeds of the lakehouse and the landing tables that hold them.
FEED_TABLES = ("order_feed", "click_events", "click_payloads", "rate_files", "quote_docs")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landing table stored as ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def feeds(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read several landing tables at once, in the order asked."""
    return [read_table(spark, root, n) for n in names]
