"""Stored tables of the incremental layers, each a series of versions in the session's catalog.

A change writes its rows to a folder of its own. A new version lists that folder
beside the older folders of the days that did not change, and only then is the
table's view pointed at the new version, in one catalog command. So a run
stopped at any point leaves the old version in place, readers never see half a
change, and a DataFrame read before a change keeps showing the version it was
read from. Folders of old versions stay until the team's retention removes them.

The catalog must outlive the session (a metastore) for runs in later sessions.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How Spark names the folder of a NULL partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Warehouse:
    """The tables of one database, whose files lie under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or "shoplake_" + hashlib.md5(self.root.encode()).hexdigest()[:12]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}'")

    def read(self, name: str) -> DataFrame | None:
        """The table's rows as they stand now, or None when it has never been written."""
        table = f"{self.database}.{name}"
        return self.spark.table(table) if self.spark.catalog.tableExists(table) else None

    def mark(self, name: str, col: str = "event_date"):
        """Greatest value of ``col`` in the table (the high-water mark); None when missing or empty."""
        df = self.read(name)
        return None if df is None else df.agg(F.max(col)).first()[0]

    def replace_days(self, name: str, df: DataFrame, days: Sequence[dt.date]) -> None:
        """Replace the partitions of these days by the rows that ``df`` has for them."""
        if days:
            self.change(name, df.where(F.col("event_date").isin(days)), "event_date", [str(d) for d in days])

    def rebuild(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Replace the whole table."""
        folder = self._write(name, df, partition_by)
        self._publish(name, df, folder, partition_by, self._days(name, df, folder, partition_by))

    def change(self, name: str, df: DataFrame, partition_by: str, touched: Sequence[str] = ()) -> None:
        """Replace the partitions present in ``df``; those in ``touched`` of which it has no rows go.

        ``df`` may read the table itself.
        """
        folder = self._write(name, df, partition_by)
        days = self._days(name, df, folder, partition_by)
        before = self.read(name)
        kept = {} if before is None else _folders(before, partition_by)
        self._publish(name, df, folder, partition_by, {d: f for d, f in kept.items() if d not in touched} | days)

    def _write(self, name: str, df: DataFrame, partition_by: str | None) -> str:
        folder, columns = uuid.uuid4().hex, [partition_by] if partition_by else []
        # rebalance: few files per partition value, hot values split by adaptive execution
        df.hint("rebalance", *columns).write.partitionBy(*columns).parquet(f"{self.root}/{name}/{folder}")
        return folder

    def _days(self, name: str, df: DataFrame, folder: str, partition_by: str | None) -> dict[str, str]:
        written = self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}/{folder}")
        return _folders(written, partition_by) if partition_by else {}

    def _publish(self, name: str, df: DataFrame, folder: str, partition_by: str | None, days: dict[str, str]) -> None:
        """Register a version whose partitions lie in the given folders, then point the table at it."""
        version = f"{self.database}.{name}_{folder}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
        parts = f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
        self.spark.sql(f"CREATE TABLE {version} ({columns}) USING parquet {parts} LOCATION '{self.root}/{name}/{folder}'")
        places = [
            f"PARTITION (`{partition_by}` = {'null' if d == NULL_PARTITION else repr(d)}) "
            f"LOCATION '{self.root}/{name}/{f}/{partition_by}={d}'"
            for d, f in days.items()
        ]
        if places:
            self.spark.sql(f"ALTER TABLE {version} ADD {' '.join(places)}")
        order = ", ".join(f"`{c}`" for c in df.columns)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name} AS SELECT {order} FROM {version}")


def _folders(table: DataFrame, partition_by: str) -> dict[str, str]:
    """For every partition value with files, the name of the change that wrote it."""
    parts = [f.rsplit("/", 3)[1:3] for f in table.inputFiles()]
    return {day.removeprefix(f"{partition_by}="): folder for folder, day in parts if "=" in day}


def partition_name(col: str):
    """The text that stands for a partition value in its folder's name."""
    return F.coalesce(F.col(col).cast("string"), F.lit(NULL_PARTITION))


def upsert_partitioned(
    wh: Warehouse, name: str, batch: DataFrame, keys: Sequence[str], partition_by: str = "event_date",
    newest: str | None = None,
) -> None:
    """Upsert ``batch`` (one row per key) into a partitioned table, writing only the partitions it touches.

    Touched partitions are those of the batch rows and those holding a key the
    batch replaces; a partition that loses its only row goes. Rows with a NULL
    key part never match. With ``newest``, a stored row that is greater in this
    column stays. The list of touched partition values is bounded by the number
    of partitions (days), so it is collected.
    """
    target = wh.read(name)
    if target is None:
        wh.change(name, batch, partition_by)
        return
    if newest:
        held = target.select(*keys, F.col(newest).alias("_held"))
        batch = batch.join(held, list(keys), "left").where(F.col("_held").isNull() | (F.col(newest) >= F.col("_held")))
    batch = batch.select(*target.columns)
    batch_keys = batch.where(_no_null(keys)).select(*keys).distinct()
    replaced = target.join(batch_keys, list(keys), "left_semi")
    places = replaced.select(partition_by).union(batch.select(partition_by)).distinct().select(partition_name(partition_by)).collect()
    touched = [r[0] for r in places]
    if not touched:
        return
    kept = target.where(partition_name(partition_by).isin(touched)).join(batch_keys, list(keys), "left_anti")
    wh.change(name, kept.unionByName(batch), partition_by, touched)


def add_partitions(wh: Warehouse, name: str, batch: DataFrame, partition_by: str = "event_date") -> None:
    """Append a batch whose partitions are all new (above the high-water mark)."""
    wh.change(name, batch, partition_by)


def _no_null(keys: Sequence[str]):
    return reduce(lambda a, b: a & b, (F.col(k).isNotNull() for k in keys))
