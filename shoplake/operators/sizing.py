"""Rows written once under the work folder: to know their real size, or to set some of them aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.session import work_dir


def with_known_size(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the work folder and read back.

    A plain join then knows the side's size from its files: a small one is
    broadcast, a large one is shuffled, and it is not computed twice.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_aside(df: DataFrame, bad: Column, name: str) -> DataFrame:
    """The rows for which ``bad`` holds, after all of ``df`` is written with these in a folder of their own.

    Both folders, ``quarantined=true`` and ``quarantined=false``, come from one pass over ``df``.
    """
    path = work_dir(df.sparkSession, name)
    marked = df.withColumn("quarantined", F.coalesce(bad, F.lit(False)))
    conf, writers = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(writers)
    conf.set(writers, 4)  # a task keeps both folders' files open instead of sorting its rows by folder first
    try:
        marked.write.partitionBy("quarantined").parquet(path)
    finally:
        conf.set(writers, before)
    return df.sparkSession.read.schema(marked.schema).parquet(path).where("quarantined").drop("quarantined")
