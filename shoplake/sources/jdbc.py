"""Reading one day of orders from the operational database over JDBC.

The day is a half-open range on the order time, which the JDBC source pushes
into the database's WHERE clause; the column list is pushed as the SELECT list.
Reads are split into ``num_partitions`` ranges of ``customer_id`` so several
executors pull in parallel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ALL_COLUMNS = ("order_id", "customer_id", "order_date", "total_amount", "currency", "status", "payment_method")
BUYER_TIME_COLUMNS = ("customer_id", "order_date")


def read_orders_for_day(
    spark: SparkSession,
    url: str,
    table: str,
    day: dt.date,
    columns: str = "all",
    properties: dict[str, str] | None = None,
    num_partitions: int = 8,
    customer_bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Orders whose ``order_date`` falls on ``day``, all columns or only buyer and time."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if customer_bounds is not None:
        lo, hi = customer_bounds
        reader = (
            reader.option("partitionColumn", "customer_id")
            .option("lowerBound", str(lo))
            .option("upperBound", str(hi))
            .option("numPartitions", str(num_partitions))
        )
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    wanted = ALL_COLUMNS if columns == "all" else BUYER_TIME_COLUMNS
    df = reader.load().select(*wanted)
    return df.where((F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end)))
