"""Erase customers from the landed files and from every table built from them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.jobs.gold import rebuild_all
from shoplake.plans.catch_up import FEEDS
from shoplake.plans.storage import Warehouse
from shoplake.session import work_dir
from shoplake.sources.feeds import json_elements
from shoplake.sources.tables import feeds

# The column that names the customer in each stored table.
OWNER = {
    "silver_orders": "customer_id", "silver_clickstream": "user_id", "dim_customer": "customer_id",
    "fact_orders": "customer_id", "fact_clickstream": "customer_id",
}


def _of(owner: str | Column, ids: Sequence[int]) -> Column:
    """True for records of these customers; a record without an owner is nobody's."""
    owner = F.col(owner) if isinstance(owner, str) else owner
    return F.coalesce(owner.cast("string").isin([str(i) for i in ids]), F.lit(False))


def erase_from_arrays(click_payloads: DataFrame, ids: Sequence[int]) -> DataFrame:
    """App click files without the events of these customers, and with their number as ``erased``.

    The other elements keep their text, fields that no table knows included; only
    spaces between them may change, and a file without such events stays as it is. A damaged file cannot be
    searched by event, so one that names such a customer is emptied.
    """
    elements = json_elements(F.col("body"))
    kept = F.filter(elements, lambda e: ~_of(F.get_json_object(e, "$.user_id"), ids))
    named = F.col("body").rlike(r'"user_id"\s*:\s*"?(' + "|".join(str(i) for i in ids) + r')\b')
    written = F.concat(F.lit("["), F.array_join(kept, ",\n", "null"), F.lit("]"))
    erased = F.coalesce(F.size(elements) - F.size(kept), F.lit(0))
    body = F.when(elements.isNull() & named, F.lit("")).when(erased > 0, written).otherwise(F.col("body"))
    return click_payloads.withColumns({"body": body, "records": F.coalesce(F.size(elements), F.lit(0)), "erased": erased})


def erase_from_table(wh: Warehouse, name: str, ids: Sequence[int]) -> None:
    """Write the days of a stored table that hold such rows again, without them."""
    table = wh.read(name)
    theirs, others = table.where(_of(OWNER[name], ids)), table.where(~_of(OWNER[name], ids))
    if "event_date" in table.columns:
        wh.replace_days(name, others, [r[0] for r in theirs.select("event_date").distinct().collect()])
    elif not theirs.isEmpty():
        wh.rebuild(name, others)


def erase_customers(spark: SparkSession, root: str, ids: Sequence[int] = (17, 42), landing: str | None = None) -> DataFrame:
    """Erase these customers everywhere and count the records before, erased and left.

    ``root`` is read only: the feeds without them are written to the folder ``landing``,
    with the names that all jobs read, so a later rebuild from there brings nobody back.
    """
    landing = landing or work_dir(spark, "landing")
    tables = dict(zip(FEEDS, feeds(spark, root, *FEEDS)))
    wh = Warehouse(spark, work_dir(spark, "erasure"))
    rebuild_all(spark, list(tables.values()), wh)

    stored = {name: wh.read(name) for name in OWNER}  # keep showing the versions before
    arrays = erase_from_arrays(tables["click_payloads"], ids)
    counts = [
        tables["order_feed"].agg(F.lit("orders"), F.count("*"), F.count_if(_of("customer_id", ids))),
        tables["click_events"].agg(F.lit("clickstream_lines"), F.count("*"), F.count_if(_of("user_id", ids))),
        arrays.agg(F.lit("clickstream_arrays"), F.coalesce(F.sum("records"), F.lit(0)), F.coalesce(F.sum("erased"), F.lit(0))),
    ]
    left = {
        "order_feed": tables["order_feed"].where(~_of("customer_id", ids)),
        "click_events": tables["click_events"].where(~_of("user_id", ids)),
        "click_payloads": arrays.drop("records", "erased"),
        "rate_files": tables["rate_files"],
    }
    for name, rows in left.items():
        rows.write.parquet(f"{landing}/{name}.parquet")
    after = [spark.read.parquet(f"{landing}/{name}.parquet") for name in ("order_feed", "click_events", "click_payloads")]
    after[2] = after[2].select(F.explode(json_elements(F.col("body"))))
    for name, rows in stored.items():
        erase_from_table(wh, name, ids)
        counts.append(rows.agg(F.lit(name), F.count("*"), F.count_if(_of(OWNER[name], ids))))
        after.append(wh.read(name))
    names = ("orders", "clickstream_lines", "clickstream_arrays", *OWNER)
    remaining = reduce(DataFrame.union, [t.agg(F.lit(n).alias("table_name"), F.count("*").alias("rows_after")) for n, t in zip(names, after)])
    found = reduce(DataFrame.union, counts).toDF("table_name", "rows_before", "rows_erased")
    return found.join(remaining, "table_name").select("table_name", "rows_before", "rows_erased", "rows_after")
