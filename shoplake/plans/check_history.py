"""The star's quality checks after every daily run, from changes alone.

A row of a gold table exists from the run that wrote it to the run that replaced
it. So a failure also has a first and a last run, and only these two ends are
counted; running totals over the runs give the failures after each of them. One
pass over the history answers for all runs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.keys import date_id, surrogate_key
from shoplake.functions.parsing import order_time
from shoplake.operators.dedupe import latest_per_key, latest_per_key_keep_null
from shoplake.operators.quality import STAR_CHECKS, Check
from shoplake.operators.sizing import with_known_size
from shoplake.plans import history
from shoplake.plans.catch_up import stored_click_runs
from shoplake.plans.gold import PROFILES, dim_date
from shoplake.plans.silver import ORDER_PREFERENCE, RATE_PREFERENCE, type_rates


def star_versions(landed: Sequence[DataFrame]) -> dict[str, DataFrame]:
    """The checked columns of every gold row that ever stood, with its first run ``since`` and the run ``until`` that replaced it."""
    order_feed, click_events, click_payloads, rate_files = landed
    orders_tagged, clicks_tagged = history.order_runs(order_feed), stored_click_runs(click_events, click_payloads)
    never = F.lit(None).cast("date").alias("until")
    exports = latest_per_key(
        orders_tagged.where("loaded").drop("mark_before", "loaded"), ["landing_day", "order_id"], list(ORDER_PREFERENCE)
    )
    orders = exports.select(
        "order_id", surrogate_key("customer_id").alias("customer_sk"),
        surrogate_key(date_id(order_time("order_date")), "currency").alias("rate_sk"), F.col("landing_day").alias("since"),
        F.lead("landing_day").over(Window.partitionBy("order_id").orderBy("landing_day")).alias("until"),
    )
    clicks = clicks_tagged.where("loaded").select(
        "event_id", surrogate_key("user_id").alias("customer_sk"), F.col("landing_day").alias("since"), never
    )
    lines = type_rates(history.rate_runs(rate_files).where("loaded")).withColumn("since", F.to_date("landed_at"))
    rates = latest_per_key_keep_null(lines, ["since", "rate_date", "currency"], list(RATE_PREFERENCE)).select(
        surrogate_key(date_id("rate_date"), "currency").alias("rate_sk"), "exchange_rate_to_usd", "since", never
    )
    seen = history.visible_customer_rows(order_feed, click_events, click_payloads, orders_tagged, clicks_tagged)
    known = seen.where("cid IS NOT NULL").groupBy("cid").agg(F.min("landing_day").alias("since"))
    customers = known.union(seen.where("cid IS NULL").select("cid", "landing_day", "side").distinct().drop("side"))
    first = order_feed.select("landed_at").union(click_events.select("landed_at")).union(click_payloads.select("landed_at"))
    start = first.union(rate_files.select("landed_at")).agg(F.to_date(F.min("landed_at"))).first()[0]
    return {
        "dim_customer": customers.select(
            surrogate_key("cid").alias("customer_sk"), F.col("cid").alias("customer_id"),
            F.lit(PROFILES[0]).alias("customer_profile"), "since", never,  # always one of the known profiles
        ),
        "dim_date": dim_date(order_feed.sparkSession).select("date_id", F.lit(start).cast("date").alias("since"), never),
        "dim_exchange_rates": rates,
        "fact_orders": orders,
        "fact_clickstream": clicks,
    }


def _ends(rows: DataFrame, amount: str = "n") -> DataFrame:
    """``day`` and ``change``: the amount is added at ``since`` and taken back at ``until``."""
    added = rows.select(F.col("since").alias("day"), F.col(amount).alias("change"))
    return added.union(rows.where("until IS NOT NULL").select("until", -F.col(amount)))


def _changes(check: Check, tables: Mapping[str, DataFrame]) -> DataFrame:
    """How the failures of one check change, by day."""
    rows, col = tables[check.table], F.col(check.column)
    if check.kind in ("not_null", "accepted_values"):
        bad = col.isNull() if check.kind == "not_null" else ~col.isin(list(check.values))
        return _ends(rows.where(bad).groupBy("since", "until").agg(F.count("*").alias("n")))
    used = rows.where(col.isNotNull()).groupBy(col.alias("value"), "since", "until").agg(F.count("*").alias("n"))
    if check.kind == "relationships":
        table, column = check.parent  # rows of dimensions are never taken away
        parents = tables[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.min("since").alias("known"))
        orphans = used.join(parents, "value", "left").withColumn("until", F.least("until", "known"))
        return _ends(orphans.where("until IS NULL OR until > since"))
    ends = used.select("value", F.col("since").alias("day"), F.col("n").alias("change")).union(
        used.where("until IS NOT NULL").select("value", "until", -F.col("n"))
    )
    by_day = Window.partitionBy("value").orderBy("day")
    held = ends.groupBy("value", "day").agg(F.sum("change").alias("change")).withColumn("rows", F.sum("change").over(by_day))
    repeated = (F.col("rows") > 1).cast("int")
    before = F.coalesce(F.lag(repeated).over(by_day), F.lit(0))
    return held.select("day", (repeated - before).alias("change")).where("change <> 0")


def check_history(landed: Sequence[DataFrame], checks: Sequence[Check] = STAR_CHECKS) -> DataFrame:
    """Every check's failures after the run of every landing day."""
    tables = {name: with_known_size(rows, f"versions-{name}") for name, rows in star_versions(landed).items()}  # read by several checks
    names = F.array(*[F.struct(F.lit(c.table).alias("table_name"), F.lit(c.column).alias("column_name"), F.lit(c.kind).alias("check_name")) for c in checks])
    days = reduce(DataFrame.union, [t.select(F.to_date("landed_at").alias("landing_day")) for t in landed]).distinct()
    grid = days.select("landing_day", F.explode(names).alias("c"), F.lit(0).cast("bigint").alias("change"))
    changes = [
        _changes(c, tables).groupBy("day").agg(F.sum("change").alias("change")).select("day", names[i].alias("c"), "change")
        for i, c in enumerate(checks)
    ]
    daily = reduce(DataFrame.union, changes, grid).groupBy("landing_day", "c").agg(F.sum("change").alias("change"))
    upto = Window.partitionBy("c").orderBy("landing_day").rowsBetween(Window.unboundedPreceding, 0)
    failures = F.sum("change").over(upto)
    return daily.select("landing_day", "c.*", failures.alias("failures"), (failures == 0).alias("passed"))
