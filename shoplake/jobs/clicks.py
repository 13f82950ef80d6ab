"""Clickstream analytics: activity, funnels, sessions, retention and attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.calendar import monday_of
from shoplake.functions.parsing import click_time, norm_event_type
from shoplake.operators.sessions import sessionize
from shoplake.operators.sizing import set_aside, with_known_size
from shoplake.plans.clicks import distinct_events, identified_events, timed_events
from shoplake.plans.gold import PROFILES
from shoplake.plans.revenue import current_orders
from shoplake.sources.feeds import click_records, invalid_click_files, json_elements
from shoplake.jobs.sql_fragments import CLICK_RECORDS, CURRENT_ORDERS, with_ctes
from shoplake.sources.tables import feeds



def hour(c) -> F.Column:
    """Start of the hour containing a timestamp."""
    return F.date_trunc("hour", c).cast("timestamp_ntz")


def _clicks(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    click_events, click_payloads = feeds(spark, root, "click_events", "click_payloads")
    return click_events, click_payloads


def active_users_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day: distinct identified users, events, and events without a user."""
    ev = distinct_events(*_clicks(spark, root)).withColumn("day", F.to_date("event_time"))
    return ev.groupBy("day").agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("user_id").isNull()).alias("anonymous_events"),
    )


def device_mix_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day and device (trimmed, lower-cased, NULL as ``unknown``): events and distinct users."""
    ev = distinct_events(*_clicks(spark, root))
    device = F.coalesce(F.lower(F.trim("device")), F.lit("unknown"))
    return ev.groupBy(F.to_date("event_time").alias("day"), device.alias("device")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )


def top_users_by_events(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` identified users with most events, with their share of identified events.

    The counts per user are written once, so the clicks are not read again for
    their total; the top ``k`` is a distributed take-ordered.
    """
    ev = distinct_events(*_clicks(spark, root)).where(F.col("user_id").isNotNull())
    counts = with_known_size(ev.groupBy("user_id").agg(F.count(F.lit(1)).alias("events")), "user-events")
    total = counts.agg(F.sum("events").alias("n")).first()["n"] or 0
    top = counts.orderBy(F.col("events").desc(), F.col("user_id").asc()).limit(k)
    w = Window.orderBy(F.col("events").desc(), F.col("user_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "user_id",
        "events",
        (F.col("events") / F.lit(total)).cast("double").alias("share"),
    )


def click_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day, identified users who viewed, then also carted, then also checked out that day."""
    ev = timed_events(*_clicks(spark, root)).where(F.col("user_id").isNotNull())
    t = norm_event_type("event_type")
    per_user = ev.groupBy(F.to_date("event_time").alias("day"), "user_id").agg(
        F.max(t == "page_view").alias("v"), F.max(t == "add_to_cart").alias("c"), F.max(t == "checkout").alias("b")
    )
    return per_user.groupBy("day").agg(
        F.count_if("v").alias("viewers"),
        F.count_if(F.col("v") & F.col("c")).alias("carters"),
        F.count_if(F.col("v") & F.col("c") & F.col("b")).alias("buyers"),
    )


def sessionized_events(spark: SparkSession, root: str) -> DataFrame:
    """Distinct identified events with ``session_start`` and ``session_index`` (30-minute gap).

    The sessionizer reads its input in several branches; the parsed and
    deduplicated events are checkpointed first so the click files are parsed
    and deduplicated once.
    """
    return sessionize(identified_events(*_clicks(spark, root)).checkpoint())


def sessionize_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Every identified click event with the start and per-user index of its session."""
    return sessionized_events(spark, root).select(
        "user_id", "event_id", "event_time", "event_type", "session_start", "session_index"
    )


def session_table(sessionized: DataFrame) -> DataFrame:
    """One row per (user, session): end, events, duration, first event's device, checkout and cart flags."""
    first_device = F.min(F.when(F.col("event_time") == F.col("session_start"), F.lower("device")))
    return sessionized.groupBy("user_id", "session_start").agg(
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        first_device.alias("device"),
        F.max(F.col("event_type") == "checkout").alias("has_checkout"),
        F.max(F.col("event_type") == "add_to_cart").alias("has_cart"),
    ).select(
        "user_id",
        "session_start",
        "session_end",
        "events",
        (F.timestamp_diff("MICROSECOND", "session_start", "session_end") / F.lit(1_000_000.0)).alias(
            "duration_seconds"
        ),
        "device",
        "has_checkout",
        "has_cart",
    )


def session_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per user session: end, length, duration in seconds, device, checkout and cart flags."""
    return session_table(sessionized_events(spark, root))


def checkout_conversion_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Share of sessions reaching checkout per session device (NULL device as ``unknown``)."""
    s = session_metrics(spark, root)
    return s.groupBy(F.coalesce("device", F.lit("unknown")).alias("device")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("has_checkout").alias("converted")
    ).withColumn("conversion", (F.col("converted") / F.col("sessions")).cast("double"))


def cart_abandonment(spark: SparkSession, root: str) -> DataFrame:
    """Per session-start day: sessions with an add-to-cart, those without checkout, and their rate."""
    s = session_metrics(spark, root).where("has_cart")
    return s.groupBy(F.to_date("session_start").alias("day")).agg(
        F.count(F.lit(1)).alias("cart_sessions"), F.count_if(~F.col("has_checkout")).alias("abandoned")
    ).withColumn("abandonment_rate", (F.col("abandoned") / F.col("cart_sessions")).cast("double"))


def weekly_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Weekly retention of identified users grouped by the (Monday-start) week of their first event."""
    ev = distinct_events(*_clicks(spark, root)).where(F.col("user_id").isNotNull())
    weeks = ev.select("user_id", monday_of(F.to_date("event_time")).alias("week")).distinct()
    cohorts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = weeks.join(cohorts, "user_id").select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        "user_id",
    )
    counts = active.groupBy("cohort_week", "weeks_since").agg(F.count(F.lit(1)).alias("users"))
    return counts.join(sizes, "cohort_week").select(
        "cohort_week",
        "weeks_since",
        "users",
        "cohort_size",
        (F.col("users") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def approx_distinct_users_daily(spark: SparkSession, root: str, lg_config_k: int = 16) -> DataFrame:
    """Approximate distinct identified users per day with a mergeable HyperLogLog sketch.

    The DataSketches HLL sketch (``hll_sketch_agg``) keeps small days in its
    sparse coupon mode, where collisions are vanishingly rare, and at
    ``lg_config_k=16`` has a relative standard error of about 0.4% once dense,
    so a 2% bound holds on every day. Per-day sketches merge across tasks and
    could be stored to roll days up into weeks without rescanning events.
    """
    ev = timed_events(*_clicks(spark, root)).where(F.col("user_id").isNotNull())
    sketches = ev.groupBy(F.to_date("event_time").alias("day")).agg(
        F.hll_sketch_agg("user_id", lg_config_k).alias("sketch")
    )
    return sketches.select("day", F.hll_sketch_estimate("sketch").cast("bigint").alias("users_approx"))


def approx_heavy_users(spark: SparkSession, root: str, support: float = 0.005) -> DataFrame:
    """Users holding at least ``support`` of identified click records, in one aggregation pass.

    Per-user counts are combined inside each task before the shuffle, so the
    reported counts are exact, which meets any count-error bound.
    """
    records = click_records(*_clicks(spark, root)).where(F.col("user_id").isNotNull())
    counts = with_known_size(records.groupBy("user_id").agg(F.count(F.lit(1)).alias("events_approx")), "user-records")
    n = counts.agg(F.sum("events_approx").alias("n")).first()["n"] or 0
    return counts.where(F.col("events_approx") >= F.lit(support * n))


def duplicate_event_ids(spark: SparkSession, root: str) -> DataFrame:
    """Event ids shared by records that differ in user or time text, showing they are not keys."""
    records = click_records(*_clicks(spark, root)).where(F.col("event_id").isNotNull())
    grouped = records.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.count_distinct("timestamp").alias("distinct_times"),
        # distinct counts skip NULL, which is a value of its own here
        F.max(F.col("user_id").isNull().cast("int")).alias("_no_user"),
        F.max(F.col("timestamp").isNull().cast("int")).alias("_no_time"),
    )
    return grouped.where("distinct_users + _no_user > 1 OR distinct_times + _no_time > 1").select(
        "event_id", "records", "distinct_users", "distinct_times"
    )


def payload_folder_date_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Per click file and record date: records whose own date differs from the folder date."""
    return folder_date_mismatches(click_records(*_clicks(spark, root)))


def folder_date_mismatches(records: DataFrame) -> DataFrame:
    """Counts of records per file and own date where that date is missing or differs from the folder's."""
    folder = F.date_format("event_date", "yyyy-MM-dd")
    off = records.where(F.col("event_date_field").isNull() | (F.col("event_date_field") != folder))
    return off.groupBy("file_name", F.col("event_date").alias("folder_date"), F.col("event_date_field").alias("record_date")).agg(
        F.count(F.lit(1)).alias("records")
    )


def buyer_visitor_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ids seen only in orders, only in clicks, or in both, over the whole history."""
    order_feed, click_events, click_payloads = feeds(spark, root, "order_feed", "click_events", "click_payloads")
    o = order_feed.select(F.col("customer_id").cast("string").alias("oid")).where("oid is not null").distinct()
    c = click_records(click_events, click_payloads).select(F.col("user_id").alias("cid")).where(
        "cid is not null"
    ).distinct()
    joined = o.join(c, o.oid == c.cid, "full_outer")
    profile = (
        F.when(F.col("oid").isNotNull() & F.col("cid").isNotNull(), PROFILES[0])
        .when(F.col("oid").isNotNull(), PROFILES[1])
        .otherwise(PROFILES[2])
    )
    counts = joined.groupBy(profile.alias("customer_profile")).agg(F.count(F.lit(1)).alias("customers"))
    every = spark.createDataFrame([(p,) for p in PROFILES], "customer_profile string")
    return every.join(counts, "customer_profile", "left").select(
        "customer_profile", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers")
    )


def customer_first_seen_source(spark: SparkSession, root: str) -> DataFrame:
    """Per id: first and last sighting over orders and clicks, and which feed saw it first (orders on a tie)."""
    from shoplake.functions.parsing import order_time

    order_feed, click_events, click_payloads = feeds(spark, root, "order_feed", "click_events", "click_payloads")
    orders = order_feed.select(
        F.col("customer_id").cast("string").alias("customer_id"),
        order_time("order_date").alias("t"),
        F.lit("orders").alias("source"),
        F.lit(0).alias("_rank"),
    )
    clicks = click_records(click_events, click_payloads).select(
        F.col("user_id").alias("customer_id"), click_time("timestamp").alias("t"), F.lit("clicks").alias("source"), F.lit(1).alias("_rank")
    )
    seen = orders.unionByName(clicks).where(F.col("t").isNotNull() & F.col("customer_id").isNotNull())
    return seen.groupBy("customer_id").agg(
        F.min("t").alias("first_seen"),
        F.min_by("source", F.struct("t", "_rank")).alias("source"),
        F.max("t").alias("last_seen"),
    )


def click_to_order_attribution(spark: SparkSession, root: str, window_minutes: int = 60) -> DataFrame:
    """Each current order with the same customer's latest checkout at most ``window_minutes`` before it.

    An as-of join without pairing every order with every checkout: orders and
    checkouts meet in one window partitioned by (customer, hour), where the
    latest checkout so far is carried forward; the latest checkout of all earlier
    hours comes from a small per-hour aggregate.
    """
    order_feed, click_events, click_payloads = feeds(spark, root, "order_feed", "click_events", "click_payloads")
    orders = current_orders(order_feed, ("customer_id", "order_date")).select(
        "order_id", "customer_id", F.col("order_time"), F.col("customer_id").cast("string").alias("cid")
    )
    checkouts = timed_events(click_events, click_payloads).where(
        (norm_event_type("event_type") == "checkout") & F.col("user_id").isNotNull()
    ).select(F.col("user_id").alias("cid"), F.col("event_time").alias("t"))

    timed_orders = orders.where(F.col("order_time").isNotNull())
    events = timed_orders.select(
        "cid", hour("order_time").alias("h"), F.col("order_time").alias("t"), F.lit(1).alias("kind"), "order_id"
    ).unionByName(
        checkouts.select("cid", hour("t").alias("h"), "t", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("order_id"))
    )
    # checkouts sort before an order at the same instant ("at or before")
    w = Window.partitionBy("cid", "h").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    same_hour = events.select(
        "order_id", "cid", "h", "t", "kind", F.max(F.when(F.col("kind") == 0, F.col("t"))).over(w).alias("in_hour")
    ).where(F.col("kind") == 1)
    per_hour = events.groupBy("cid", "h").agg(F.max(F.when(F.col("kind") == 0, F.col("t"))).alias("latest"))
    earlier = per_hour.select("cid", "h", F.max("latest").over(
        Window.partitionBy("cid").orderBy("h").rowsBetween(Window.unboundedPreceding, -1)
    ).alias("earlier"))
    matched = same_hour.join(earlier, ["cid", "h"], "left").select(
        "order_id", F.coalesce("in_hour", "earlier").alias("cand"), F.col("t").alias("ot")
    )
    limit = F.col("ot") - F.expr(f"INTERVAL {int(window_minutes)} MINUTES")
    attributed = matched.select(
        "order_id", F.when(F.col("cand") >= limit, F.col("cand")).alias("checkout_time")
    )
    out = orders.join(attributed, "order_id", "left")
    return out.select(
        "order_id",
        "customer_id",
        "order_time",
        "checkout_time",
        (F.timestamp_diff("MICROSECOND", "checkout_time", "order_time") / F.lit(60_000_000.0)).alias("minutes_before"),
        F.col("checkout_time").isNotNull().alias("attributed"),
    )


def quarantine_bad_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Click records whose time text cannot be read, and app files that are not one valid JSON array.

    They are written apart from the clean records.
    """
    click_events, click_payloads = _clicks(spark, root)
    unreadable = F.col("timestamp").isNotNull() & click_time("timestamp").isNull()
    records = click_records(click_events, click_payloads).withColumn("reason", F.when(unreadable, "bad_timestamp"))
    files = invalid_click_files(click_payloads).select(
        F.lit("arrays").alias("source"), "file_name", "event_date", "landed_at", F.lit("invalid_json").alias("reason")
    )
    checked = records.unionByName(files, allowMissingColumns=True)
    bad = set_aside(checked, F.col("reason").isNotNull(), "checked-clicks")
    return bad.select("source", "file_name", "timestamp", "reason")


def checkout_without_order(spark: SparkSession, root: str) -> DataFrame:
    """Checkout clicks that no order of the same customer follows within an hour, both ends included.

    Whether an order follows needs only two times per customer and hour: the last
    order of the checkout's own hour and the first of the next one. So a busy
    customer is spread over many hours and no click meets a list of orders.
    """
    order_feed, click_events, click_payloads = feeds(spark, root, "order_feed", "click_events", "click_payloads")
    orders = current_orders(order_feed, ("customer_id", "order_date")).where(F.col("order_time").isNotNull())
    orders = orders.select(F.col("customer_id").cast("string").alias("user_id"), hour("order_time").alias("hour"), "order_time")
    never = F.lit(None).cast("timestamp_ntz")
    own = orders.select("user_id", "hour", F.col("order_time").alias("last"), never.alias("next"))
    following = orders.select("user_id", F.col("hour") - F.expr("INTERVAL 1 HOUR"), never, "order_time")
    hours = own.union(following).groupBy("user_id", "hour").agg(F.max("last").alias("last"), F.min("next").alias("next"))
    checkouts = (
        click_records(click_events, click_payloads)
        .where((norm_event_type("event_type") == "checkout") & F.col("user_id").isNotNull())
        .select("user_id", "event_id", "timestamp", "device")
        .distinct()
        .withColumn("checkout_time", click_time("timestamp"))
        .where(F.col("checkout_time").isNotNull())
        .withColumn("hour", hour("checkout_time"))
    )
    in_time = F.col("checkout_time") + F.expr("INTERVAL 1 HOUR")
    followed = (F.col("last") >= F.col("checkout_time")) | (F.col("next") <= in_time)
    return checkouts.join(hours, ["user_id", "hour"], "left").where(~F.coalesce(followed, F.lit(False))).select(
        "user_id", "event_id", "checkout_time", "device"
    )


# How the types of variant values are called in JSON; other names belong to numbers.
JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def click_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Every field and value type in the elements of the app click files, how often and when it occurs.

    No schema is declared: each element is read as a map of variants.
    """
    (click_payloads,) = feeds(spark, root, "click_payloads")
    elements = click_payloads.select("event_date", json_elements(F.col("body")).alias("elements")).where("elements IS NOT NULL")
    total = elements.agg(F.sum(F.size("elements"))).first()[0]
    fields = elements.select("event_date", F.explode("elements").alias("e")).select(
        "event_date", F.explode(F.from_json("e", "map<string, variant>")).alias("field", "value")
    )
    kind = F.regexp_extract(F.coalesce(F.schema_of_variant("value"), F.lit("VOID")), "^[A-Z]+", 0)
    names = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    found = fields.groupBy("field", F.coalesce(F.try_element_at(names, kind), F.lit("number")).alias("json_type")).agg(
        F.count("*").alias("records"), F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date")
    )
    share = F.col("records") / F.lit(total).cast("double")
    return found.select("field", "json_type", "records", share.alias("share"), "first_date", "last_date")


# Reference SQL (DuckDB) stating the results of the click jobs above.
DISTINCT_TIMED_CLICKS = with_ctes(CLICK_RECORDS) + """
, distinct_clicks AS (
    SELECT DISTINCT ON (event_id, user_id, event_type, "timestamp", device) *
    FROM timed_clicks
)
"""

ACTIVE_USERS_DAILY_SQL = DISTINCT_TIMED_CLICKS + """
SELECT CAST(event_time AS DATE) AS day, count(DISTINCT user_id) AS active_users, count(*) AS events,
       count(*) FILTER (WHERE user_id IS NULL) AS anonymous_events
FROM distinct_clicks GROUP BY 1
"""

DEVICE_MIX_DAILY_SQL = DISTINCT_TIMED_CLICKS + """
SELECT CAST(event_time AS DATE) AS day, coalesce(lower(trim(device)), 'unknown') AS device,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM distinct_clicks GROUP BY 1, 2
"""

TOP_USERS_BY_EVENTS_SQL = DISTINCT_TIMED_CLICKS + """
, counts AS (SELECT user_id, count(*) AS events FROM distinct_clicks WHERE user_id IS NOT NULL GROUP BY 1)
SELECT CAST(rank AS INTEGER) AS rank, user_id, events, share FROM (
    SELECT user_id, events, events / sum(events) OVER () AS share,
           row_number() OVER (ORDER BY events DESC, user_id) AS rank
    FROM counts)
WHERE rank <= 10
"""

CLICK_FUNNEL_DAILY_SQL = with_ctes(CLICK_RECORDS) + """
, per_user AS (
    SELECT CAST(event_time AS DATE) AS day, user_id,
           bool_or(lower(trim(event_type)) = 'page_view') AS v,
           bool_or(lower(trim(event_type)) = 'add_to_cart') AS c,
           bool_or(lower(trim(event_type)) = 'checkout') AS b
    FROM timed_clicks WHERE user_id IS NOT NULL GROUP BY 1, 2
)
SELECT day, count(*) FILTER (WHERE v) AS viewers, count(*) FILTER (WHERE v AND c) AS carters,
       count(*) FILTER (WHERE v AND c AND b) AS buyers
FROM per_user GROUP BY 1
"""

SESSIONIZE_CLICKS_SQL = with_ctes(CLICK_RECORDS) + """
, ev AS (
    SELECT DISTINCT ON (event_id, user_id, etype, "timestamp", device)
           user_id, event_id, event_time, lower(trim(event_type)) AS etype, "timestamp", device
    FROM timed_clicks WHERE user_id IS NOT NULL
), gaps AS (
    SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                     OR event_time > lag(event_time) OVER w + INTERVAL 30 MINUTES THEN 1 ELSE 0 END AS is_start
    FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY event_time)
), numbered AS (
    SELECT *, sum(is_start) OVER (PARTITION BY user_id ORDER BY event_time
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_index
    FROM gaps
)
SELECT user_id, event_id, event_time, etype AS event_type,
       min(event_time) OVER (PARTITION BY user_id, session_index) AS session_start,
       CAST(session_index AS INTEGER) AS session_index
FROM numbered
"""

BUYER_VISITOR_OVERLAP_SQL = with_ctes(CLICK_RECORDS) + """
, o AS (SELECT DISTINCT CAST(customer_id AS VARCHAR) AS id FROM order_feed WHERE customer_id IS NOT NULL),
c AS (SELECT DISTINCT user_id AS id FROM click_records WHERE user_id IS NOT NULL),
profiles AS (
    SELECT CASE WHEN o.id IS NOT NULL AND c.id IS NOT NULL THEN 'both_systems'
                WHEN o.id IS NOT NULL THEN 'core_system_only' ELSE 'clickstream_only' END AS customer_profile
    FROM o FULL OUTER JOIN c ON o.id = c.id
)
SELECT p.customer_profile, count(x.customer_profile) AS customers
FROM (VALUES ('both_systems'), ('core_system_only'), ('clickstream_only')) p(customer_profile)
LEFT JOIN profiles x USING (customer_profile) GROUP BY 1
"""

DUPLICATE_EVENT_IDS_SQL = with_ctes(CLICK_RECORDS) + """
SELECT event_id, count(*) AS records, count(DISTINCT user_id) AS distinct_users,
       count(DISTINCT "timestamp") AS distinct_times
FROM click_records WHERE event_id IS NOT NULL GROUP BY 1
HAVING count(DISTINCT coalesce(user_id, chr(0))) > 1 OR count(DISTINCT coalesce("timestamp", chr(0))) > 1
"""

PAYLOAD_FOLDER_DATE_MISMATCH_SQL = with_ctes(CLICK_RECORDS) + """
SELECT file_name, event_date AS folder_date, event_date_field AS record_date, count(*) AS records
FROM click_records
WHERE event_date_field IS NULL OR event_date_field <> strftime(event_date, '%Y-%m-%d')
GROUP BY ALL
"""

SESSION_METRICS_SQL = SESSIONIZE_CLICKS_SQL.replace(
    "SELECT user_id, event_id, event_time, etype AS event_type,",
    ", sessions AS (SELECT user_id, event_id, event_time, etype AS event_type, lower(device) AS device,",
    1,
).replace(
    "       CAST(session_index AS INTEGER) AS session_index\nFROM numbered\n",
    "       session_index FROM numbered)\n"
    "SELECT user_id, session_start, max(event_time) AS session_end, count(*) AS events,\n"
    "       (epoch_us(max(event_time)) - epoch_us(session_start)) / 1e6 AS duration_seconds,\n"
    "       min(device) FILTER (WHERE event_time = session_start) AS device,\n"
    "       bool_or(event_type = 'checkout') AS has_checkout, bool_or(event_type = 'add_to_cart') AS has_cart\n"
    "FROM sessions GROUP BY user_id, session_start\n",
    1,
)

CLICK_TO_ORDER_ATTRIBUTION_SQL = with_ctes(CURRENT_ORDERS, CLICK_RECORDS) + """
, checkouts AS (
    SELECT user_id AS cid, event_time FROM timed_clicks
    WHERE lower(trim(event_type)) = 'checkout' AND user_id IS NOT NULL
), matched AS (
    SELECT o.order_id, max(c.event_time) AS checkout_time
    FROM orders o JOIN checkouts c
      ON c.cid = CAST(o.customer_id AS VARCHAR) AND c.event_time <= o.order_time
     AND c.event_time >= o.order_time - INTERVAL 60 MINUTES
    GROUP BY 1
)
SELECT o.order_id, o.customer_id, o.order_time, m.checkout_time,
       (epoch_us(o.order_time) - epoch_us(m.checkout_time)) / 60e6 AS minutes_before,
       m.checkout_time IS NOT NULL AS attributed
FROM orders o LEFT JOIN matched m USING (order_id)
"""

CUSTOMER_FIRST_SEEN_SOURCE_SQL = with_ctes(CURRENT_ORDERS, CLICK_RECORDS) + """
, sightings AS (
    SELECT CAST(customer_id AS VARCHAR) AS customer_id, order_time AS t, 'orders' AS source, 0 AS rk
    FROM (SELECT customer_id, CASE
            WHEN regexp_full_match(order_date, '[0-9]+') THEN CASE
                WHEN length(order_date) <= 11 THEN make_timestamp(try_cast(order_date AS BIGINT) * 1000000)
                WHEN length(order_date) <= 14 THEN make_timestamp(try_cast(order_date AS BIGINT) * 1000)
                WHEN length(order_date) <= 17 THEN make_timestamp(try_cast(order_date AS BIGINT))
                ELSE make_timestamp(try_cast(order_date AS BIGINT) // 1000) END
            WHEN regexp_full_match(order_date, '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?')
                THEN try_cast(replace(order_date, 'T', ' ') AS TIMESTAMP) END AS order_time
          FROM order_feed)
    WHERE order_time IS NOT NULL AND customer_id IS NOT NULL
    UNION ALL
    SELECT user_id, event_time, 'clicks', 1 FROM timed_clicks WHERE user_id IS NOT NULL
)
SELECT customer_id, min(t) AS first_seen, arg_min(source, (t, rk)) AS source, max(t) AS last_seen
FROM sightings GROUP BY 1
"""

WEEKLY_RETENTION_COHORTS_SQL = DISTINCT_TIMED_CLICKS + """
, weeks AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', event_time) AS DATE) AS week
    FROM distinct_clicks WHERE user_id IS NOT NULL
), cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS weeks_since, count(*) AS users,
       s.cohort_size, count(*) / s.cohort_size AS retention
FROM weeks w JOIN cohorts c USING (user_id) JOIN sizes s USING (cohort_week)
GROUP BY c.cohort_week, w.week, s.cohort_size
"""
