"""Each job with reference SQL returns exactly the rows that SQL states, on two scales of landing tables."""

from __future__ import annotations

import os

import pytest

from shoplake.jobs import audit, clicks, orders, reports, star
from tests.compare import assert_matches
from tests.conftest import data_dir

CASES = {
    "daily_revenue_usd": (star.daily_revenue_usd, star.DAILY_REVENUE_USD_SQL),
    "insert_orders_if_absent": (star.insert_orders_if_absent, star.INSERT_ORDERS_IF_ABSENT_SQL),
    "load_silver_orders": (star.load_silver_orders, star.LOAD_SILVER_ORDERS_SQL),
    "build_fact_orders": (star.build_fact_orders, star.BUILD_FACT_ORDERS_SQL),
    "load_silver_clickstream": (star.load_silver_clickstream, star.LOAD_SILVER_CLICKSTREAM_SQL),
    "load_silver_exchange_rate": (star.load_silver_exchange_rate, star.LOAD_SILVER_EXCHANGE_RATE_SQL),
    "build_fact_clickstream": (star.build_fact_clickstream, star.BUILD_FACT_CLICKSTREAM_SQL),
    "build_dim_exchange_rates": (star.build_dim_exchange_rates, star.BUILD_DIM_EXCHANGE_RATES_SQL),
    "build_dim_customer": (star.build_dim_customer, star.BUILD_DIM_CUSTOMER_SQL),
    "revenue_by_currency_day": (reports.revenue_by_currency_day, reports.REVENUE_BY_CURRENCY_DAY_SQL),
    "revenue_by_status_payment": (reports.revenue_by_status_payment, reports.REVENUE_BY_STATUS_PAYMENT_SQL),
    "customer_lifetime_value": (reports.customer_lifetime_value, reports.CUSTOMER_LIFETIME_VALUE_SQL),
    "unconverted_orders": (reports.unconverted_orders, reports.UNCONVERTED_ORDERS_SQL),
    "revenue_rollup_calendar": (reports.revenue_rollup_calendar, reports.REVENUE_ROLLUP_CALENDAR_SQL),
    "top_customers_by_month": (reports.top_customers_by_month, reports.TOP_CUSTOMERS_BY_MONTH_SQL),
    "rolling_7day_revenue": (reports.rolling_7day_revenue, reports.ROLLING_7DAY_REVENUE_SQL),
    "currency_mix_weekly": (reports.currency_mix_weekly, reports.CURRENCY_MIX_WEEKLY_SQL),
    "hourly_order_profile": (reports.hourly_order_profile, reports.HOURLY_ORDER_PROFILE_SQL),
    "restated_rates": (reports.restated_rates, reports.RESTATED_RATES_SQL),
    "active_users_daily": (clicks.active_users_daily, clicks.ACTIVE_USERS_DAILY_SQL),
    "device_mix_daily": (clicks.device_mix_daily, clicks.DEVICE_MIX_DAILY_SQL),
    "top_users_by_events": (clicks.top_users_by_events, clicks.TOP_USERS_BY_EVENTS_SQL),
    "click_funnel_daily": (clicks.click_funnel_daily, clicks.CLICK_FUNNEL_DAILY_SQL),
    "sessionize_clicks": (clicks.sessionize_clicks, clicks.SESSIONIZE_CLICKS_SQL),
    "buyer_visitor_overlap": (clicks.buyer_visitor_overlap, clicks.BUYER_VISITOR_OVERLAP_SQL),
    "duplicate_event_ids": (clicks.duplicate_event_ids, clicks.DUPLICATE_EVENT_IDS_SQL),
    "payload_folder_date_mismatch": (clicks.payload_folder_date_mismatch, clicks.PAYLOAD_FOLDER_DATE_MISMATCH_SQL),
    "check_order_constraints": (orders.check_order_constraints, orders.CHECK_ORDER_CONSTRAINTS_SQL),
    "order_status_history": (orders.order_status_history, orders.ORDER_STATUS_HISTORY_SQL),
    "status_transition_counts": (orders.status_transition_counts, orders.STATUS_TRANSITION_COUNTS_SQL),
    "quarantine_bad_orders": (orders.quarantine_bad_orders, orders.QUARANTINE_BAD_ORDERS_SQL),
    "missing_feed_days": (audit.missing_feed_days, audit.MISSING_FEED_DAYS_SQL),
    "partition_date_from_path": (audit.partition_date_from_path, audit.PARTITION_DATE_FROM_PATH_SQL),
    "revenue_usd_asof_rate": (reports.revenue_usd_asof_rate, reports.REVENUE_USD_ASOF_RATE_SQL),
    "cross_rates": (reports.cross_rates, reports.CROSS_RATES_SQL),
    "rate_coverage_gaps": (reports.rate_coverage_gaps, reports.RATE_COVERAGE_GAPS_SQL),
    "session_metrics": (clicks.session_metrics, clicks.SESSION_METRICS_SQL),
    "click_to_order_attribution": (clicks.click_to_order_attribution, clicks.CLICK_TO_ORDER_ATTRIBUTION_SQL),
    "customer_first_seen_source": (clicks.customer_first_seen_source, clicks.CUSTOMER_FIRST_SEEN_SOURCE_SQL),
    "weekly_retention_cohorts": (clicks.weekly_retention_cohorts, clicks.WEEKLY_RETENTION_COHORTS_SQL),
}

ROOTS = ["sf0.01", "odd"]


@pytest.mark.parametrize("root_name", ROOTS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, root_name):
    root = os.path.join(data_dir(), root_name)
    if not os.path.exists(os.path.join(root, "order_feed.parquet")):
        pytest.skip(f"no landing tables in {root}")
    job, sql = CASES[name]
    assert_matches(job(spark, root), root, sql)


def test_approx_distinct_users_within_two_percent(spark, small_root):
    from pyspark.sql import functions as F

    from shoplake.jobs import clicks

    exact = clicks.active_users_daily(spark, small_root).select("day", "active_users")
    approx = clicks.approx_distinct_users_daily(spark, small_root)
    worst = exact.join(approx, "day").select(
        (F.abs(F.col("users_approx") - F.col("active_users")) / F.col("active_users")).alias("e")
    ).agg(F.max("e")).first()[0]
    assert approx.count() == exact.count()
    assert worst <= 0.02


def test_approx_quantiles_within_rank_error(spark, small_root):
    from shoplake.jobs import reports
    from shoplake.plans.revenue import current_orders
    from shoplake.sources.tables import feeds

    (order_feed,) = feeds(spark, small_root, "order_feed")
    amounts = {}
    for r in current_orders(order_feed, ("total_amount", "currency")).select("currency", "total_amount").collect():
        amounts.setdefault(r.currency, []).append(r.total_amount)
    for r in reports.approx_order_amount_quantiles(spark, small_root).collect():
        xs = amounts[r.currency]
        assert r.orders == len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in xs if x < v)
            at_or_below = sum(1 for x in xs if x <= v)
            assert below <= (q + 0.01) * len(xs) and at_or_below >= (q - 0.01) * len(xs), (r.currency, q)


def test_heavy_users_meet_their_bounds(spark, small_root):
    from pyspark.sql import functions as F

    from shoplake.jobs import clicks
    from shoplake.sources.feeds import click_records
    from shoplake.sources.tables import feeds

    ce, cp = feeds(spark, small_root, "click_events", "click_payloads")
    truth = click_records(ce, cp).where(F.col("user_id").isNotNull()).groupBy("user_id").count().collect()
    n = sum(r["count"] for r in truth)
    true = {r.user_id: r["count"] for r in truth}
    got = {r.user_id: r.events_approx for r in clicks.approx_heavy_users(spark, small_root).collect()}
    assert {u for u, c in true.items() if c >= 0.01 * n} <= set(got)
    assert all(true[u] >= 0.004 * n and abs(got[u] - true[u]) <= 0.001 * n for u in got)
