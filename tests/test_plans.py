"""Physical plans: no Python UDFs or cartesian products, filters reach the scan, order scans are pruned."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplake.jobs import audit, clicks, orders, reports, star


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [
    star.daily_revenue_usd, star.load_silver_orders, star.load_silver_clickstream, star.build_fact_orders,
    star.orders_star, star.clickstream_star, reports.revenue_by_currency_day, reports.revenue_usd_asof_rate,
    reports.cross_rates, reports.rate_coverage_gaps, reports.rolling_7day_revenue, reports.top_customers_by_month,
    clicks.session_metrics, clicks.click_to_order_attribution, clicks.weekly_retention_cohorts,
    audit.high_water_marks, audit.late_partition_audit, orders.status_transition_counts,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_udf_or_cartesian_product(spark, tiny_root, job):
    plan = _plan(job(spark, tiny_root))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_order_scan_reads_only_needed_columns(spark, tiny_root):
    plan = _plan(reports.revenue_by_currency_day(spark, tiny_root))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "order_feed" in line]
    assert scans
    for line in scans:
        read = line.split("ReadSchema: struct<")[1]
        assert "status" not in read and "payment_method" not in read and "customer_id" not in read


def test_landing_day_filter_is_pushed_down(spark, tiny_root):
    from pyspark.sql import functions as F

    from shoplake.sources.tables import read_table

    df = read_table(spark, tiny_root, "order_feed").where(F.col("event_date") == F.lit(dt.date(2024, 1, 5)))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(event_date), EqualTo(event_date" in plan


def test_stars_keep_every_fact_row_and_find_its_customer(spark, tiny_root):
    facts = star.first_run_star(spark, tiny_root, stamp_run_date=False)
    for query, fact in ((star.orders_star, "fact_orders"), (star.clickstream_star, "fact_clickstream")):
        found = query(spark, tiny_root)
        assert found.count() == facts[fact].count() > 0
        assert found.where("customer_id IS NOT NULL AND customer_profile IS NULL").count() == 0
