"""Jobs over stored history: late files, results per run, erasure and reconciliation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplake.jobs import audit, backfill, erasure, gold
from shoplake.plans import history
from shoplake.plans.catch_up import FEEDS, refreshed, stored_click_runs
from shoplake.plans.check_history import check_history
from shoplake.plans.storage import Warehouse
from shoplake.session import work_dir
from shoplake.sources.feeds import click_array_records
from shoplake.sources.tables import feeds
from tests import golden


def same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.select(*a.columns).collect()))


@pytest.fixture(scope="module")
def stored(spark, tiny_root):
    """Tables after all daily runs."""
    return refreshed(spark, tiny_root)


def test_results_in_one_pass_equal_those_of_the_last_run(spark, tiny_root, stored):
    history = check_history(feeds(spark, tiny_root, *FEEDS)).persist()
    assert {r["count"] for r in history.groupBy("landing_day").count().collect()} == {18}
    last = stored.read("quality_results")
    assert last.count() == 18
    assert same(last, history.where(F.col("landing_day") == F.lit(stored.mark("quality_results", "landing_day"))))
    assert history.where("failures < 0").isEmpty() and not history.where("failures > 0").isEmpty()


def test_late_files_make_the_tables_of_a_rebuild(spark, tiny_root, stored):
    landed = feeds(spark, tiny_root, *FEEDS)
    whole = Warehouse(spark, work_dir(spark, "whole"))
    gold.rebuild_all(spark, landed, whole)
    before = stored.read("silver_clickstream").count()
    for _ in range(2):  # loading late files again changes nothing
        backfill.load_late_files(stored, landed)
        for name in backfill.BACKFILLED:
            assert same(stored.read(name), whole.read(name)), name
        assert same(*(w.read("dim_customer").select("customer_id", "has_orders", "has_clickstream").where("customer_id IS NOT NULL") for w in (stored, whole)))
        rates = stored.read("dim_exchange_rates")
        assert whole.read("dim_exchange_rates").subtract(rates).isEmpty() and rates.count() == rates.distinct().count()
    assert stored.read("silver_clickstream").count() > before


def test_outcomes_add_up(spark, tiny_root):
    found = audit.reconcile_raw_to_silver(spark, tiny_root).persist()
    assert found.where("records <> stored + replaced + quarantined + never_loaded OR replaced < 0").isEmpty()
    sums = {r.feed: r for r in found.groupBy("feed").agg(*[F.sum(c).alias(c) for c in ("replaced", "quarantined", "never_loaded")]).collect()}
    assert sums["clickstream"].replaced == 0 and sums["clickstream"].quarantined > 0
    assert sums["orders"].replaced > 0 and sums["orders"].quarantined == 0 and sums["orders"].never_loaded > 0


def test_erased_customers_do_not_come_back(spark, tiny_root):
    landing, (files,) = work_dir(spark, "erased"), feeds(spark, tiny_root, "click_payloads")
    ids = [17, 42, int(click_array_records(files).where("user_id IS NOT NULL").first().user_id)]
    found = {r.table_name: r for r in erasure.erase_customers(spark, tiny_root, ids, landing).collect()}
    assert len(found) == 8 and all(r.rows_after == r.rows_before - r.rows_erased for r in found.values())
    assert all(found[n].rows_erased > 0 for n in ("orders", "clickstream_lines", "clickstream_arrays", "fact_orders", "fact_clickstream"))
    again = erasure.erase_customers(spark, landing, ids)
    assert again.where("rows_erased <> 0").isEmpty()
    assert {r.table_name: r.rows_before for r in again.collect()} == {n: r.rows_after for n, r in found.items()}


def test_erasing_from_a_file_keeps_all_other_events(spark):
    # made-up app files
    kept = '{"event_id":"b","user_id":171,"new":{"x":[1,2]}}'
    bodies = ['[{"event_id":"a","user_id":17}, ' + kept + ', null, {"user_id":"17"}]', "[" + kept + " ]", '[{"user_id": 17}', '[{"user_id": 3}', "[]"]
    files = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "file_id int, body string")
    got = {r.file_id: r for r in erasure.erase_from_arrays(files, [17]).collect()}
    assert got[0].body == "[" + kept + ",\nnull]" and (got[0].records, got[0].erased) == (4, 2)
    assert [got[i].body for i in range(1, 5)] == [bodies[1], "", bodies[3], "[]"]


def test_a_busy_customer_is_one_row_per_run_and_folder(spark):
    orders, lines, arrays, _ = golden.landing_tables(spark)
    seen = history.visible_customer_rows(orders, lines.union(lines), arrays)
    assert seen.count() == seen.distinct().count() > 0


def test_clicks_are_read_once_for_all_tables(spark, tiny_root):
    lines, arrays = feeds(spark, tiny_root, "click_events", "click_payloads")
    runs = stored_click_runs(lines, arrays)
    assert not {*runs.inputFiles()} & {*lines.inputFiles(), *arrays.inputFiles()}
    assert same(runs, history.click_runs(lines, arrays).select(*runs.columns))
