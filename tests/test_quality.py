"""Quality checks: report and offending values agree, and each check kind catches planted faults."""

from __future__ import annotations

from shoplake.jobs import gold
from shoplake.operators.quality import Check, check_relationships, offending_values, quality_report


def test_checkpointed_report_equals_plain_computation(spark, tiny_root):
    a = gold.gold_quality_report(spark, tiny_root)
    b = quality_report(spark, gold.replayed_tables(spark, tiny_root))
    assert a.count() == 18
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_each_check_kind_catches_planted_faults(spark):
    # made-up tables with one fault of each kind
    parent = spark.createDataFrame([("a",), ("b",)], "k string")
    child = spark.createDataFrame(
        [("a", "x"), ("a", "y"), (None, "z"), ("c", "bogus"), ("c", "y")], "k string, v string"
    )
    checks = [
        Check("child", "k", "not_null"),
        Check("child", "k", "unique"),
        Check("child", "v", "accepted_values", ("x", "y", "z")),
        Check("child", "k", "relationships", parent=("parent", "k")),
    ]
    tables = {"child": child, "parent": parent}
    report = {r.check_name: r.failures for r in quality_report(spark, tables, checks).collect()}
    assert report == {"not_null": 1, "unique": 2, "accepted_values": 1, "relationships": 2}
    offenders = {(r.check_name, r.value, r.rows) for r in offending_values(tables, checks).collect()}
    assert offenders == {
        ("not_null", None, 1),
        ("unique", "a", 2),
        ("unique", "c", 2),
        ("accepted_values", "bogus", 1),
        ("relationships", "c", 2),
    }


def test_orphan_keys_are_counted_by_row(spark):
    child = spark.createDataFrame([("a",), ("b",), ("b",), ("c",), (None,)], "key string")
    parent = spark.createDataFrame([("a",), ("a",), (None,)], "id string")
    assert {tuple(r) for r in check_relationships(child, "key", parent, "id").collect()} == {("b", 2), ("c", 1)}
