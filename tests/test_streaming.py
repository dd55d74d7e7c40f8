"""Streaming terminal totals: copies across files, late batches and restarts, on rows made up for the test."""

import datetime as dt
import decimal
import os
import tempfile

import pytest

from merchantlens.sources.tables import SCHEMAS
from merchantlens.streaming import upsert
from merchantlens.streaming.upsert import merge_into_month_table, read_month_table

TOTALS = "terminal_code string, month date, amount decimal(28,2), transaction_qty bigint, n_batches bigint"


def batch(code, day, amount, qty, landed):
    return (code, day, None if amount is None else decimal.Decimal(amount), qty, landed)


def land(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMAS["terminal_volume"]).coalesce(1).write.mode("append").parquet(folder)


def totals(spark, path):
    return {(r.terminal_code, r.month): (r.amount, r.transaction_qty, r.n_batches)
            for r in read_month_table(spark, path, TOTALS).collect()}


def test_month_merge_is_idempotent_and_keeps_other_months(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="merge-"), "table")
    schema = "k string, v bigint, month date"
    jan, feb = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    merge_into_month_table(spark.createDataFrame([("a", 1, jan), ("b", 2, jan), ("c", 3, feb)], schema), path, ["k"])
    change = spark.createDataFrame([("b", 20, jan), ("d", 4, jan)], schema)
    merge_into_month_table(change, path, ["k"])
    merge_into_month_table(change, path, ["k"])
    got = sorted(tuple(r) for r in read_month_table(spark, path, schema).collect())
    assert got == [("a", 1, jan), ("b", 20, jan), ("c", 3, feb), ("d", 4, jan)]
    merge_into_month_table(spark.createDataFrame([("e", 5, jan)], schema), path, ["k"], replace_months=[jan])
    got = sorted(tuple(r) for r in read_month_table(spark, path, schema).collect())
    assert got == [("c", 3, feb), ("e", 5, jan)]
    merge_into_month_table(spark.createDataFrame([], schema), path, ["k"], replace_months=[jan])
    assert [tuple(r) for r in read_month_table(spark, path, schema).collect()] == [("c", 3, feb)]


def test_merge_that_stops_before_the_switch_loses_nothing(spark, monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="merge-"), "table")
    schema, jan = "k string, v bigint, month date", dt.date(2025, 1, 1)
    merge_into_month_table(spark.createDataFrame([("a", 1, jan), ("b", 2, jan)], schema), path, ["k"])
    change = spark.createDataFrame([("b", 3, jan)], schema)
    with monkeypatch.context() as patch:
        patch.setattr(upsert, "LOG_SCHEMA", "not a schema")  # the new version is written, the switch fails
        with pytest.raises(Exception):
            merge_into_month_table(change, path, ["k"])
    assert sorted(r.v for r in read_month_table(spark, path, schema).collect()) == [1, 2]
    merge_into_month_table(change, path, ["k"])
    assert sorted(r.v for r in read_month_table(spark, path, schema).collect()) == [1, 3]
