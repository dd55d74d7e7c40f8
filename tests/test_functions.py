"""Column functions on small hand-made frames with known answers, including nulls, bad text and boundaries.

Company ids below are made up for the test; two are textbook-valid check-digit examples.
"""

import datetime as dt
import math

from pyspark.sql import functions as F

from merchantlens.functions.bins import (commercial_band, fixed_width_bin, lane, rate_class, rating_band_5,
                                         rating_group_11, size_class, term_class)
from merchantlens.functions.ids import canonical_document, is_head_office, root_of, valid_company_id
from merchantlens.functions.months import in_months, month_of, months_between_list, parse_month_text
from merchantlens.functions.stats import normal_cdf, two_proportion_z
from merchantlens.functions.text import is_blank, locale_number, norm_label, rating_number


def values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("out")).collect()]


def test_ids(spark):
    rows = [("1222333000181",), ("11222333000181",), ("11222333000182",), ("11444777000161",), (None,),
            ("112223330001810",), ("11222333000A81",), ("11222333000299",)]
    schema = "doc string"
    assert values(spark, rows, schema, canonical_document("doc")) == [
        "01222333000181", "11222333000181", "11222333000182", "11444777000161", None,
        "112223330001810", "11222333000A81", "11222333000299"]
    assert values(spark, rows, schema, valid_company_id("doc")) == [
        False, True, False, True, False, False, False, False]
    assert values(spark, rows, schema, root_of(canonical_document("doc")))[:2] == ["01222333", "11222333"]
    assert values(spark, rows, schema, is_head_office("doc")) == [
        False, True, True, True, None, True, False, False]


def test_months(spark):
    rows = [("07-2024", dt.datetime(2024, 7, 31, 23, 59)), ("13-2024", None), ("2024-07", dt.datetime(2024, 1, 1)),
            (None, dt.datetime(2025, 12, 1, 0, 0, 1))]
    schema = "txt string, ts timestamp_ntz"
    assert values(spark, rows, schema, parse_month_text("txt")) == [dt.date(2024, 7, 1), None, None, None]
    assert values(spark, rows, schema, month_of("ts")) == [dt.date(2024, 7, 1), None, dt.date(2024, 1, 1),
                                                          dt.date(2025, 12, 1)]
    assert values(spark, rows, schema, in_months(month_of("ts"), "2024-01-01", "2024-07-01")) == [
        True, None, True, False]
    assert months_between_list("2024-11-15", "2025-02-01") == [dt.date(2024, 11, 1), dt.date(2024, 12, 1),
                                                              dt.date(2025, 1, 1), dt.date(2025, 2, 1)]


def test_text(spark):
    rows = [("7.5: baixo risco", " Banco A ", "1.234,56"), ("10:alto", "", "3,5%"), ("sem rating", None, "1,7M"),
            (": vazio", "  ", "250K"), ("abc: x", "x", "n/a"), (None, "B", None)]
    schema = "rating string, label string, num string"
    assert values(spark, rows, schema, rating_number("rating")) == [7.5, 10.0, None, None, None, None]
    assert values(spark, rows, schema, norm_label("label")) == ["banco a", "", None, "", "x", "b"]
    assert values(spark, rows, schema, is_blank("label")) == [False, True, True, True, False, False]
    got = values(spark, rows, schema, locale_number("num"))
    want = [1234.56, 0.035, 1.7e6, 250e3, None, None]
    assert all((g is None and w is None) or math.isclose(g, w) for g, w in zip(got, want)), got


def test_bins(spark):
    rows = [(0.0, None, None, None), (500_000.0, 12, 0.035, 2.5), (500_000.01, 13, 0.0349, 2.51),
            (50_000_000.0, 24, 0.065, 7.5), (50_000_001.0, 25, 0.0651, 9.2), (-5.0, 0, 0.0, -1.0)]
    schema = "amount double, term int, rate double, rating double"
    assert values(spark, rows, schema, lane("amount")) == [
        None, "automatic", "specialised", "specialised", None, None]
    assert values(spark, rows, schema, term_class("term")) == [None, 0, 1, 1, 2, 0]
    assert values(spark, rows, schema, rate_class("rate")) == [None, 1, 0, 3, 3, 0]
    assert values(spark, rows, schema, rating_band_5("rating")) == [0, 1, 2, 3, 4, 1]
    assert values(spark, rows, schema, rating_group_11("rating")) == [None, 3, 3, 8, 10, None]
    assert values(spark, rows, schema, size_class("amount")) == ["small", "large", "large", "large", "large", "small"]
    assert values(spark, rows, schema, commercial_band("amount")) == [1, 6, 7, 8, 8, 1]
    assert values(spark, rows, schema, fixed_width_bin("amount", 50_000)) == [
        0.0, 500_000.0, 500_000.0, 50_000_000.0, 50_000_000.0, -50_000.0]


def test_two_proportion_z_and_normal_cdf(spark):
    rows = [(0.2, 100, 0.1, 100), (0.0, 0, 0.1, 50), (0.0, 10, 0.0, 10), (1.0, 5, 1.0, 5), (0.3, 40, 0.5, 60)]
    schema = "p1 double, n1 bigint, p2 double, n2 bigint"
    z = two_proportion_z(F.col("p1"), F.col("n1"), F.col("p2"), F.col("n2"))
    got = values(spark, rows, schema, z)
    pooled = (0.2 * 100 + 0.1 * 100) / 200
    assert math.isclose(got[0], 0.1 / math.sqrt(pooled * (1 - pooled) * (2 / 100)))
    assert got[1:4] == [None, None, None]
    pooled = (0.3 * 40 + 0.5 * 60) / 100
    assert math.isclose(got[4], -0.2 / math.sqrt(pooled * (1 - pooled) * (1 / 40 + 1 / 60)))
    cdf = values(spark, [(0.0,), (1.959963984540054,), (-1.0,), (None,)], "z double", normal_cdf("z"))
    assert math.isclose(cdf[0], 0.5) and math.isclose(cdf[1], 0.975) and math.isclose(cdf[2], 0.15865525393145707)
    assert cdf[3] is None
