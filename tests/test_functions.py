"""Scalar and aggregate expressions on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelwise.functions import scalar
from panelwise.functions.aggregates import bucket_share, median_where


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_parse_money(spark):
    df = one_col(spark, ["$1,234.50", "-5", "", "1.2.3", "85,00 €", None, " 85 ", "n/a", "1.234,00"])
    got = [r[0] for r in df.select(scalar.parse_money("v")).collect()]
    assert got == [1234.5, 5.0, None, None, 8500.0, None, 85.0, None, 1.234]


def test_clean_text_and_flag(spark):
    df = one_col(spark, ["  a ", "", "   ", None, "T", "f"])
    rows = df.select(scalar.clean_text("v"), scalar.parse_flag("v")).collect()
    assert [r[0] for r in rows] == ["a", None, None, None, "T", "f"]
    assert [r[1] for r in rows] == [False, False, False, None, True, False]


def test_area_key_keeps_null_city_and_marks_unknown_district(spark):
    df = spark.createDataFrame([("A", None), (None, "x"), ("A", "x")], "c string, d string")
    assert [r[0] for r in df.select(scalar.area_key("c", "d")).collect()] == ["A|unbekannt", None, "A|x"]


def test_composite_key_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("A", dt.date(2026, 3, 1), 12345678901234567890 // 10), ("A", None, 1)],
                               "c string, d date, i bigint")
    got = [r[0] for r in df.select(scalar.composite_key("c", "d", "i")).collect()]
    assert got == ["A|2026-03-01|1234567890123456789", None]


def test_round_ratio_is_exact_half_away_from_zero(spark):
    df = spark.createDataFrame([(57, 800), (-57, 800), (1, 3), (0, 5), (1, 0)], "a bigint, b bigint")
    got = [r[0] for r in df.select(scalar.round_ratio("a", "b", 4)).collect()]
    assert got == [0.0713, -0.0713, 0.3333, 0.0, None]


def test_round_half_up_doubles(spark):
    df = one_col(spark, [2.675, 0.07125, -2.5], "double")
    assert [r[0] for r in df.select(scalar.round_half_up("v", 2)).collect()] == [2.68, 0.07, -2.5]


def test_month_label_and_amount(spark):
    df = spark.createDataFrame([(dt.date(2026, 3, 28), 1234.5), (dt.date(2026, 12, 1), 99.49)], "d date, x double")
    rows = df.select(scalar.month_label("d"), scalar.format_amount("x")).collect()
    assert [tuple(r) for r in rows] == [("März 2026", "1.235 €"), ("Dezember 2026", "99 €")]


def test_decimal_comma_plain_notation(spark):
    df = one_col(spark, [26.0, 1e-4, 12345678.9, -0.5, None], "double")
    got = [r[0] for r in df.select(scalar.decimal_comma("v")).collect()]
    assert got == ["26,0", "0,0001", "12345678,9", "-0,5", None]


def test_exact_median_interpolates_even_counts(spark):
    df = one_col(spark, [100.0, 101.0], "double")
    assert df.agg(median_where("v")).first()[0] == 100.5


def test_bucket_shares_keep_null_in_denominator(spark):
    df = one_col(spark, [0, 1, 89, 90, 299, 300, None], "bigint")
    row = df.agg(bucket_share("v", None, 0), bucket_share("v", 1, 89), bucket_share("v", 90, 299),
                 bucket_share("v", 300, None)).first()
    assert tuple(row) == (0.1429, 0.2857, 0.2857, 0.1429)


def test_years_and_annualize(spark):
    df = spark.createDataFrame([(dt.date(2015, 9, 1), dt.date(2026, 6, 26), 155.0 / 65.0)], "a date, b date, r double")
    row = df.select(scalar.years_between("a", "b").alias("y")).withColumn(
        "idx", scalar.annualize(F.lit(155.0 / 65.0), "y") * 100).first()
    assert abs(row["idx"] - 108.37) < 0.01


def test_positional_stack_and_distinct_periods(spark):
    from panelwise.operators.ranking import distinct_periods
    from panelwise.sources.snapshots import stack_positional
    a = spark.createDataFrame([(1, "x")], "k bigint, v string")
    b = spark.createDataFrame([(2, "y"), (1, "x")], "other bigint, name string")
    both = stack_positional([a, b])
    assert both.columns == ["k", "v"] and both.count() == 3
    assert [r[0] for r in distinct_periods(both, ["k"]).collect()] == [1, 2]


def test_materialize_view_and_table(spark, tmp_path):
    from panelwise.sources.warehouse import Warehouse, materialize
    df = spark.createDataFrame([(1, "x")], "k bigint, v string")
    assert materialize(df, "panelwise_test_view", "view").count() == 1
    written = materialize(df, "t", "table", Warehouse(spark, str(tmp_path)))
    assert written.collect() == df.collect()
