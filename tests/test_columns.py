"""Business-rule column expressions on hand-made values, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tellerflow.functions import columns as C


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_text_to_bool_only_true_in_any_case(spark):
    df = one_col(spark, ["True", "TRUE", "t", "1", " True", None, "true", "yes"])
    got = [r[0] for r in df.select(C.text_to_bool("v")).collect()]
    assert got == [True, True, False, False, False, False, True, False]


def test_whole_years_counts_completed_years(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 2, 29), dt.date(2025, 2, 28)), (dt.date(2024, 2, 29), dt.date(2025, 3, 1)),
         (dt.date(2021, 6, 1), dt.date(2020, 1, 1)), (None, dt.date(2020, 1, 1))], "a date, b date")
    assert [r[0] for r in df.select(C.whole_years("a", "b")).collect()] == [0, 1, -1, None]


def test_weekend_uses_iso_weekday(spark):
    df = one_col(spark, [dt.date(2024, 1, 5), dt.date(2024, 1, 6), dt.date(2024, 1, 7), None], "date")
    assert [r[0] for r in df.select(C.is_weekend("v")).collect()] == [False, True, True, False]


@pytest.mark.parametrize("bounds,values,labels", [
    (C.CREDIT_SCORE_SEGMENTS, [579, 580, 670, 740, 800, None],
     ["Poor", "Fair", "Good", "Very Good", "Exceptional", "Exceptional"]),
    (C.SALARY_SEGMENTS, [4_999_999, 5_000_000, 15_000_000, 30_000_000, 50_000_000, None],
     ["Low", "Lower Middle", "Middle", "Upper Middle", "High", "High"]),
    (C.TENURE_SEGMENTS, [-1, 0, 1, 3, 7, None],
     ["New (<1y)", "New (<1y)", "Growing (1-3y)", "Established (3-7y)", "Loyal (7y+)",
      "Loyal (7y+)"]),
    (C.AMOUNT_SEGMENTS, [-5, 100_000, 1_000_000, 5_000_000, 20_000_000, None],
     ["Micro", "Small", "Medium", "Large", "Very Large", "Very Large"]),
])
def test_segments_first_bound_below_else_top(spark, bounds, values, labels):
    df = one_col(spark, values, "long")
    assert [r[0] for r in df.select(C.bucketize("v", bounds)).collect()] == labels


def test_decimal_rounds_half_away_from_zero(spark):
    df = one_col(spark, [Decimal("1.005"), Decimal("-1.005"), Decimal("99999.996")], "decimal(18,3)")
    got = [r[0] for r in df.select(C.conform_decimal("v", 15, 2, "x")).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("100000.00")]


def test_decimal_overflow_fails(spark):
    df = one_col(spark, [Decimal("1000")], "decimal(9,3)")
    with pytest.raises(Exception, match="overflows"):
        df.select(C.conform_decimal("v", 5, 2, "interest_rate")).collect()


def test_text_limit_cuts_spaces_but_rejects_text(spark):
    ok = one_col(spark, ["M   ", "F", None])
    assert [r[0] for r in ok.select(C.conform_text("v", 1, "gender")).collect()] == ["M", "F", None]
    with pytest.raises(Exception, match="longer than 1"):
        one_col(spark, ["MF"]).select(C.conform_text("v", 1, "gender")).collect()


def test_parse_date_rejects_loose_text(spark):
    assert one_col(spark, ["2024-03-01", None]).select(C.parse_date("v")).collect()[0][0] == \
        dt.date(2024, 3, 1)
    with pytest.raises(Exception, match="bad date"):
        one_col(spark, ["not a date"]).select(C.parse_date("v")).collect()


def test_parse_timestamp_optional_fraction(spark):
    df = one_col(spark, ["2024-01-05 10:00:00", "2024-01-05 10:00:00.123456"])
    got = [r[0] for r in df.select(C.parse_timestamp("v")).collect()]
    assert got == [dt.datetime(2024, 1, 5, 10), dt.datetime(2024, 1, 5, 10, 0, 0, 123456)]


def test_codes_pad_but_never_cut(spark):
    df = one_col(spark, [7, 12345678901], "long")
    got = [r[0] for r in df.select(C.padded_code("TRX", "v", 10)).collect()]
    assert got == ["TRX0000000007", "TRX12345678901"]


def test_post_balance_direction(spark):
    df = spark.createDataFrame([("DEBIT", 100, 30), ("debit", 100, 30), ("KREDIT", 100, 30)],
                               "t string, b int, a int")
    assert [r[0] for r in df.select(C.post_balance("t", "b", "a")).collect()] == [70, 70, 130]


def test_month_label_and_date_key(spark):
    df = one_col(spark, [dt.date(2024, 5, 1)], "date")
    r = df.select(C.month_label("v"), C.date_key("v"), C.iso_year("v")).first()
    assert tuple(r) == ("May 2024", 20240501, 2024)
    r = one_col(spark, [dt.date(2023, 1, 1)], "date").select(C.iso_year("v"),
                                                              F.weekofyear("v")).first()
    assert tuple(r) == (2022, 52)
