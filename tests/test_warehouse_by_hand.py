"""Dimensions and fact over a few made-up staging rows, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tellerflow import schemas as S
from tellerflow.plans import warehouse as W

AS_OF = dt.date(2026, 1, 1)


def staged(spark, spec, *rows):
    """Rows given by column name; the other columns are NULL."""
    return spark.createDataFrame([tuple(r.get(n) for n in spec.names) for r in rows], spec.schema)


def built(df, *columns):
    return [tuple(r) for r in df.orderBy(df.columns[0]).select(*columns).collect()]


def test_branches_and_channels(spark):
    branches = staged(spark, S.BRANCHES,
                      {"branch_id": 1, "branch_name": "Pusat", "open_date": "2016-01-02", "is_active": "TRUE"},
                      {"branch_id": 2, "branch_name": "Timur", "open_date": "2016-01-01", "is_active": " True"},
                      {"branch_id": 3, "branch_name": "Barat"})
    assert built(W.dim_branches(branches, AS_OF), "branch_id", "open_date", "is_active", "branch_age_years") == [
        (1, dt.date(2016, 1, 2), True, 9), (2, dt.date(2016, 1, 1), False, 10), (3, None, False, None)]
    channels = staged(spark, S.CHANNELS, {"channel_id": 1, "channel_category": "Digital ", "is_digital": "true"},
                      {"channel_id": 2, "is_digital": "t"})
    assert built(W.dim_channels(channels), "channel_category", "is_digital") == [("DIGITAL ", True), (None, False)]


def test_a_business_day_needs_both_flags_false(spark):
    days = staged(spark, S.CALENDAR, *[
        {"date_id": 20240501 + i, "full_date": f"2024-05-0{1 + i}", "is_weekend": w, "is_holiday": h}
        for i, (w, h) in enumerate([("False", "FALSE"), ("False", "True"), ("False", None), ("f", "False")])])
    assert built(W.dim_date(days), "is_business_day", "month_year_label") == [
        (True, "May 2024"), (False, "May 2024"), (False, "May 2024"), (False, "May 2024")]


def test_customer_segments_change_at_their_bounds(spark):
    rows = [(1, "2000-01-01", 579, "4999999.99"), (2, "2000-01-02", 580, "5000000.00"),
            (3, None, 799, "49999999.996"), (4, None, None, None)]
    customers = staged(spark, S.CUSTOMERS, *[
        {"customer_id": i, "birth_date": b, "credit_score": c, "estimated_salary": s and D(s).quantize(D("0.01"))}
        for i, b, c, s in rows])
    assert built(W.dim_customers(customers, AS_OF), "age", "credit_score_segment", "salary_segment") == [
        (26, "Poor", "Low"), (25, "Fair", "Lower Middle"), (None, "Very Good", "High"),
        (None, "Exceptional", "High")]


def test_account_age_ends_with_its_closing(spark):
    accounts = staged(spark, S.ACCOUNTS,
                      {"account_id": 1, "open_date": "2023-01-01", "close_date": "", "status": "closed"},
                      {"account_id": 2, "open_date": "2015-06-01", "close_date": "2016-05-31", "status": "ACTIVE"},
                      {"account_id": 3, "open_date": "2015-06-01", "interest_rate": D("1.005")})
    assert built(W.dim_accounts(accounts, AS_OF), "close_date", "is_closed", "account_age_years",
                 "tenure_segment", "interest_rate") == [
        (None, True, 3, "Established (3-7y)", None), (dt.date(2016, 5, 31), False, 0, "New (<1y)", None),
        (None, False, 10, "Loyal (7y+)", D("1.01"))]


def test_fact_rows_take_their_label_and_round_money_after_the_segment(spark):
    tx = staged(spark, S.TRANSACTIONS,
                {"transaction_id": 1, "transaction_date": "2024-05-04", "transaction_at": "2024-05-04 23:59:59.5",
                 "transaction_type": "debit", "amount": D("99999.996"), "status": "success"},
                {"transaction_id": 2, "transaction_date": "2024-05-06", "transaction_at": "2024-05-06 00:00:00",
                 "status": "SUCCESS "})
    labels = staged(spark, S.FRAUD_LABELS, {"transaction_id": 1, "is_fraud": "TRUE", "fraud_score": D("0.70005")},
                    {"transaction_id": 9, "is_fraud": "true"})
    assert built(W.fact_transaction(tx, labels), "date_id", "transaction_at", "transaction_type", "amount",
                 "amount_segment", "status", "is_success", "is_fraud", "fraud_score", "transaction_hour",
                 "is_weekend_transaction") == [
        (20240504, dt.datetime(2024, 5, 4, 23, 59, 59, 500000), "DEBIT", D("100000.00"), "Micro", "SUCCESS",
         True, True, D("0.7001"), 23, True),
        (20240506, dt.datetime(2024, 5, 6), None, None, "Very Large", "SUCCESS ", False, False, None, 0, False)]


@pytest.mark.parametrize("column, value", [("transaction_date", "2024-13-01"), ("transaction_code", "T" * 200)])
def test_a_value_that_the_fact_cannot_hold_fails(spark, column, value):
    tx = staged(spark, S.TRANSACTIONS, {"transaction_id": 1, "transaction_date": "2024-05-04",
                                        "transaction_at": "2024-05-04 00:00:00", column: value})
    with pytest.raises(Exception, match=column):
        W.fact_transaction(tx, staged(spark, S.FRAUD_LABELS)).collect()
