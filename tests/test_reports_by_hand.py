"""The standard reports over a few made-up warehouse rows, against results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tellerflow import jobs
from tellerflow.plans import reports as R


@pytest.fixture(scope="module")
def fact(spark):
    """Two days, two customers with three accounts, three branches; NULLs and near-miss statuses."""
    return spark.createDataFrame([
        (1, 20240101, 1, 10, 1, D("10.50"), D("100"), "SUCCESS"),
        (2, 20240101, 1, 10, 2, D("4.50"), None, "SUCCESS"),
        (3, 20240102, 1, 11, 3, D("100.00"), D("50"), "SUCCESS"),
        (4, 20240102, 2, 12, 3, None, D("201"), "SUCCESS"),
        (5, 20240102, 2, 12, 3, D("7.00"), D("1"), "FAILED"),
        (6, 20240102, 2, 12, 3, D("7.00"), D("1"), "SUCCESS "),
        (7, None, 2, 12, None, D("1.00"), D("99"), "SUCCESS"),
    ], "transaction_id long, date_id int, customer_id long, account_id long, branch_id long, "
       "amount decimal(15,2), balance_after decimal(15,2), status string")


@pytest.fixture(scope="module")
def customers(spark):
    return spark.createDataFrame([(1, "Ana", "VIP"), (2, "Budi", "RETAIL"), (3, "Citra", "RETAIL"),
                                  (4, "Dewi", "retail"), (5, "Eko", None)],
                                 "customer_id long, full_name string, segment string")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_daily_transactions(spark, fact):
    days = spark.createDataFrame([(20240101, dt.date(2024, 1, 1), 1, "Jan 2024"),
                                  (20240102, dt.date(2024, 1, 2), 1, "Jan 2024"),
                                  (20240103, dt.date(2024, 1, 3), 1, "Jan 2024")],
                                 "date_id int, full_date date, week_of_year int, month_year_label string")
    assert rows(R.daily_transactions(fact, days)) == [
        (dt.date(2024, 1, 1), 1, "Jan 2024", 2, D("15.00")),
        (dt.date(2024, 1, 2), 1, "Jan 2024", 2, D("100.00"))]


def test_top_customers_by_frequency(fact, customers):
    assert rows(R.top_customers(fact, customers, by="tx_freq")) == [
        (1, "Ana", "VIP", 3, D("115.00")), (2, "Budi", "RETAIL", 2, D("1.00"))]
    assert len(rows(R.top_customers(fact, customers, k=1))) == 1


def test_segment_distribution(customers):
    assert dict(rows(R.segment_distribution(customers))) == {
        "VIP": 1, "RETAIL": 2, "retail": 1, None: 1}


def test_branch_performance_merges_branches_of_one_name(spark, fact):
    branches = spark.createDataFrame([(1, "Kota", "West"), (2, "Kota", "West"), (3, "Kota", "East")],
                                     "branch_id long, branch_name string, region string")
    assert rows(R.branch_performance(fact, branches)) == [
        ("Kota", "East", 2, D("100.00")), ("Kota", "West", 2, D("15.00"))]


def test_product_performance_weights_transactions(spark, fact):
    accounts = spark.createDataFrame([(10, "Savings"), (11, "Savings"), (12, "Giro")],
                                     "account_id long, product_name string")
    assert rows(R.product_performance(fact, accounts)) == [
        ("Savings", 3, D("115.00"), D("75.000000")), ("Giro", 2, D("1.00"), D("150.000000"))]


def test_top_fraud_keeps_the_order_across_customers(spark, customers):
    scores = [(i, f"T{i}", 1 if i <= 6 else 2, 1 if i != 2 else 9, D("1"), "SUCCESS", False,
               D("0.99") - D(i) / 100) for i in range(1, 9)]
    suspicious = spark.createDataFrame(
        scores, "transaction_id long, transaction_code string, customer_id long, channel_id long, "
                "amount decimal(15,2), status string, is_fraud boolean, fraud_score decimal(6,4)")
    channels = spark.createDataFrame([(1, "ATM")], "channel_id long, channel_name string")
    got = R.top_fraud(suspicious, customers, channels, k=3)
    assert [r.transaction_code for r in got.collect()] == ["T1", "T3", "T4"]


def test_refresh_counts_the_rows_of_every_report(spark, sf0001):
    counts = dict(rows(jobs.refresh_reports(spark, sf0001)))
    assert len(counts) == 8
    assert counts == {name: getattr(jobs, name)(spark, sf0001).count() for name in counts}
