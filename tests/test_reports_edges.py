"""Report and build rules on small made-up warehouse rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tellerflow.plans import reports as R
from tellerflow.plans import warehouse as W

FACT = ("transaction_id long, transaction_code string, customer_id long, channel_id long, "
        "account_id long, date_id int, amount decimal(15,2), status string, is_fraud boolean, "
        "fraud_score decimal(6,4)")


def fact(spark, rows):
    return spark.createDataFrame(rows, FACT)


def test_top_customers_rank_null_value_first(spark):
    f = fact(spark, [(1, "T1", 1, 1, 1, 20240101, None, "SUCCESS", False, None),
                     (2, "T2", 2, 1, 1, 20240101, Decimal("5"), "SUCCESS", False, None),
                     (3, "T3", 3, 1, 1, 20240101, Decimal("5"), "SUCCESS", False, None),
                     (4, "T4", 3, 1, 1, 20240101, Decimal("9"), "success", False, None)])
    cust = spark.createDataFrame([(1, "A", "RETAIL"), (2, "B", "VIP"), (3, "C", "VIP")],
                                 "customer_id long, full_name string, segment string")
    got = [(r.customer_id, r.tx_value) for r in R.top_customers(f, cust).collect()]
    assert got == [(1, None), (2, Decimal("5")), (3, Decimal("5"))]


def test_channel_weekly_merges_years(spark):
    f = fact(spark, [(1, "T1", 1, 1, 1, 20230306, Decimal("1"), "SUCCESS", False, None),
                     (2, "T2", 1, 1, 1, 20240304, Decimal("2"), "SUCCESS", False, None)])
    ch = spark.createDataFrame([(1, "ATM", False)], "channel_id long, channel_name string, is_digital boolean")
    dd = spark.createDataFrame([(20230306, 10), (20240304, 10)], "date_id int, week_of_year int")
    got = [tuple(r) for r in R.channel_weekly(f, ch, dd).collect()]
    assert got == [("ATM", False, 10, 2, Decimal("3.00"))]


def test_top_fraud_threshold_and_order(spark):
    f = fact(spark, [(1, "T1", 1, 1, 1, 20240101, Decimal("1"), "FAILED", False, Decimal("0.7000")),
                     (2, "T2", 1, 1, 1, 20240101, Decimal("1"), "SUCCESS", False, Decimal("0.7001")),
                     (3, "T3", 1, 1, 1, 20240101, Decimal("1"), "PENDING", True, Decimal("0.1000")),
                     (4, "T4", 1, 1, 1, 20240101, Decimal("1"), None, True, None)])
    cust = spark.createDataFrame([(1, "A", "RETAIL")], "customer_id long, full_name string, segment string")
    ch = spark.createDataFrame([(1, "ATM", False)], "channel_id long, channel_name string, is_digital boolean")
    assert [r.transaction_code for r in R.top_fraud(f, cust, ch).collect()] == ["T4", "T2", "T3"]


def test_repeated_failures_keeps_a_null_account_group(spark):
    rows = [(i, f"T{i}", 1, 1, acct, 20240101, Decimal("1"), "FAILED", False, None)
            for i, acct in enumerate([1, 1, 2, 2, 2, None, None, None])]
    rows.append((99, "T99", 1, 1, 1, 20240101, Decimal("1"), "FAILED ", False, None))
    got = sorted((r.account_id or 0, r.failed_count) for r in R.repeated_failures(fact(spark, rows)).collect())
    assert got == [(0, 3), (2, 3)]


ACCOUNTS = ("account_id long, account_no string, account_type string, product_name string, "
            "currency string, open_date string, close_date string, status string, "
            "interest_rate decimal(9,3), customer_id long, branch_id long")


def test_closed_status_without_close_date_ages_to_as_of(spark):
    stg = spark.createDataFrame([(1, "0001", "GIRO", "P", "IDR", "2020-06-01", "", "closed",
                                  Decimal("1.005"), 1, 1)], ACCOUNTS)
    r = W.dim_accounts(stg, dt.date(2026, 1, 1)).first()
    assert (r.status, r.is_closed, r.close_date, r.account_age_years, r.interest_rate,
            r.tenure_segment) == ("closed", True, None, 5, Decimal("1.01"), "Established (3-7y)")


def test_fact_rounds_amount_but_segments_the_staged_value(spark):
    tx = spark.createDataFrame([(1, "TRX1", 1, 1, 1, 1, "2024-01-06", "2024-01-06 23:59:59",
                                 "debit", Decimal("99999.996"), Decimal("1"), Decimal("1"),
                                 "SUCCESS ", "REF1")],
                               "transaction_id long, transaction_code string, account_id long, "
                               "customer_id long, branch_id long, channel_id long, "
                               "transaction_date string, transaction_at string, "
                               "transaction_type string, amount decimal(18,3), "
                               "balance_before decimal(18,3), balance_after decimal(18,3), "
                               "status string, reference_no string")
    labels = spark.createDataFrame([(2, "TRX2", "True", "PHISHING", Decimal("0.9"), "x")],
                                   "transaction_id long, transaction_code string, is_fraud string, "
                                   "fraud_type string, fraud_score decimal(9,5), flagged_at string")
    r = W.fact_transaction(tx, labels).first()
    assert (r.amount, r.amount_segment, r.is_fraud, r.fraud_type, r.transaction_type,
            r.is_weekend_transaction, r.transaction_hour, r.is_success, r.date_id) == \
        (Decimal("100000.00"), "Micro", False, None, "DEBIT", True, 23, False, 20240106)


def test_over_long_gender_fails_the_customer_build(spark):
    cols = ("customer_id long, customer_code string, full_name string, gender string, "
            "birth_date string, email string, phone string, segment string, job_segment string, "
            "city string, province string, registration_date string, branch_id long, "
            "is_active string, credit_score int, estimated_salary decimal(18,2)")
    stg = spark.createDataFrame([(1, "CST000001", "A", "MF", "1990-01-01", None, None, "VIP",
                                  None, "X", "Y", "2020-01-01", 1, "True", 700,
                                  Decimal("1"))], cols)
    with pytest.raises(Exception, match="gender longer than 1"):
        W.dim_customers(stg, dt.date(2026, 1, 1)).collect()
