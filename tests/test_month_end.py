"""Month closes, daily balances, reconciliation and fraud distance on a few made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tellerflow.plans import customers as CU
from tellerflow.plans import month_end as ME
from tellerflow.plans import reconciliation as RN
from tellerflow.schemas import TRANSACTIONS
from tellerflow.sources.feeds import read_feed
from tellerflow import jobs


def fact_of(spark, rows):
    return spark.createDataFrame(
        [(i, a, b, day, dt.datetime.strptime(f"{day} {at}", "%Y%m%d %H:%M:%S"), kind,
          None if amount is None else D(amount), None if balance is None else D(balance), status)
         for i, (a, b, day, at, kind, amount, balance, status) in enumerate(rows)],
        "transaction_id long, account_id long, branch_id long, date_id int, transaction_at timestamp_ntz, "
        "transaction_type string, amount decimal(15,2), balance_after decimal(15,2), status string")


def test_months_close_one_after_another(spark, scratch):
    fact = fact_of(spark, [
        (1, 1, 20240131, "10:00:00", "DEBIT", "5", None, "SUCCESS"),
        (1, 1, 20240101, "10:00:00", None, "8", None, "SUCCESS"),       # no type counts as money in
        (1, 1, 20240101, "10:00:00", "SETOR_TUNAI", "99", None, "FAILED"),
        (1, None, 20240101, "10:00:00", "DEBIT", "1", None, "SUCCESS"),
        (1, 2, 20240301, "10:00:00", "PEMBAYARAN", None, None, "SUCCESS"),
        (1, 1, 20240302, "10:00:00", "TARIK_TUNAI", "7", None, "SUCCESS")])
    branches = spark.createDataFrame([(1,), (2,)], "branch_id long")
    zero = D("0.00")
    expected = [(2024, 1, 1, D("8.00"), D("5.00"), D("3.00"), D("3.00")), (2024, 1, 2, zero, zero, zero, zero),
                (2024, 3, 1, zero, D("7.00"), D("-7.00"), D("-4.00")), (2024, 3, 2, zero, zero, zero, zero)]
    assert sorted(map(tuple, ME.close_months(spark, fact, branches, scratch).collect())) == expected
    flows = ME.monthly_flows(spark, fact, scratch)
    ME.close_month(spark, flows, branches, 202401, scratch)  # once more
    for wrong in (202402, 202413):  # a month without transactions, and no month
        with pytest.raises(Exception, match=str(wrong)):
            ME.close_month(spark, flows, branches, wrong, scratch)
    assert sorted(map(tuple, ME.closed_months(spark, scratch).collect())) == expected


def test_balances_last_through_quiet_days(spark):
    fact = fact_of(spark, [
        (1, 1, 20240130, "10:00:00", "DEBIT", "1", "10", "SUCCESS"),
        (1, 1, 20240130, "10:00:00", "DEBIT", "1", "20", "SUCCESS"),   # same second: the larger id is last
        (1, 1, 20240131, "09:00:00", "DEBIT", "1", "999", "FAILED"),
        (1, 1, 20240131, "09:00:00", "DEBIT", "1", None, "SUCCESS"),
        (1, 1, 20240311, "09:00:00", "DEBIT", "1", "51", "SUCCESS"),
        (None, 1, 20240311, "09:00:00", "DEBIT", "1", "51", "SUCCESS"),
        (2, 1, 20240331, "23:00:00", "DEBIT", "1", "-4", "SUCCESS")])
    rows = sorted(map(tuple, ME.average_daily_balance(fact, dt.date(2024, 4, 30)).collect()))
    assert rows == [
        (1, 2024, 1, 2, 20.0, D("20.00"), D("20.00")), (1, 2024, 2, 29, 20.0, D("20.00"), D("20.00")),
        (1, 2024, 3, 31, (10 * 20 + 21 * 51) / 31, D("20.00"), D("51.00")),
        (1, 2024, 4, 30, 51.0, D("51.00"), D("51.00")),
        (2, 2024, 3, 1, -4.0, D("-4.00"), D("-4.00")), (2, 2024, 4, 30, -4.0, D("-4.00"), D("-4.00"))]


def test_fraud_distance_takes_the_nearest_and_smallest_source(spark, scratch):
    customers = spark.createDataFrame([  # 1 - 2 - 3 - 4 - 9 by contacts; 8 shares only blanks with 7
        (1, "A@x.id ", "1"), (2, "a@X.id", "2"), (3, None, "2"), (3, None, "2"), (4, "d@x.id", None),
        (3, "d@x.id", "2"), (9, "d@x.id", "5"), (5, "e@x.id", "5"), (7, "", ""), (8, "", None)],
        "customer_id long, email string, phone string")
    fact = spark.createDataFrame([(1, True), (9, True), (9, False), (2, False), (7, True), (None, True)],
                                 "customer_id long, is_fraud boolean")
    found = CU.fraud_contact_distance(spark, customers, fact, scratch)
    assert sorted(map(tuple, found.collect())) == [(2, 1, 1), (3, 1, 9), (4, 1, 9), (5, 1, 9)]
    assert CU.fraud_contact_distance(spark, customers, fact.filter("not is_fraud"), scratch).count() == 0


def test_every_delivered_row_is_traced(spark, sf0001):
    feed = read_feed(spark, sf0001, TRANSACTIONS)
    totals = jobs.reconcile_reports(spark, sf0001).groupBy("report_name").sum("row_count").collect()
    assert {r[0]: r[1] for r in totals} == dict.fromkeys(RN.REPORT_KEYS, feed.count())


def test_outcomes_and_a_report_that_differs(spark, scratch, sf0001):
    fact = spark.createDataFrame([
        (1, D("1.00"), "SUCCESS", 1, 1, 1, 1), (2, D("2.00"), " SUCCESS ", 1, 1, 1, 1),
        (3, None, None, 1, 1, 1, 1), (4, None, "SUCCESS", 1, None, 1, 1)],
        "transaction_id long, amount decimal(15,2), status string, date_id int, branch_id long, "
        "channel_id long, account_id long")
    feed = spark.createDataFrame([(1,), (1,), (1,), (2,), (3,), (4,)], "transaction_id long")
    rows = {tuple(r) for r in RN.trace_transactions(feed, fact).collect() if r[0] == "branch_performance"}
    assert rows == {("branch_performance", *r) for r in (
        ("repeat", 2, D("2.00")), ("reported", 1, D("1.00")), ("odd_status", 1, D("2.00")),
        ("not_success", 1, None), ("no_key", 1, None))}
    built = dict(jobs.warehouse(spark, sf0001))
    half = read_feed(spark, sf0001, TRANSACTIONS).filter("transaction_id % 2 = 0")
    with pytest.raises(ValueError, match="was traced into it"):
        RN.reconcile_reports(spark, half, built, scratch)


def test_daily_balances_are_not_held_per_month(spark):
    fact = fact_of(spark, [(1, 1, 20240131, "10:00:00", "DEBIT", "5", "7", "SUCCESS")])
    plan = ME.average_daily_balance(fact, dt.date(2025, 12, 31))._jdf.queryExecution().executedPlan().toString()
    above = plan[:plan.rindex("Window [")]
    assert "Aggregate" not in above and "Exchange" not in above and "Sort [" not in above
