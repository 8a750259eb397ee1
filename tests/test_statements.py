"""Account statements and restated daily totals on a few made-up transactions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tellerflow.plans import statements as SM


def test_account_statements(spark):
    fact = spark.sql("""
        SELECT id AS transaction_id, account_id, date_id, CAST(at AS TIMESTAMP_NTZ) AS transaction_at,
               type AS transaction_type, CAST(amount AS DECIMAL(15,2)) AS amount,
               CAST(b AS DECIMAL(15,2)) AS balance_before, CAST(a AS DECIMAL(15,2)) AS balance_after, status
        FROM VALUES
          (3, 7, 20240131, '2024-01-31 10:00:00.5', 'DEBIT', 5, 100, 95, 'SUCCESS'),
          (2, 7, 20240131, '2024-01-31 10:00:00.5', 'SETOR_TUNAI', 1, 99, 100, 'SUCCESS'),
          (1, 7, 20240131, '2024-01-31 10:00:00.6', NULL, 2, 95, NULL, 'SUCCESS'),
          (4, 7, 20240131, '2024-01-31 23:00:00', 'DEBIT', 9, 1, 1, 'FAILED'),
          (5, 7, 20240201, '2024-02-01 00:00:00', 'PEMBAYARAN', NULL, 50, 40, 'SUCCESS'),
          (6, NULL, 20240201, '2024-02-01 00:00:00', 'DEBIT', 1, 1, 1, 'SUCCESS')
          AS t(id, account_id, date_id, at, type, amount, b, a, status)""")
    assert sorted(tuple(r) for r in SM.account_statements(fact).collect()) == [
        (7, 2024, 1, D("99.00"), D("3.00"), D("5.00"), None, 3),
        (7, 2024, 2, D("50.00"), D("0.00"), D("0.00"), D("40.00"), 1)]


def test_restated_totals_list_changed_days_once(spark, scratch):
    fact = spark.createDataFrame([
        (1, 20240101, D("1.00"), "SUCCESS"), (2, 20240101, D("2.00"), "FAILED"),
        (3, 20240102, D("4.00"), "SUCCESS"),    # its day loses the only success
        (4, 20240103, None, "PENDING"),         # its day gains a success without an amount
        (5, 20240104, D("8.00"), "SUCCESS"),    # corrected, then corrected back
    ], "transaction_id long, date_id int, amount decimal(15,2), status string")
    updates = spark.createDataFrame([
        (1, 2, "success"), (2, 3, None), (1, 3, "SUCCESS"), (1, 4, "SUCCESS"),
        (2, 5, "SUCCESS"), (1, 5, "FAILED"), (1, 99, "SUCCESS"),
    ], "batch_no int, transaction_id long, status string")
    SM.store_daily_totals(spark, fact, scratch)
    changed = SM.restate_daily_totals(spark, fact, updates, scratch)
    assert sorted(tuple(r) for r in changed.collect()) == [
        (dt.date(2024, 1, 1), 1, D("1.00"), 2, D("3.00")),
        (dt.date(2024, 1, 2), 1, D("4.00"), 0, None),
        (dt.date(2024, 1, 3), 0, None, 1, None)]
    assert SM.restate_daily_totals(spark, fact, updates, scratch).count() == 0
    run = SM.store.latest_run(spark, scratch)
    assert sorted(tuple(r) for r in SM.store.read_table(spark, run, "daily_totals").collect()) == [
        (dt.date(2024, 1, 1), 2, D("3.00")), (dt.date(2024, 1, 3), 1, None),
        (dt.date(2024, 1, 4), 1, D("8.00"))]
