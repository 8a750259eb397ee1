"""Runnable jobs: each takes a SparkSession and the folder holding the feeds.

These are the entry points a scheduler calls.  Each reads the feed tables
from ``tables_dir``, runs one plan of the library, and returns the result as
a DataFrame (jobs that write tables return what they wrote, read back).
Ages and tenures are measured at ``AS_OF``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow import schemas as S
from tellerflow.plans import analytics as A
from tellerflow.plans import audits as Q
from tellerflow.plans import calendar as CAL
from tellerflow.plans import customer_journeys as J
from tellerflow.plans import customer_history as CH
from tellerflow.plans import customers as CU
from tellerflow.plans import estimates as E
from tellerflow.plans import fraud_model as FM
from tellerflow.plans import lapse_risk as LR
from tellerflow.plans import load as L
from tellerflow.plans import month_end as ME
from tellerflow.plans import nightly as N
from tellerflow.plans import reconciliation as RN
from tellerflow.plans import report_changes as RC
from tellerflow.plans import reports as R
from tellerflow.plans import statements as SM
from tellerflow.plans import updates as U
from tellerflow.plans import warehouse as W
from tellerflow.plans.sql_files import (MONTH_CLOSE_SQL_PATH, MONTHLY_BRANCH_TYPE_SQL_PATH,
                                        run_sql_path)
from tellerflow.plans.warehouse import star_schema
from tellerflow.sources import store
from tellerflow.sources.csv import read_csv_text, write_csv
from tellerflow.sources.feeds import LazyTables, feed_path, read_feed, read_feeds
from tellerflow.streaming import transactions as ST

AS_OF = _dt.date(2026, 1, 1)


def warehouse(spark: SparkSession, tables_dir: str, as_of=AS_OF):
    """The six warehouse tables, derived lazily from the feeds in ``tables_dir``.

    This is the read path for analytics: the deliveries promise that rows
    sharing a key are copies, so exact copies are dropped without the load's
    key gate and filters reach the Parquet scans.  Jobs that write tables
    build strictly (``tellerflow.plans.load``).
    """
    return star_schema(read_feeds(spark, tables_dir), as_of, strict=False)


def daily_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = warehouse(spark, tables_dir)
    return R.daily_transactions(w["fact_transaction"], w["dim_date"])


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = warehouse(spark, tables_dir)
    return R.top_customers(w["fact_transaction"], w["dim_customers"])


def top_customers_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = warehouse(spark, tables_dir)
    return R.top_customers(w["fact_transaction"], w["dim_customers"], by="tx_freq")


def segment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = warehouse(spark, tables_dir)
    return R.segment_distribution(w["dim_customers"])


def branch_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = warehouse(spark, tables_dir)
    return R.branch_performance(w["fact_transaction"], w["dim_branches"])


def channel_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = warehouse(spark, tables_dir)
    return R.channel_weekly(w["fact_transaction"], w["dim_channels"], w["dim_date"])


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = warehouse(spark, tables_dir)
    return R.product_performance(w["fact_transaction"], w["dim_accounts"])


def top_fraud(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = warehouse(spark, tables_dir)
    return R.top_fraud(w["fact_transaction"], w["dim_customers"], w["dim_channels"])


def repeated_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = warehouse(spark, tables_dir)
    return R.repeated_failures(w["fact_transaction"])


def dim_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _built_table(spark, tables_dir, "dim_branches")


def dim_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _built_table(spark, tables_dir, "dim_channels")


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _built_table(spark, tables_dir, "dim_date")


def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _built_table(spark, tables_dir, "dim_customers")


def dim_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _built_table(spark, tables_dir, "dim_accounts")


def fact_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _built_table(spark, tables_dir, "fact_transaction")


# Analytics over the warehouse.

def period_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.period_growth(warehouse(spark, tables_dir)["fact_transaction"])


def branch_rank_in_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = warehouse(spark, tables_dir)
    return A.branch_rank_in_region(w["fact_transaction"], w["dim_branches"])


def digital_share_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = warehouse(spark, tables_dir)
    return A.digital_share_weekly(w["fact_transaction"], w["dim_channels"])


def customer_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = warehouse(spark, tables_dir)
    return A.customer_360(w["fact_transaction"], w["dim_customers"], w["dim_accounts"])


def account_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.account_activity_summary(warehouse(spark, tables_dir)["fact_transaction"])


def inactive_account_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = warehouse(spark, tables_dir)
    return A.inactive_account_activity(w["fact_transaction"], w["dim_accounts"])


def fraud_rate_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = warehouse(spark, tables_dir)
    return A.fraud_rate_by_channel(w["fact_transaction"], w["dim_channels"])


def fraud_by_type_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = warehouse(spark, tables_dir)
    return A.fraud_by_type_segment(w["fact_transaction"], w["dim_customers"])


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.hourly_profile(warehouse(spark, tables_dir)["fact_transaction"])


def amount_segment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.amount_segment_mix(warehouse(spark, tables_dir)["fact_transaction"])


def failure_rate_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = warehouse(spark, tables_dir)
    return A.failure_rate_by_channel(w["fact_transaction"], w["dim_channels"])


def holiday_vs_business_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = warehouse(spark, tables_dir)
    return A.holiday_vs_business_day(w["fact_transaction"], w["dim_date"])


def product_yearly_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = warehouse(spark, tables_dir)
    return A.product_yearly_pivot(w["fact_transaction"], w["dim_accounts"])


def registration_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = warehouse(spark, tables_dir)
    return A.registration_cohorts(w["fact_transaction"], w["dim_customers"])


def daily_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.daily_running_totals(warehouse(spark, tables_dir)["fact_transaction"])


def region_channel_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = warehouse(spark, tables_dir)
    return A.region_channel_rollup(w["fact_transaction"], w["dim_branches"], w["dim_channels"])


def currency_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = warehouse(spark, tables_dir)
    return A.currency_exposure(w["fact_transaction"], w["dim_accounts"])


def customer_account_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = warehouse(spark, tables_dir)
    return A.customer_account_mix(w["dim_customers"], w["dim_accounts"])


def unusual_amount_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.unusual_amount_alerts(warehouse(spark, tables_dir)["fact_transaction"])


# Feed audits.

def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.primary_key_report(read_feeds(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.foreign_key_report(read_feeds(spark, tables_dir))


def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_row_report(read_feeds(spark, tables_dir))


def balance_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.balance_consistency(read_feed(spark, tables_dir, "transactions"))


def code_format_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.code_format(read_feeds(spark, tables_dir))


def fraud_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = read_feeds(spark, tables_dir)
    return Q.fraud_label_audit(f["fraud_labels"], f["transactions"])


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.late_arrivals(read_feed(spark, tables_dir, "transactions"))


def velocity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.velocity_alerts(read_feed(spark, tables_dir, "transactions"))


# Jobs that write.  Each call writes under its own new folder inside the
# cluster's shared work folder and returns what it wrote, read back.

def _fresh_root(spark: SparkSession, job: str) -> str:
    return store.new_run(store.job_root(spark, job), "job")


def _stage_one(spark: SparkSession, tables_dir: str, spec) -> DataFrame:
    run_dir = store.new_run(store.job_root(spark, spec.staging))
    staged = L.stage_feed(spark, read_feed(spark, tables_dir, spec), spec, run_dir)
    store.commit(spark, run_dir)
    return staged


def stage_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stage_one(spark, tables_dir, S.BRANCHES)


def stage_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stage_one(spark, tables_dir, S.CHANNELS)


def stage_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stage_one(spark, tables_dir, S.CALENDAR)


def stage_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stage_one(spark, tables_dir, S.CUSTOMERS)


def stage_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stage_one(spark, tables_dir, S.ACCOUNTS)


def stage_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stage_one(spark, tables_dir, S.TRANSACTIONS)


def stage_fraud_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stage_one(spark, tables_dir, S.FRAUD_LABELS)


def stage_all_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.stage_all_feeds(spark, read_feeds(spark, tables_dir, S.LOAD_FEEDS),
                             _fresh_root(spark, "stage_all_feeds"))


def build_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.build_counts(spark, read_feeds(spark, tables_dir, S.LOAD_FEEDS),
                          _fresh_root(spark, "build_star_schema"), AS_OF)


def load_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.load_warehouse(spark, read_feeds(spark, tables_dir, S.LOAD_FEEDS),
                            _fresh_root(spark, "load_warehouse"), AS_OF)


def refresh_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _fresh_root(spark, "refresh_reports")
    run = L.build_from_feeds(spark, read_feeds(spark, tables_dir, S.LOAD_FEEDS), root, AS_OF)
    return L.refresh_reports(spark, run, root)


def create_warehouse_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the feeds, then create whichever of the 13 tables are still absent."""
    run_dir = store.new_run(store.job_root(spark, "create_warehouse_tables"))
    L.stage_feeds(spark, read_feeds(spark, tables_dir, S.LOAD_FEEDS), run_dir)
    return L.create_tables(spark, run_dir)


def _built_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    root = _fresh_root(spark, name)
    run = L.build_from_feeds(spark, read_feeds(spark, tables_dir, S.LOAD_FEEDS), root, AS_OF,
                             tables=[name])
    return store.read_table(spark, run, name)


def apply_transaction_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged_tx = W.staged(read_feeds(spark, tables_dir, (S.TRANSACTIONS,)), S.TRANSACTIONS)
    updates = read_feed(spark, tables_dir, S.TRANSACTION_UPDATES)
    return U.apply_transaction_updates(spark, staged_tx, updates,
                                       _fresh_root(spark, "apply_transaction_updates"))


def export_fact_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact = star_schema(read_feeds(spark, tables_dir), AS_OF)["fact_transaction"]
    out = f"{_fresh_root(spark, 'export_fact_csv')}/fact_transaction_csv"
    write_csv(fact, out)
    return read_csv_text(spark, out, S.FACT_TRANSACTION.names, na_tokens=("",), multiline=True)


def run_sql_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the packaged monthly branch-type summary SQL over staging and warehouse views."""
    feeds = read_feeds(spark, tables_dir, S.LOAD_FEEDS)
    tables = {s.staging: (lambda s=s: W.staged(feeds, s)) for s in S.LOAD_FEEDS}
    built = star_schema(feeds, AS_OF)
    tables |= {name: (lambda name=name: built[name]) for name in built}
    return run_sql_path(spark, MONTHLY_BRANCH_TYPE_SQL_PATH, LazyTables(tables))


def month_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every branch booked in the latest month, from a SQL file of several statements."""
    return run_sql_path(spark, MONTH_CLOSE_SQL_PATH, warehouse(spark, tables_dir), {"month": None})


def close_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money in, out and net per branch for every month, each closed by one SQL script."""
    w = warehouse(spark, tables_dir)
    return ME.close_months(spark, w["fact_transaction"], w["dim_branches"],
                           _fresh_root(spark, "close_months"))


def average_daily_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ME.average_daily_balance(warehouse(spark, tables_dir)["fact_transaction"],
                                    AS_OF - _dt.timedelta(days=1))


def reconcile_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every delivered transaction went: into a standard report, or why not."""
    return RN.reconcile_reports(spark, read_feed(spark, tables_dir, S.TRANSACTIONS),
                                warehouse(spark, tables_dir), _fresh_root(spark, "reconcile_reports"))


def monthly_branch_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful value and fraud count per month and branch type, from its SQL file."""
    return run_sql_path(spark, MONTHLY_BRANCH_TYPE_SQL_PATH, warehouse(spark, tables_dir))


# Estimates, samples, linkage, calendar and the fraud model.

def approx_daily_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.approx_daily_distinct_customers(read_feed(spark, tables_dir, S.TRANSACTIONS))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.approx_amount_quantiles(warehouse(spark, tables_dir)["fact_transaction"])


def approx_heavy_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = read_feeds(spark, tables_dir, (S.TRANSACTIONS,))
    return E.approx_heavy_accounts(W.staged(feeds, S.TRANSACTIONS, strict=False))


def sample_transactions_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = read_feeds(spark, tables_dir, (S.TRANSACTIONS,))
    return E.sample_by_status(W.staged(feeds, S.TRANSACTIONS, strict=False), fraction=0.01,
                              seed=42)


def customer_contact_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = read_feeds(spark, tables_dir, (S.CUSTOMERS,))
    return CU.customer_contact_groups(W.staged(feeds, S.CUSTOMERS))


def fraud_contact_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = warehouse(spark, tables_dir)
    return CU.fraud_contact_distance(spark, w["dim_customers"], w["fact_transaction"],
                                     _fresh_root(spark, "fraud_contact_distance"))


def gen_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    holidays = CAL.holidays_from_calendar(read_feed(spark, tables_dir, S.CALENDAR))
    return CAL.gen_calendar(spark, _dt.date(2023, 1, 1), _dt.date(2025, 12, 31), holidays)


def fraud_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    store.shared_root(spark)  # checkpoints need the cluster's checkpoint folder
    w = warehouse(spark, tables_dir)
    return FM.fraud_classifier(w["fact_transaction"], w["dim_channels"])


# Stream jobs: each reads its feed as a file stream, runs until caught up,
# and returns the state it maintains.

def _stream_root(spark: SparkSession, job: str) -> str:
    return _fresh_root(spark, job)


def _tx_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.file_stream(spark, feed_path(tables_dir, "transactions"), S.TRANSACTIONS.schema)


def stream_stage_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.stage_transactions_stream(spark, _tx_stream(spark, tables_dir),
                                        _stream_root(spark, "stream_stage_transactions"))


def stream_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.daily_totals_stream(spark, _tx_stream(spark, tables_dir),
                                  _stream_root(spark, "stream_daily_totals"))


def stream_channel_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.channel_hourly_stream(spark, _tx_stream(spark, tables_dir),
                                    _stream_root(spark, "stream_channel_hourly"))


def stream_fraud_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = W.staged(read_feeds(spark, tables_dir, (S.FRAUD_LABELS,)), S.FRAUD_LABELS)
    return ST.fraud_alerts_stream(spark, _tx_stream(spark, tables_dir), labels,
                                  _stream_root(spark, "stream_fraud_alerts"))


def stream_velocity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.velocity_alerts_stream(spark, _tx_stream(spark, tables_dir),
                                     _stream_root(spark, "stream_velocity_alerts"))


def stream_apply_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged_tx = W.staged(read_feeds(spark, tables_dir, (S.TRANSACTIONS,)), S.TRANSACTIONS)
    updates = ST.file_stream(spark, feed_path(tables_dir, "transaction_updates"),
                             S.TRANSACTION_UPDATES.schema)
    return ST.apply_updates_stream(spark, staged_tx, updates,
                                   _stream_root(spark, "stream_apply_updates"))


# Customer and account journeys.

def channel_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = warehouse(spark, tables_dir)
    return J.channel_migration(w["fact_transaction"], w["dim_channels"])


def dormant_account_reactivation(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = warehouse(spark, tables_dir)
    return J.dormant_account_reactivation(w["fact_transaction"], w["dim_accounts"])


# Customer versions, statements and restated totals.

def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CH.record_deliveries(spark, read_feed(spark, tables_dir, S.CUSTOMERS),
                                read_feed(spark, tables_dir, S.CUSTOMER_DELIVERIES),
                                _fresh_root(spark, "customer_history"))


def segment_value_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CH.segment_value_over_time(warehouse(spark, tables_dir)["fact_transaction"],
                                      read_feed(spark, tables_dir, S.CUSTOMERS),
                                      read_feed(spark, tables_dir, S.CUSTOMER_DELIVERIES))


def customer_segment_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CH.segment_drift(read_feed(spark, tables_dir, S.CUSTOMERS),
                            read_feed(spark, tables_dir, S.CUSTOMER_DELIVERIES))


def account_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SM.account_statements(warehouse(spark, tables_dir)["fact_transaction"])


def restate_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the daily totals as first reported, then restate them after all corrections."""
    root = _fresh_root(spark, "restate_daily_totals")
    fact = warehouse(spark, tables_dir)["fact_transaction"]
    SM.store_daily_totals(spark, fact, root)
    return SM.restate_daily_totals(spark, fact, read_feed(spark, tables_dir, S.TRANSACTION_UPDATES),
                                   root)


def customer_lapse_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    store.shared_root(spark)  # checkpoints need the cluster's checkpoint folder
    return LR.lapse_risk(read_feed(spark, tables_dir, S.TRANSACTIONS), _dt.date(2025, 10, 1))


# The lasting warehouse, night after night.

def _nights(spark: SparkSession, tables_dir: str, root: str):
    return N.load_nights(spark, root, read_feeds(spark, tables_dir, S.LOAD_FEEDS),
                         read_feed(spark, tables_dir, S.CUSTOMER_DELIVERIES),
                         read_feed(spark, tables_dir, S.TRANSACTION_UPDATES), AS_OF)


def continue_nightly_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load every night not yet in the warehouse under ``root`` (default: a new one).

    Returns what each night did to the two staging tables that later deliveries feed.
    """
    root = root or _fresh_root(spark, "nightly")
    for _ in _nights(spark, tables_dir, root):
        pass
    return N.loaded_rows(spark, root).filter(
        F.col("table_name").isin(S.CUSTOMERS.staging, S.TRANSACTIONS.staging))


def report_stored_warehouse(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Report customers and value per segment from the stored warehouse after every night."""
    root = root or _fresh_root(spark, "nightly")
    for _ in _nights(spark, tables_dir, root):
        reports = N.report_segments(spark, root)
    return reports


def report_changes_by_night(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Keep the eight standard reports current after every night; returns how many rows changed."""
    root = root or _fresh_root(spark, "nightly")
    for _ in _nights(spark, tables_dir, root):
        changes = RC.report_changes(spark, root)
    return changes
