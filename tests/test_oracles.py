"""Every job with DuckDB SQL returns the same rows as DuckDB over sf0.01."""

from __future__ import annotations

import pytest

from tellerflow import jobs
from tellerflow.plans import analytics as A
from tellerflow.plans import audits as Q
from tellerflow.plans import calendar as CAL
from tellerflow.plans import customer_journeys as J
from tellerflow.plans import customers as CU
from tellerflow.plans import load as L
from tellerflow.plans import sql_files as SF
from tellerflow.plans import updates as U
from tellerflow.plans import warehouse as W
from tellerflow.streaming import transactions as ST

from conftest import as_bag, warehouse_duck

CASES = {
    "export_fact_csv": W.EXPORT_FACT_CSV_SQL,
    "period_growth": A.PERIOD_GROWTH_SQL,
    "branch_rank_in_region": A.BRANCH_RANK_IN_REGION_SQL,
    "digital_share_weekly": A.DIGITAL_SHARE_WEEKLY_SQL,
    "customer_360": A.CUSTOMER_360_SQL,
    "account_activity_summary": A.ACCOUNT_ACTIVITY_SUMMARY_SQL,
    "inactive_account_activity": A.INACTIVE_ACCOUNT_ACTIVITY_SQL,
    "fraud_rate_by_channel": A.FRAUD_RATE_BY_CHANNEL_SQL,
    "fraud_by_type_segment": A.FRAUD_BY_TYPE_SEGMENT_SQL,
    "hourly_profile": A.HOURLY_PROFILE_SQL,
    "amount_segment_mix": A.AMOUNT_SEGMENT_MIX_SQL,
    "failure_rate_by_channel": A.FAILURE_RATE_BY_CHANNEL_SQL,
    "holiday_vs_business_day": A.HOLIDAY_VS_BUSINESS_DAY_SQL,
    "product_yearly_pivot": A.PRODUCT_YEARLY_PIVOT_SQL,
    "registration_cohorts": A.REGISTRATION_COHORTS_SQL,
    "daily_running_totals": A.DAILY_RUNNING_TOTALS_SQL,
    "region_channel_rollup": A.REGION_CHANNEL_ROLLUP_SQL,
    "currency_exposure": A.CURRENCY_EXPOSURE_SQL,
    "customer_account_mix": A.CUSTOMER_ACCOUNT_MIX_SQL,
    "unusual_amount_alerts": A.UNUSUAL_AMOUNT_ALERTS_SQL,
    "check_primary_key": Q.CHECK_PRIMARY_KEY_SQL,
    "check_foreign_keys": Q.CHECK_FOREIGN_KEYS_SQL,
    "duplicate_row_report": Q.DUPLICATE_ROW_REPORT_SQL,
    "balance_consistency_check": Q.BALANCE_CONSISTENCY_CHECK_SQL,
    "code_format_check": Q.CODE_FORMAT_CHECK_SQL,
    "fraud_label_audit": Q.FRAUD_LABEL_AUDIT_SQL,
    "late_arrival_report": Q.LATE_ARRIVAL_REPORT_SQL,
    "velocity_alerts": Q.VELOCITY_ALERTS_SQL,
    "stage_branches": L.STAGE_BRANCHES_SQL,
    "stage_channels": L.STAGE_CHANNELS_SQL,
    "stage_dates": L.STAGE_DATES_SQL,
    "stage_customers": L.STAGE_CUSTOMERS_SQL,
    "stage_accounts": L.STAGE_ACCOUNTS_SQL,
    "stage_transactions": L.STAGE_TRANSACTIONS_SQL,
    "stage_fraud_labels": L.STAGE_FRAUD_LABELS_SQL,
    "stage_all_feeds": L.STAGE_ALL_FEEDS_SQL,
    "build_star_schema": L.BUILD_STAR_SCHEMA_SQL,
    "load_warehouse": L.LOAD_WAREHOUSE_SQL,
    "apply_transaction_updates": U.APPLY_TRANSACTION_UPDATES_SQL,
    "monthly_branch_type_summary": SF.MONTHLY_BRANCH_TYPE_SUMMARY_SQL,
    "month_close": SF.MONTH_CLOSE_SQL,
    "run_sql_file": SF.MONTHLY_BRANCH_TYPE_SUMMARY_SQL,
    "customer_contact_groups": CU.CUSTOMER_CONTACT_GROUPS_SQL,
    "gen_calendar": CAL.GEN_CALENDAR_SQL,
    "stream_stage_transactions": L.STAGE_TRANSACTIONS_SQL,
    "stream_daily_totals": ST.DAILY_TOTALS_SQL,
    "stream_channel_hourly": ST.CHANNEL_HOURLY_SQL,
    "stream_fraud_alerts": ST.FRAUD_ALERTS_SQL,
    "stream_velocity_alerts": Q.VELOCITY_ALERTS_SQL,
    "stream_apply_updates": U.APPLY_TRANSACTION_UPDATES_SQL,
    "channel_migration": J.CHANNEL_MIGRATION_SQL,
    "dormant_account_reactivation": J.DORMANT_ACCOUNT_REACTIVATION_SQL,
}


@pytest.fixture(scope="module")
def con(spark, sf001):
    return warehouse_duck(spark, sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb_sql(spark, sf001, con, name):
    got = getattr(jobs, name)(spark, sf001)
    want = con.execute(CASES[name]).fetchall()
    assert as_bag(got.collect()) == as_bag(want)


def test_report_orders(spark, sf001):
    """Order matters for these reports; the bag comparison above ignores it."""
    daily = [r.full_date for r in jobs.daily_transactions(spark, sf001).collect()]
    assert daily == sorted(daily)
    perf = [r.tx_value for r in jobs.branch_performance(spark, sf001).collect()]
    assert perf == sorted(perf, key=lambda v: (v is not None, v), reverse=True)
    weeks = [r.week_of_year for r in jobs.channel_weekly(spark, sf001).collect()]
    assert weeks == sorted(weeks)
    fails = [r.failed_count for r in jobs.repeated_failures(spark, sf001).collect()]
    assert fails == sorted(fails, reverse=True)
