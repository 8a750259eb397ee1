"""Plan shape: filters reach the scans, no Python in report plans, no cartesian products."""

from __future__ import annotations

from tellerflow import jobs

REPORTS = ["daily_transactions", "top_customers", "branch_performance", "channel_weekly",
           "product_performance", "top_fraud", "repeated_failures", "customer_360",
           "inactive_account_activity", "region_channel_rollup", "velocity_alerts",
           "late_arrival_report", "unusual_amount_alerts"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_stay_in_the_jvm_and_avoid_cartesian_products(spark, sf0001):
    for name in REPORTS:
        text = plan_text(getattr(jobs, name)(spark, sf0001))
        for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                       "ArrowEvalPython"):
            assert banned not in text, (name, banned)


def test_status_filter_reaches_the_transaction_scan(spark, sf0001):
    text = plan_text(jobs.daily_transactions(spark, sf0001))
    scan = next(x for x in text.splitlines() if "FileScan" in x and "transaction_id" in x)
    assert "upper(status" in scan.split("DataFilters:")[1].split("Format:")[0]


def test_reports_prune_label_columns(spark, sf0001):
    text = plan_text(jobs.repeated_failures(spark, sf0001))
    assert "fraud_labels" not in text or "flagged_at" not in text.split("fraud_labels")[1][:400]


def test_bounded_dimensions_are_broadcast(spark, sf0001):
    text = plan_text(jobs.channel_weekly(spark, sf0001))
    assert text.count("BroadcastExchange") >= 2


def test_results_do_not_depend_on_the_session_time_zone(spark, sf0001):
    names = ["period_growth", "velocity_alerts", "export_fact_csv", "hourly_profile"]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        base = {n: sorted(map(tuple, getattr(jobs, n)(spark, sf0001).collect()), key=repr)
                for n in names}
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        for n in names:
            got = sorted(map(tuple, getattr(jobs, n)(spark, sf0001).collect()), key=repr)
            assert got == base[n], n
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_reports_without_label_columns_skip_the_labels(spark, sf0001):
    assert "fraud_labels" not in plan_text(jobs.daily_transactions(spark, sf0001))
    assert "fraud_labels" in plan_text(jobs.top_fraud(spark, sf0001))


def test_a_daily_report_scans_only_what_it_reads(spark, sf0001):
    text = plan_text(jobs.daily_transactions(spark, sf0001))
    scan = next(x for x in text.splitlines() if "FileScan" in x and "transaction_id" in x)
    columns = scan.split("[", 1)[1].split("]", 1)[0]
    assert {c.split("#")[0] for c in columns.split(",")} == {
        "transaction_id", "transaction_date", "amount", "status"}
    # The filter runs below the shuffle that removes repeated rows.
    assert text.index("upper(status") > text.rindex("Exchange hashpartitioning(transaction_id")
