"""Tracing delivered transactions into the standard reports, so that finance can sign them off."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.plans import reports as R
from tellerflow.sources import store

# Each report's keys into the dimensions that it joins.
REPORT_KEYS = {
    "daily_transactions": ("date_id",),
    "branch_performance": ("branch_id",),
    "channel_weekly": ("channel_id", "date_id"),
    "product_performance": ("account_id",),
}


def trace_transactions(feed: DataFrame, fact: DataFrame) -> DataFrame:
    """(report_name, outcome, row_count, tx_value) over all rows of the feed.

    A delivered row is a further copy ('repeat'), not successful ('not_success'), successful but
    spelled so that reports pass it over ('odd_status'), without a key that the report
    needs ('no_key'), or 'reported'.  The rows are counted once by what decides the
    outcome; only these few counts are then laid out per report.
    """
    copies = feed.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("copies"))
    plain = F.regexp_replace("status", r"(?U)^\s+|\s+$", "")
    status = (F.when(~plain.eqNullSafe("SUCCESS"), "not_success")
              .when(F.col("status") != "SUCCESS", "odd_status"))
    keys = sorted({k for names in REPORT_KEYS.values() for k in names})
    again = F.col("copies") - 1
    counts = (fact.select("transaction_id", "amount", status.alias("status"),
                          *[F.col(k).isNull().alias(k) for k in keys])
              .join(copies, "transaction_id").groupBy("status", *keys)
              .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("value"),
                   F.sum(again).alias("again"),
                   F.sum(F.when(again > 0, F.col("amount") * again)).alias("value_again")))
    rows = []
    for name, needed in REPORT_KEYS.items():
        missing = F.greatest(*[F.col(k) for k in needed], F.lit(False))
        outcome = F.coalesce("status", F.when(missing, "no_key"), F.lit("reported"))
        rows += [F.struct(F.lit(name).alias("report_name"), o.alias("outcome"), F.col(n).alias("n"),
                          F.col(v).cast("decimal(25,2)").alias("value"))
                 for o, n, v in ((outcome, "n", "value"), (F.lit("repeat"), "again", "value_again"))]
    return (counts.select(F.inline(F.array(*rows))).filter("n > 0").groupBy("report_name", "outcome")
            .agg(F.sum("n").alias("row_count"), F.sum("value").cast("decimal(25,2)").alias("tx_value")))


def report_totals(warehouse: Mapping[str, DataFrame]) -> dict[str, tuple]:
    """(count, value) summed over the rows of each traced report."""
    fact = warehouse["fact_transaction"]
    made = {
        "daily_transactions": R.daily_transactions(fact, warehouse["dim_date"])
        .withColumnRenamed("tx_volume", "tx_count"),
        "branch_performance": R.branch_performance(fact, warehouse["dim_branches"]),
        "channel_weekly": R.channel_weekly(fact, warehouse["dim_channels"], warehouse["dim_date"]),
        "product_performance": R.product_performance(fact, warehouse["dim_accounts"]),
    }
    return {name: tuple(report.agg(F.coalesce(F.sum("tx_count"), F.lit(0)), F.sum("tx_value")).first())
            for name, report in made.items()}


def reconcile_reports(spark: SparkSession, feed: DataFrame, warehouse: Mapping[str, DataFrame],
                      root: str) -> DataFrame:
    """Trace the feed into the reports; fails when a report differs from what was traced into it."""
    run = store.new_run(root)
    store.write_table(trace_transactions(feed, warehouse["fact_transaction"]), run, "traced")
    traced = store.read_table(spark, run, "traced")
    reported = {r.report_name: (r.row_count, r.tx_value)
                for r in traced.filter("outcome = 'reported'").collect()}
    for name, total in report_totals(warehouse).items():
        if reported.get(name, (0, None)) != total:
            raise ValueError(f"{name} reports {total}, but {reported.get(name)} was traced into it")
    store.commit(spark, run)
    return traced
