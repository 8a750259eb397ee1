"""Monthly account statements and daily totals restated after late corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.functions import columns as C
from tellerflow.plans.updates import net_corrections
from tellerflow.sources import store


def account_statements(fact: DataFrame) -> DataFrame:
    """Opening balance, money in, money out and closing balance per account and month.

    Only successful transactions count.  Balances are those stored with the month's
    first and last one by time, ties by transaction_id.  One aggregation with
    partial results serves all columns, so a busy account costs one row per task.
    """
    at = F.struct("transaction_at", "transaction_id")
    out = F.coalesce(F.col("transaction_type").isin(*C.OUTFLOW_TYPES), F.lit(False))
    zero = F.lit(0).cast("decimal(25,2)")
    return (fact.filter(C.is_status("status", "SUCCESS") & F.col("account_id").isNotNull())
            .groupBy("account_id", F.expr("int(date_id div 10000)").alias("year"),
                     F.expr("int(date_id div 100 % 100)").alias("month"))
            .agg(F.min_by("balance_before", at).alias("opening_balance"),
                 F.coalesce(F.sum(F.when(~out, F.col("amount"))), zero).alias("money_in"),
                 F.coalesce(F.sum(F.when(out, F.col("amount"))), zero).alias("money_out"),
                 F.max_by("balance_after", at).alias("closing_balance"),
                 F.count(F.lit(1)).alias("tx_count")))


def daily_totals(fact: DataFrame) -> DataFrame:
    """(day, volume, value) of successful transactions; value is NULL without any amount."""
    return (fact.filter(C.is_status("status", "SUCCESS")).groupBy("date_id")
            .agg(F.count(F.lit(1)).alias("volume"), F.sum("amount").alias("value"))
            .select(C.key_to_date("date_id").alias("day"), "volume", "value"))


def store_daily_totals(spark: SparkSession, fact: DataFrame, root: str) -> None:
    """Write the daily totals that ``restate_daily_totals`` later corrects."""
    run_dir = store.new_run(root)
    store.write_table(daily_totals(fact), run_dir, "daily_totals")
    store.commit(spark, run_dir)


def restate_daily_totals(spark: SparkSession, fact: DataFrame, updates: DataFrame,
                         root: str) -> DataFrame:
    """Restate the stored totals after status corrections; returns the days that changed.

    ``fact`` holds the statuses before correction; the highest batch naming a
    transaction decides its status.  Days whose totals stay are copied as they were
    stored.  Restating again finds no change and keeps the table.
    """
    stored = store.read_table(spark, store.latest_run(spark, root), "daily_totals")
    fixed = net_corrections(updates).select(
        "transaction_id", F.upper("status").alias("_status"), F.lit(True).alias("_fixed"))
    status = F.when(F.col("_fixed"), F.col("_status")).otherwise(F.col("status"))
    corrected = daily_totals(
        fact.select("transaction_id", "date_id", "amount", "status")
        .join(fixed, "transaction_id", "left").withColumn("status", status))
    old = stored.select("day", F.col("volume").alias("old_volume"), F.col("value").alias("old_value"))
    new = corrected.select("day", F.col("volume").alias("new_volume"),
                           F.col("value").alias("new_value"))
    both = old.join(new, "day", "full_outer").fillna(0, ["old_volume", "new_volume"])
    run_dir = store.new_run(root)
    store.write_table(both.filter((F.col("old_volume") != F.col("new_volume"))
                                  | ~F.col("old_value").eqNullSafe(F.col("new_value"))),
                      run_dir, "changed_days")
    changed = store.read_table(spark, run_dir, "changed_days")
    if changed.isEmpty():
        return changed
    restated = (changed.filter("new_volume > 0")
                .select("day", F.col("new_volume").alias("volume"), F.col("new_value").alias("value")))
    kept = stored.join(changed.select("day"), "day", "left_anti")
    store.write_table(kept.unionByName(restated), run_dir, "daily_totals")
    store.commit(spark, run_dir)
    return changed
