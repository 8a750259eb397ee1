"""Month-end jobs: closing months per branch, and average daily balances per account."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerflow.functions import columns as C
from tellerflow.plans.sql_files import SQL_DIR, run_sql_path
from tellerflow.sources import store

CLOSE_MONTH_SQL_PATH = str(SQL_DIR / "close_month.sql")
CLOSED_SCHEMA = ("year int, month int, branch_id long, money_in decimal(25,2), money_out decimal(25,2), "
                 "net_flow decimal(25,2), net_to_date decimal(25,2)")


def closed_months(spark: SparkSession, root: str) -> DataFrame:
    """The rows of every closed month; a month that was closed again counts as closed last."""
    latest = {run.rsplit("/", 1)[1].split("-")[1]: run
              for run in store.committed_runs(spark, root, "month")}
    paths = [store.table_path(run, "close") for run in latest.values()]
    return spark.read.schema(CLOSED_SCHEMA).parquet(*paths) if paths else \
        spark.createDataFrame([], CLOSED_SCHEMA)


def close_month(spark: SparkSession, flows: DataFrame, branches: DataFrame, month: int,
                root: str) -> None:
    """Run the packaged SQL script for ``month`` (yyyymm) and store what it returns.

    ``flows`` are the rows of ``monthly_flows``.  An error in any statement fails the close,
    and the months stored before stay as they are.
    """
    tables = {"fact_transaction": flows, "dim_branches": branches,
              "closed_months": closed_months(spark, root)}
    closed = run_sql_path(spark, CLOSE_MONTH_SQL_PATH, tables, {"month": month})
    run = store.new_run(root, f"month-{month}")
    store.write_table(closed.coalesce(1), run, "close")  # one row per branch
    store.commit(spark, run)


def monthly_flows(spark: SparkSession, fact: DataFrame, root: str) -> DataFrame:
    """What a close reads of the fact, stored by month, so that each close reads its own month."""
    path = store.table_path(store.new_run(root, "flows"), "flows")
    (fact.select("branch_id", "amount", "status",
                 F.col("transaction_type").isin(*C.OUTFLOW_TYPES).alias("is_outflow"),
                 F.expr("int(date_id div 100)").alias("month"))
     .write.partitionBy("month").parquet(path))
    return spark.read.parquet(path)


def close_months(spark: SparkSession, fact: DataFrame, branches: DataFrame, root: str) -> DataFrame:
    """Close every calendar month of the fact, earliest first; returns all closed months."""
    flows = monthly_flows(spark, fact, root)
    stored = store.new_run(root, "branches")
    store.write_table(branches.select("branch_id"), stored, "branches")
    branches = store.read_table(spark, stored, "branches")
    months = flows.filter("month IS NOT NULL").select("month").distinct().sort("month").collect()
    for row in months:
        close_month(spark, flows, branches, row.month, root)
    return closed_months(spark, root)


def average_daily_balance(fact: DataFrame, through: dt.date) -> DataFrame:
    """Mean, lowest and last balance of every account and month, up to the month of ``through``.

    A day's balance is the one stored with the last successful transaction that day or earlier.
    An account starts with its first such transaction; later months without any are included.
    Transactions shrink to one balance per account and day before anything is ordered, so an
    account's history is at most as long as the calendar.  Ordered once by account, month and
    day, it is then read as a stream, so a task does not hold the months of all its accounts.
    """
    end = F.last_day(F.lit(through))
    daily = (fact.filter(C.is_status("status", "SUCCESS") & F.col("account_id").isNotNull()
                         & F.col("balance_after").isNotNull())
             .groupBy("account_id", "date_id")
             .agg(F.max_by("balance_after", F.struct("transaction_at", "transaction_id")).alias("balance"))
             .select("account_id", C.key_to_date("date_id").alias("day"), "balance")
             .filter(F.col("day") <= end))
    account = Window.partitionBy("account_id").orderBy("month", "day")
    in_month = Window.partitionBy("account_id", "month").orderBy("day")
    whole_month = in_month.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    held = (daily.withColumn("month", F.trunc("day", "month"))
            .select("*", F.lead("day").over(account).alias("following"),
                    F.lag("balance").over(account).alias("before"),
                    F.lag("month").over(account).alias("month_before"))
            .withColumn("until", F.coalesce(F.date_sub("following", 1), end)))
    days = F.datediff(F.least("until", F.last_day("month")), "day") + 1
    # Days at the start of the month on which an earlier month's balance still holds.
    carried = F.when(F.col("month_before") < F.col("month"), F.datediff("day", "month")).otherwise(0)
    active = (held.select("account_id", "month", "day", "balance", "until", (days + carried).alias("days"),
                          (F.col("balance") * days + F.coalesce(F.col("before") * carried, F.lit(0)))
                          .alias("total"),
                          F.least("balance", F.when(carried > 0, F.col("before"))).alias("lowest"))
              .select("account_id", "month", "balance", "until",
                      F.sum("days").over(whole_month).alias("days"),
                      F.sum("total").over(whole_month).alias("total"),
                      F.min("lowest").over(whole_month).alias("min_balance"),
                      F.lead("day").over(in_month).isNull().alias("is_last"))
              .filter("is_last"))
    # The month's last balance fills the quiet months up to the next transaction's.
    quiet_until = F.when(F.col("until") < F.last_day("until"), F.add_months(F.trunc("until", "month"), -1)) \
        .otherwise(F.trunc("until", "month"))
    months = F.explode(F.sequence("month", F.greatest("month", quiet_until), F.expr("interval 1 month")))
    is_active, length = F.col("at") == F.col("month"), F.dayofmonth(F.last_day("at"))
    total = F.when(is_active, F.col("total")).otherwise(F.col("balance") * length)
    return (active.withColumn("at", months)
            .withColumn("held", F.when(is_active, F.col("days")).otherwise(length).cast("int"))
            .select("account_id", F.year("at").alias("year"), F.month("at").alias("month"),
                    F.col("held").alias("days"),
                    (total.cast("double") / F.col("held")).alias("avg_balance"),
                    F.when(is_active, F.col("min_balance")).otherwise(F.col("balance")).alias("min_balance"),
                    F.col("balance").alias("end_balance")))
