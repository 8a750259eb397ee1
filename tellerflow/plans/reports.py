"""The eight standard dashboard reports over the star schema.

"Successful" means the stored status equals 'SUCCESS' exactly, and a value is
the exact decimal sum of ``amount``.  The fact is aggregated on its own
foreign key before it meets a dimension that grows with the data (customers,
accounts), so the join sees one row per key and a hot customer or account
costs one partial row per task.  Bounded dimensions (branches, channels,
dates) are broadcast after a size check.

Each report has two halves: totals per foreign key of the fact, and a function that joins
them with names.  The second half also serves totals that are stored and kept current.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerflow.functions.columns import is_status
from tellerflow.operators.keys import bounded_broadcast

TOP_K = 20


def successful(fact: DataFrame) -> DataFrame:
    return fact.filter(is_status("status", "SUCCESS"))


def _count_value(amount: str = "amount", count_name: str = "tx_count",
                 value_name: str = "tx_value"):
    return [F.count(F.lit(1)).alias(count_name), F.sum(amount).alias(value_name)]


def totals(fact: DataFrame, *keys: str) -> DataFrame:
    """Successful count and value per foreign key."""
    return successful(fact).groupBy(*keys).agg(*_count_value())


def _merged():
    """Totals of totals."""
    return [F.sum("tx_count").alias("tx_count"), F.sum("tx_value").cast("decimal(25,2)").alias("tx_value")]


def daily_transactions(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Successful count and value per calendar day, in date order."""
    return days(totals(fact, "date_id"), dim_date)


def days(per_day: DataFrame, dim_date: DataFrame) -> DataFrame:
    """``daily_transactions`` from totals per date_id."""
    dates = bounded_broadcast(dim_date.select("date_id", "full_date", "week_of_year",
                                              "month_year_label"))
    return (per_day.join(dates, "date_id")
            .select("full_date", "week_of_year", "month_year_label",
                    F.col("tx_count").alias("tx_volume"), "tx_value")
            .orderBy(F.col("full_date").asc_nulls_last()))


def top_customers(fact: DataFrame, dim_customers: DataFrame, k: int = TOP_K,
                  by: str = "tx_value") -> DataFrame:
    """The k customers with the highest successful value (or count, ``by='tx_freq'``).

    Ties go to the smaller customer_id; a NULL value ranks first.
    """
    return best_customers(totals(fact, "customer_id"), dim_customers, k, by)


def best_customers(per_customer: DataFrame, dim_customers: DataFrame, k: int = TOP_K,
                   by: str = "tx_value") -> DataFrame:
    """``top_customers`` from totals per customer_id."""
    names = dim_customers.select("customer_id", "full_name", "segment")
    order = F.col(by).desc_nulls_first()
    return (per_customer.join(names, "customer_id")
            .select("customer_id", "full_name", "segment", F.col("tx_count").alias("tx_freq"),
                    "tx_value")
            .orderBy(order, F.col("customer_id").asc())
            .limit(k))


def segment_distribution(dim_customers: DataFrame) -> DataFrame:
    """Customers per segment, inactive ones included; segments compared exactly."""
    return dim_customers.groupBy("segment").agg(F.count(F.lit(1)).alias("customer_count"))


def branch_totals(fact: DataFrame, dim_branches: DataFrame) -> DataFrame:
    """Successful count and value per (branch_name, region); same-named branches merge."""
    return branches(totals(fact, "branch_id"), dim_branches)


def branches(per_branch: DataFrame, dim_branches: DataFrame) -> DataFrame:
    """``branch_totals`` from totals per branch_id."""
    names = bounded_broadcast(dim_branches.select("branch_id", "branch_name", "region"))
    return per_branch.join(names, "branch_id").groupBy("branch_name", "region").agg(*_merged())


def branch_performance(fact: DataFrame, dim_branches: DataFrame) -> DataFrame:
    """Branch totals, highest value first (NULL first)."""
    return ranked_branches(totals(fact, "branch_id"), dim_branches)


def ranked_branches(per_branch: DataFrame, dim_branches: DataFrame) -> DataFrame:
    """``branch_performance`` from totals per branch_id."""
    return (branches(per_branch, dim_branches)
            .select("branch_name", "region", "tx_count", "tx_value")
            .orderBy(F.col("tx_value").desc_nulls_first()))


def channel_weekly(fact: DataFrame, dim_channels: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Successful count and value per channel and ISO week number, years merged."""
    return channel_weeks(totals(fact, "channel_id", "date_id"), dim_channels, dim_date)


def channel_weeks(per_day: DataFrame, dim_channels: DataFrame, dim_date: DataFrame) -> DataFrame:
    """``channel_weekly`` from totals per channel_id and date_id."""
    channels = bounded_broadcast(dim_channels.select("channel_id", "channel_name", "is_digital"))
    dates = bounded_broadcast(dim_date.select("date_id", "week_of_year"))
    return (per_day.join(channels, "channel_id")
            .join(dates, "date_id")
            .groupBy("channel_name", "is_digital", "week_of_year").agg(*_merged())
            .orderBy(F.col("week_of_year").asc_nulls_last()))


def product_performance(fact: DataFrame, dim_accounts: DataFrame) -> DataFrame:
    """Successful count, value and mean post-balance per product, highest value first.

    The fact is summed per account first; the mean is rebuilt from summed
    balances and counts, so it still weights transactions, not accounts.
    """
    return products((successful(fact).groupBy("account_id")
                     .agg(*_count_value(), F.sum("balance_after").alias("b"),
                          F.count("balance_after").alias("nb"))), dim_accounts)


def products(per_account: DataFrame, dim_accounts: DataFrame) -> DataFrame:
    """``product_performance`` from totals per account_id, with summed and counted balances."""
    names = dim_accounts.select("account_id", "product_name")
    per_product = (per_account.join(names, "account_id")
                   .groupBy("product_name")
                   .agg(*_merged(), F.sum("b").alias("b"), F.sum("nb").alias("nb")))
    avg_balance = F.when(F.col("nb") > 0,
                         (F.col("b") / F.col("nb")).cast("decimal(19,6)"))
    return (per_product
            .select("product_name", "tx_count", "tx_value",
                    avg_balance.cast("decimal(19,6)").alias("avg_balance"))
            .orderBy(F.col("tx_value").desc_nulls_first()))


def suspicious(prefix: str = "") -> Column:
    """Whether a fact row is flagged as fraud or scored above 0.7."""
    return F.col(f"{prefix}is_fraud") | (F.col(f"{prefix}fraud_score") > F.lit(0.7).cast("decimal(6,4)"))


def top_fraud(fact: DataFrame, dim_customers: DataFrame, dim_channels: DataFrame,
              k: int = TOP_K) -> DataFrame:
    """The k highest-scored suspicious transactions of any status.

    Suspicious: flagged as fraud, or scored strictly above 0.7.  A flagged
    row with no score ranks first; ties go to the smaller transaction_id.
    Only a customer's own first k can be among them, so a busy customer sends no
    more than k rows a task to the join with names.
    """
    names = dim_customers.select("customer_id", "full_name")
    channels = bounded_broadcast(dim_channels.select("channel_id", "channel_name"))
    order = [F.col("fraud_score").desc_nulls_first(), F.col("transaction_id").asc()]
    first = F.row_number().over(Window.partitionBy("customer_id").orderBy(*order))
    return (fact.filter(suspicious())
            .select("transaction_id", "transaction_code", "customer_id", "channel_id", "amount",
                    "status", "fraud_score")
            .join(channels, "channel_id")
            .withColumn("_place", first).filter(F.col("_place") <= k)
            .join(names, "customer_id")
            .orderBy(*order)
            .limit(k)
            .select("transaction_code", "full_name", "channel_name", "amount", "status",
                    "fraud_score"))


def repeated_failures(fact: DataFrame, min_failures: int = 3) -> DataFrame:
    """Accounts with at least ``min_failures`` FAILED transactions, most first."""
    return most_failures(fact.filter(is_status("status", "FAILED")).groupBy("account_id")
                         .agg(F.count(F.lit(1)).alias("failed_count")), min_failures)


def most_failures(per_account: DataFrame, min_failures: int = 3) -> DataFrame:
    """``repeated_failures`` from counted failures per account_id."""
    return (per_account.filter(F.col("failed_count") >= min_failures)
            .orderBy(F.col("failed_count").desc()))
