"""How customers and accounts move over time: channel shifts and reactivations.

Both work from per-key summaries first: first and last channel come from one
partial aggregation per customer, and gaps between active days are measured
on per-(account, day) totals, so a window never holds more than one row per
calendar day of one account, however busy the account is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerflow.functions import columns as C
from tellerflow.functions.columns import is_status
from tellerflow.operators.keys import bounded_broadcast


def channel_migration(fact: DataFrame, dim_channels: DataFrame) -> DataFrame:
    """Per customer: channel of the first and the latest successful transaction.

    Only transactions with a known channel and time count; order is
    transaction_at, then transaction_id.  ``moved_to_digital`` is true when the
    first channel is not digital and the latest one is.
    """
    ok = fact.filter(is_status("status", "SUCCESS") & F.col("customer_id").isNotNull()
                     & F.col("transaction_at").isNotNull() & F.col("channel_id").isNotNull())
    point = F.struct("transaction_at", "transaction_id", "channel_id")
    ends = (ok.groupBy("customer_id")
            .agg(F.min(point).alias("_first"), F.max(point).alias("_last")))
    ch = bounded_broadcast(dim_channels.select("channel_id", "channel_name", "is_digital"))
    first = ch.select(F.col("channel_id").alias("_fc"), F.col("channel_name").alias("first_channel"),
                      F.col("is_digital").alias("_fd"))
    last = ch.select(F.col("channel_id").alias("_lc"), F.col("channel_name").alias("latest_channel"),
                     F.col("is_digital").alias("_ld"))
    return (ends.select("customer_id", F.col("_first.channel_id").alias("_fc"),
                        F.col("_last.channel_id").alias("_lc"))
            .join(first, "_fc", "left").join(last, "_lc", "left")
            .select("customer_id", "first_channel", "latest_channel",
                    (~F.coalesce(F.col("_fd"), F.lit(False))
                     & F.coalesce(F.col("_ld"), F.lit(False))).alias("moved_to_digital")))


def dormant_account_reactivation(fact: DataFrame, dim_accounts: DataFrame,
                                 gap_days: int = 90) -> DataFrame:
    """Dormant accounts with a successful transaction after ``gap_days`` or more of silence.

    A gap is measured from the previous day with any transaction of the
    account.  One row per (account, day) that ends such a gap.
    """
    # Raw fact rows meet the account list: broadcast it when proven small so a
    # hot account never loads one join task.
    dormant = bounded_broadcast(
        dim_accounts.filter(C.flag_equals("status", "DORMANT")).select("account_id"), 2_000_000)
    days = (fact.select("account_id", C.key_to_date("date_id").alias("day"), "status")
            .join(dormant, "account_id", "left_semi")
            .groupBy("account_id", "day")
            .agg(F.count_if(is_status("status", "SUCCESS")).alias("success_count")))
    w = Window.partitionBy("account_id").orderBy("day")
    gaps = days.withColumn("gap_days", F.datediff("day", F.lag("day").over(w)))
    return (gaps.filter((F.col("gap_days") >= gap_days) & (F.col("success_count") > 0))
            .select("account_id", F.col("day").alias("reactivated_on"),
                    F.col("gap_days").cast("int").alias("gap_days"), "success_count"))


# The expected rows as DuckDB SQL over the warehouse tables.
CHANNEL_MIGRATION_SQL = """
WITH ok AS (SELECT customer_id, transaction_at, transaction_id, channel_id FROM fact_transaction
       WHERE status = 'SUCCESS' AND customer_id IS NOT NULL AND transaction_at IS NOT NULL
         AND channel_id IS NOT NULL),
ends AS (SELECT customer_id,
                arg_min(channel_id, (transaction_at, transaction_id)) AS fc,
                arg_max(channel_id, (transaction_at, transaction_id)) AS lc
         FROM ok GROUP BY customer_id)
SELECT e.customer_id, f.channel_name AS first_channel, l.channel_name AS latest_channel,
       (NOT coalesce(f.is_digital, false)) AND coalesce(l.is_digital, false) AS moved_to_digital
FROM ends e LEFT JOIN dim_channels f ON e.fc = f.channel_id
LEFT JOIN dim_channels l ON e.lc = l.channel_id
"""

DORMANT_ACCOUNT_REACTIVATION_SQL = """
WITH d AS (SELECT f.account_id, CAST(strptime(CAST(f.date_id AS VARCHAR), '%Y%m%d') AS DATE) AS day,
             count(*) FILTER (WHERE f.status = 'SUCCESS') AS success_count
      FROM fact_transaction f
      WHERE f.account_id IN (SELECT account_id FROM dim_accounts WHERE upper(status) = 'DORMANT')
      GROUP BY 1, 2),
g AS (SELECT *, date_diff('day', lag(day) OVER (PARTITION BY account_id ORDER BY day), day) AS gap
      FROM d)
SELECT account_id, day AS reactivated_on, CAST(gap AS INTEGER) AS gap_days, success_count
FROM g WHERE gap >= 90 AND success_count > 0
"""
