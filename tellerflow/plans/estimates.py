"""Dashboard estimates for very large feeds, and review samples.

These trade exactness for bounded memory where a dashboard only needs a
close number: HyperLogLog++ distinct counts, rank-bounded quantiles and a
heavy-hitter summary.  The review sample is exact in size and repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.functions import columns as C
from tellerflow.functions.columns import is_status
from tellerflow.operators.sketches import heavy_hitters, stratified_sample


def approx_daily_distinct_customers(transactions: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customers with a successful transaction, per day.

    Exact repeated rows do not change a distinct count, so the feed is read
    without deduplication.  Each day keeps one HyperLogLog sketch (Apache
    DataSketches, at most 2**lg_config_k registers, about 0.8% standard error
    at 14); small days stay in the sketch's exact coupon-list mode, so they
    count exactly.  Sketches merge across partitions before the shuffle.
    """
    ok = transactions.filter(is_status("status", "SUCCESS") & F.col("customer_id").isNotNull())
    sketch = F.hll_sketch_agg(F.col("customer_id"), lg_config_k)
    return (ok.groupBy(C.parse_date("transaction_date").alias("day"))
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("est_customers")))


def approx_amount_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of successful amounts per channel, with exact n.

    The rank error is at most n / ``accuracy``.
    """
    ok = fact.filter(is_status("status", "SUCCESS") & F.col("amount").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (ok.groupBy("channel_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("channel_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_heavy_accounts(staged_tx: DataFrame, support: float = 0.01) -> DataFrame:
    """Accounts carrying at least ``support`` of all transactions, with their counts."""
    return heavy_hitters(staged_tx, "account_id", support)


def sample_by_status(staged_tx: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable sample of exactly ceil(fraction * n) transactions per status."""
    return stratified_sample(staged_tx, "status", "transaction_id", fraction, seed)


# The expected rows as DuckDB SQL: the exact numbers the estimates approximate.
EXACT_DAILY_DISTINCT_CUSTOMERS_SQL = """
SELECT CAST(transaction_date AS DATE) AS day, CAST(count(DISTINCT customer_id) AS DOUBLE) AS est_customers
FROM transactions WHERE status = 'SUCCESS' AND customer_id IS NOT NULL GROUP BY 1
"""

EXACT_ACCOUNT_SHARES_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions WHERE account_id IS NOT NULL)
SELECT account_id, CAST(count(*) AS DOUBLE) AS est_count,
       count(*) / (SELECT count(*) FROM t) AS share
FROM t GROUP BY account_id
"""

STRATUM_SIZES_SQL = """
SELECT status, count(*) AS n, CAST(ceil(count(*) * 0.01) AS BIGINT) AS sample_size
FROM (SELECT DISTINCT * FROM transactions) GROUP BY status
"""
