"""Analytics over the star schema beyond the standard reports.

Same conventions as ``reports``: 'SUCCESS' and 'FAILED' are exact status
matches, values are exact decimal sums, the fact is pre-aggregated on its
foreign key before meeting a dimension that grows, and bounded dimensions are
broadcast after a size check.  Windows run only over results bounded by the
calendar or the branch list (days, weeks, months, branches per region).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerflow.functions import columns as C
from tellerflow.functions.columns import is_status
from tellerflow.operators.keys import bounded_broadcast, skew_aware_join
from tellerflow.plans.reports import branch_totals, successful

VALUE = "decimal(25,2)"


def _day(fact_date_id: str = "date_id"):
    return C.key_to_date(fact_date_id)


def period_growth(fact: DataFrame) -> DataFrame:
    """Weekly (ISO, Monday start) and monthly totals with growth on the prior period.

    The fact is aggregated once per day; weeks and months roll up from that
    small per-day table, and the previous period is looked up by its start.
    """
    per_day = (successful(fact).groupBy(_day().alias("day"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("v")))
    weeks = per_day.select(F.lit("week").alias("period"),
                           C.week_start("day").alias("period_start"), "n", "v")
    months = per_day.select(F.lit("month").alias("period"),
                            F.trunc("day", "month").alias("period_start"), "n", "v")
    totals = (weeks.unionByName(months)
              .groupBy("period", "period_start")
              .agg(F.sum("n").alias("tx_count"), F.sum("v").cast(VALUE).alias("tx_value")))
    w = Window.partitionBy("period").orderBy("period_start")
    expected_prev = F.when(F.col("period") == "week", F.date_sub("period_start", 7)) \
        .otherwise(F.add_months("period_start", -1))
    prev_start = F.lag("period_start").over(w)
    prev_val = F.lag("tx_value").over(w)
    out = totals.select(
        "period", "period_start", "tx_count", "tx_value",
        F.when(prev_start == expected_prev, prev_val).alias("prev_value"))
    growth = F.when(F.col("prev_value").isNotNull() & (F.col("prev_value") != 0),
                    (F.col("tx_value") - F.col("prev_value")).cast("double")
                    / F.col("prev_value").cast("double") * 100)
    return out.select("period", "period_start", "tx_count", "tx_value", "prev_value",
                      growth.alias("growth_pct"))


def branch_rank_in_region(fact: DataFrame, dim_branches: DataFrame) -> DataFrame:
    """Branch totals ranked within region by value (ties share a rank, NULL last)."""
    totals = branch_totals(fact, dim_branches)
    w = Window.partitionBy("region").orderBy(F.col("tx_value").desc_nulls_last())
    return totals.select("region", "branch_name", "tx_count", "tx_value",
                         F.rank().over(w).cast("int").alias("region_rank"))


def digital_share_weekly(fact: DataFrame, dim_channels: DataFrame) -> DataFrame:
    """Share of successful transactions through digital channels per ISO year and week."""
    channels = bounded_broadcast(dim_channels.select("channel_id", "is_digital"))
    day = _day()
    return (successful(fact).select("channel_id", day.alias("day"))
            .join(channels, "channel_id")
            .groupBy(C.iso_year("day").alias("iso_year"),
                     F.weekofyear("day").cast("int").alias("iso_week"))
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 F.count_if(F.col("is_digital")).alias("digital_count"))
            .withColumn("digital_share",
                        F.col("digital_count").cast("double") / F.col("tx_count")))


def customer_360(fact: DataFrame, dim_customers: DataFrame, dim_accounts: DataFrame) -> DataFrame:
    """One profile row per customer: accounts, successful and failed activity, fraud, times."""
    accts = (dim_accounts.groupBy("customer_id")
             .agg(F.count(F.lit(1)).alias("account_count"),
                  F.count_if(C.flag_equals("status", "ACTIVE")).alias("active_accounts")))
    ok = is_status("status", "SUCCESS")
    tx = (fact.groupBy("customer_id")
          .agg(F.count_if(ok).alias("tx_count"),
               F.sum(F.when(ok, F.col("amount"))).alias("tx_value"),
               F.count_if(is_status("status", "FAILED")).alias("failed_count"),
               F.count_if(F.col("is_fraud")).alias("fraud_count"),
               F.min("transaction_at").alias("first_tx_at"),
               F.max("transaction_at").alias("last_tx_at")))
    zero = F.lit(0).cast("long")
    return (dim_customers.select("customer_id", "full_name", "segment")
            .join(accts, "customer_id", "left")
            .join(tx, "customer_id", "left")
            .select("customer_id", "full_name", "segment",
                    F.coalesce("account_count", zero).alias("account_count"),
                    F.coalesce("active_accounts", zero).alias("active_accounts"),
                    F.coalesce("tx_count", zero).alias("tx_count"),
                    "tx_value",
                    F.coalesce("failed_count", zero).alias("failed_count"),
                    F.coalesce("fraud_count", zero).alias("fraud_count"),
                    "first_tx_at", "last_tx_at"))


def account_activity_summary(fact: DataFrame) -> DataFrame:
    """Per account: counts, successful value, channels used, first and last time.

    Rows are first summed per (account, channel), so the distinct channel
    count is a plain count of the second step and a hot account sends one
    partial row per channel and task through the shuffle.
    """
    ok = is_status("status", "SUCCESS")
    per_channel = (fact.filter(F.col("account_id").isNotNull())
                   .groupBy("account_id", "channel_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.count_if(ok).alias("ok_n"),
                        F.sum(F.when(ok, F.col("amount"))).alias("ok_v"),
                        F.min("transaction_at").alias("first_tx_at"),
                        F.max("transaction_at").alias("last_tx_at")))
    return (per_channel.groupBy("account_id")
            .agg(F.sum("n").alias("tx_count"),
                 F.sum("ok_n").alias("success_count"),
                 F.sum("ok_v").cast(VALUE).alias("success_value"),
                 F.count("channel_id").alias("channel_count"),
                 F.min("first_tx_at").alias("first_tx_at"),
                 F.max("last_tx_at").alias("last_tx_at")))


def inactive_account_activity(fact: DataFrame, dim_accounts: DataFrame,
                              broadcast_rows: int = 2_000_000) -> DataFrame:
    """Successful transactions on non-active accounts, or dated outside the account's life.

    Raw fact rows meet the account table here, so a hot account would load one
    join task; accounts are broadcast when proven to hold at most
    ``broadcast_rows`` rows, and otherwise join by shuffle with adaptive
    execution splitting skewed partitions.
    """
    accts = bounded_broadcast(dim_accounts.select("account_id",
                                                  F.col("status").alias("account_status"),
                                                  "open_date", "close_date"), broadcast_rows)
    day = F.col("transaction_day")
    reason = (F.when(~C.flag_equals("account_status", "ACTIVE"), "not_active")
              .when(F.col("close_date").isNotNull() & (F.col("close_date") < day), "after_close")
              .when(day < F.col("open_date"), "before_open"))
    return (successful(fact).select("transaction_id", "account_id",
                                    _day().alias("transaction_day"))
            .join(accts, "account_id")
            .select("transaction_id", "account_id", "account_status", "transaction_day",
                    reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def fraud_rate_by_channel(fact: DataFrame, dim_channels: DataFrame) -> DataFrame:
    """Confirmed-fraud count and rate per channel over all transactions."""
    channels = bounded_broadcast(dim_channels.select("channel_id", "channel_name"))
    return (fact.select("channel_id", "is_fraud").join(channels, "channel_id")
            .groupBy("channel_id", "channel_name")
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 F.count_if(F.col("is_fraud")).alias("fraud_count"))
            .withColumn("fraud_rate", F.col("fraud_count").cast("double") / F.col("tx_count")))


def fraud_by_type_segment(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Confirmed fraud count and value per fraud type and customer segment."""
    per_customer = (fact.filter(F.col("is_fraud"))
                    .groupBy("customer_id", "fraud_type")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("v")))
    return (per_customer.join(dim_customers.select("customer_id", "segment"), "customer_id")
            .groupBy("fraud_type", "segment")
            .agg(F.sum("n").alias("fraud_count"), F.sum("v").cast(VALUE).alias("fraud_value")))


def hourly_profile(fact: DataFrame) -> DataFrame:
    """Successful count and value by ISO weekday and hour of day."""
    return (successful(fact)
            .groupBy(C.iso_weekday(F.to_date("transaction_at")).alias("weekday"),
                     F.col("transaction_hour").alias("hour"))
            .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("amount").alias("tx_value")))


def amount_segment_mix(fact: DataFrame) -> DataFrame:
    """Monthly successful count and value per amount segment."""
    day = _day()
    return (successful(fact)
            .groupBy(F.year(day).alias("year"), F.month(day).alias("month"), "amount_segment")
            .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("amount").alias("tx_value")))


def failure_rate_by_channel(fact: DataFrame, dim_channels: DataFrame) -> DataFrame:
    """Failed and pending share of transactions per channel and hour."""
    channels = bounded_broadcast(dim_channels.select("channel_id", "channel_name"))
    return (fact.select("channel_id", "transaction_hour", "status").join(channels, "channel_id")
            .groupBy("channel_name", "transaction_hour")
            .agg(F.count(F.lit(1)).alias("tx_count"),
                 F.count_if(is_status("status", "FAILED")).alias("failed_count"),
                 F.count_if(is_status("status", "PENDING")).alias("pending_count"))
            .withColumn("failure_rate", F.col("failed_count").cast("double") / F.col("tx_count")))


def holiday_vs_business_day(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Successful activity on holidays, weekends and business days, per day of each kind."""
    kind = (F.when(F.col("is_holiday"), "holiday").when(F.col("is_weekend"), "weekend")
            .otherwise("business_day"))
    per_day = (successful(fact).groupBy("date_id")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("v")))
    days = dim_date.select("date_id", kind.alias("day_kind"))
    return (days.join(per_day, "date_id", "left")
            .groupBy("day_kind")
            .agg(F.count(F.lit(1)).alias("day_count"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("tx_count"),
                 F.sum("v").cast(VALUE).alias("tx_value"))
            .withColumn("avg_per_day", F.col("tx_value").cast("double") / F.col("day_count")))


def product_yearly_pivot(fact: DataFrame, dim_accounts: DataFrame,
                         years: tuple[int, ...] = (2023, 2024, 2025)) -> DataFrame:
    """Successful value per product with one column per year."""
    per_account = (successful(fact)
                   .groupBy("account_id", F.year(_day()).alias("year"))
                   .agg(F.sum("amount").alias("v")))
    joined = per_account.join(dim_accounts.select("account_id", "product_name"), "account_id")
    return joined.groupBy("product_name").agg(
        *[F.sum(F.when(F.col("year") == y, F.col("v"))).cast(VALUE).alias(f"value_{y}")
          for y in years])


def registration_cohorts(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per registration year: customers, how many transacted successfully, their value."""
    per_customer = (successful(fact).groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("v")))
    return (dim_customers.select("customer_id",
                                 F.year("registration_date").alias("cohort_year"))
            .join(per_customer, "customer_id", "left")
            .groupBy("cohort_year")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("n") > 0).alias("active_customers"),
                 F.sum("v").cast(VALUE).alias("tx_value")))


def daily_running_totals(fact: DataFrame) -> DataFrame:
    """Per day: successful value, running total, and trailing seven-day value."""
    per_day = (successful(fact).groupBy(_day().alias("day"))
               .agg(F.coalesce(F.sum("amount"), F.lit(0).cast(VALUE)).alias("day_value")))
    day_no = F.datediff("day", F.lit("1970-01-01").cast("date"))
    # One row per calendar day: a window over the whole result stays small.
    ordered = Window.orderBy("day")
    trailing = Window.orderBy(day_no).rangeBetween(-6, 0)
    return per_day.select(
        "day", F.col("day_value").cast(VALUE).alias("day_value"),
        F.sum("day_value").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
        .cast(VALUE).alias("running_value"),
        F.sum("day_value").over(trailing).cast(VALUE).alias("trailing_7d_value"))


def region_channel_rollup(fact: DataFrame, dim_branches: DataFrame,
                          dim_channels: DataFrame) -> DataFrame:
    """Successful count and value by region and channel, region subtotals, grand total."""
    branches = bounded_broadcast(dim_branches.select("branch_id", "region"))
    channels = bounded_broadcast(dim_channels.select("channel_id", "channel_name"))
    rolled = (successful(fact).select("branch_id", "channel_id", "amount")
              .join(branches, "branch_id").join(channels, "channel_id")
              .rollup("region", "channel_name")
              .agg(F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("tx_count"),
                   F.sum("amount").alias("tx_value")))
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "region", "channel_name",
                         "tx_count", F.col("tx_value").cast(VALUE).alias("tx_value"))


def currency_exposure(fact: DataFrame, dim_accounts: DataFrame) -> DataFrame:
    """Monthly successful value per account currency, without conversion."""
    day = _day()
    per_account = (successful(fact)
                   .groupBy("account_id", F.year(day).alias("year"), F.month(day).alias("month"))
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("v")))
    return (per_account.join(dim_accounts.select("account_id", "currency"), "account_id")
            .groupBy("year", "month", "currency")
            .agg(F.sum("n").alias("tx_count"), F.sum("v").cast(VALUE).alias("tx_value")))


def customer_account_mix(dim_customers: DataFrame, dim_accounts: DataFrame) -> DataFrame:
    """Customers per combination of savings, current and term-deposit accounts."""
    def has(t):
        return F.max(F.col("account_type").eqNullSafe(t))

    per_customer = (dim_accounts.groupBy("customer_id")
                    .agg(has("TABUNGAN").alias("s"), has("GIRO").alias("c"),
                         has("DEPOSITO").alias("d"), F.count(F.lit(1)).alias("n")))
    f = F.lit(False)
    return (dim_customers.select("customer_id").join(per_customer, "customer_id", "left")
            .groupBy(F.coalesce("s", f).alias("has_savings"),
                     F.coalesce("c", f).alias("has_current"),
                     F.coalesce("d", f).alias("has_deposit"))
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("accounts")))


def unusual_amount_alerts(fact: DataFrame, min_rows: int = 10, sigmas: float = 3.0,
                          hot_rows: int = 1_000_000) -> DataFrame:
    """Successful transactions more than ``sigmas`` population deviations above the account mean.

    Statistics are a partial aggregation per account.  Joining them back to
    the rows splits hot accounts off (``skew_aware_join``): accounts with
    more than ``hot_rows`` rows join map-side through a broadcast of their
    statistics, the rest by shuffle.
    """
    rows = (successful(fact)
            .filter(F.col("account_id").isNotNull() & F.col("amount").isNotNull())
            .select("transaction_id", "account_id", "amount"))
    x = F.col("amount").cast("double")
    stats = (rows.groupBy("account_id")
             .agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("account_mean"),
                  F.stddev_pop(x).alias("account_stddev"))
             .filter(F.col("n") >= min_rows))
    return (skew_aware_join(rows, stats, "account_id", "n", hot_rows)
            .filter(x > F.col("account_mean") + sigmas * F.col("account_stddev"))
            .select("transaction_id", "account_id", "amount", "account_mean", "account_stddev"))


# The expected rows as DuckDB SQL over the warehouse tables.
_OK = "f.status = 'SUCCESS'"
_DAY = "CAST(strptime(CAST(f.date_id AS VARCHAR), '%Y%m%d') AS DATE)"

PERIOD_GROWTH_SQL = f"""
WITH ok AS (SELECT {_DAY} AS day, f.amount FROM fact_transaction f WHERE {_OK}),
totals AS (
  SELECT 'week' AS period, CAST(date_trunc('week', day) AS DATE) AS period_start,
         count(*) AS tx_count, CAST(sum(amount) AS DECIMAL(25,2)) AS tx_value
  FROM ok GROUP BY 2
  UNION ALL
  SELECT 'month', CAST(date_trunc('month', day) AS DATE), count(*),
         CAST(sum(amount) AS DECIMAL(25,2))
  FROM ok GROUP BY 2)
SELECT t.period, t.period_start, t.tx_count, t.tx_value, p.tx_value AS prev_value,
       CASE WHEN p.tx_value IS NULL OR p.tx_value = 0 THEN NULL
            ELSE CAST(t.tx_value - p.tx_value AS DOUBLE) / CAST(p.tx_value AS DOUBLE) * 100 END
         AS growth_pct
FROM totals t LEFT JOIN totals p
  ON p.period = t.period
 AND p.period_start = CASE WHEN t.period = 'week' THEN CAST(t.period_start - INTERVAL 7 DAY AS DATE)
                           ELSE CAST(t.period_start - INTERVAL 1 MONTH AS DATE) END
"""

BRANCH_RANK_IN_REGION_SQL = f"""
WITH t AS (SELECT b.region, b.branch_name, count(*) AS tx_count,
             CAST(sum(f.amount) AS DECIMAL(25,2)) AS tx_value
      FROM fact_transaction f JOIN dim_branches b ON f.branch_id = b.branch_id
      WHERE {_OK} GROUP BY b.region, b.branch_name)
SELECT region, branch_name, tx_count, tx_value,
       CAST(rank() OVER (PARTITION BY region ORDER BY tx_value DESC NULLS LAST) AS INTEGER)
         AS region_rank
FROM t
"""

DIGITAL_SHARE_WEEKLY_SQL = f"""
SELECT CAST(isoyear({_DAY}) AS INTEGER) AS iso_year, CAST(weekofyear({_DAY}) AS INTEGER) AS iso_week,
       count(*) AS tx_count, count(*) FILTER (WHERE ch.is_digital) AS digital_count,
       CAST(count(*) FILTER (WHERE ch.is_digital) AS DOUBLE) / count(*) AS digital_share
FROM fact_transaction f JOIN dim_channels ch ON f.channel_id = ch.channel_id
WHERE {_OK} GROUP BY 1, 2
"""

CUSTOMER_360_SQL = """
WITH a AS (SELECT customer_id, count(*) AS account_count,
             count(*) FILTER (WHERE upper(status) = 'ACTIVE') AS active_accounts
      FROM dim_accounts GROUP BY customer_id),
t AS (SELECT customer_id, count(*) FILTER (WHERE status = 'SUCCESS') AS tx_count,
             CAST(sum(amount) FILTER (WHERE status = 'SUCCESS') AS DECIMAL(25,2)) AS tx_value,
             count(*) FILTER (WHERE status = 'FAILED') AS failed_count,
             count(*) FILTER (WHERE is_fraud) AS fraud_count,
             min(transaction_at) AS first_tx_at, max(transaction_at) AS last_tx_at
      FROM fact_transaction GROUP BY customer_id)
SELECT c.customer_id, c.full_name, c.segment, coalesce(a.account_count, 0) AS account_count,
       coalesce(a.active_accounts, 0) AS active_accounts, coalesce(t.tx_count, 0) AS tx_count,
       t.tx_value, coalesce(t.failed_count, 0) AS failed_count,
       coalesce(t.fraud_count, 0) AS fraud_count, t.first_tx_at, t.last_tx_at
FROM dim_customers c LEFT JOIN a USING (customer_id) LEFT JOIN t USING (customer_id)
"""

ACCOUNT_ACTIVITY_SUMMARY_SQL = """
SELECT account_id, count(*) AS tx_count,
       count(*) FILTER (WHERE status = 'SUCCESS') AS success_count,
       CAST(sum(amount) FILTER (WHERE status = 'SUCCESS') AS DECIMAL(25,2)) AS success_value,
       count(DISTINCT channel_id) AS channel_count,
       min(transaction_at) AS first_tx_at, max(transaction_at) AS last_tx_at
FROM fact_transaction WHERE account_id IS NOT NULL GROUP BY account_id
"""

INACTIVE_ACCOUNT_ACTIVITY_SQL = f"""
WITH j AS (SELECT f.transaction_id, f.account_id, a.status AS account_status,
             {_DAY} AS transaction_day, a.open_date, a.close_date
      FROM fact_transaction f JOIN dim_accounts a ON f.account_id = a.account_id
      WHERE {_OK}),
r AS (SELECT *, CASE WHEN upper(account_status) IS DISTINCT FROM 'ACTIVE' THEN 'not_active'
                     WHEN close_date IS NOT NULL AND close_date < transaction_day THEN 'after_close'
                     WHEN transaction_day < open_date THEN 'before_open' END AS reason
      FROM j)
SELECT transaction_id, account_id, account_status, transaction_day, reason
FROM r WHERE reason IS NOT NULL
"""

FRAUD_RATE_BY_CHANNEL_SQL = """
SELECT ch.channel_id, ch.channel_name, count(*) AS tx_count,
       count(*) FILTER (WHERE f.is_fraud) AS fraud_count,
       CAST(count(*) FILTER (WHERE f.is_fraud) AS DOUBLE) / count(*) AS fraud_rate
FROM fact_transaction f JOIN dim_channels ch ON f.channel_id = ch.channel_id
GROUP BY ch.channel_id, ch.channel_name
"""

FRAUD_BY_TYPE_SEGMENT_SQL = """
SELECT f.fraud_type, c.segment, count(*) AS fraud_count,
       CAST(sum(f.amount) AS DECIMAL(25,2)) AS fraud_value
FROM fact_transaction f JOIN dim_customers c ON f.customer_id = c.customer_id
WHERE f.is_fraud GROUP BY f.fraud_type, c.segment
"""

HOURLY_PROFILE_SQL = f"""
SELECT CAST(isodow(f.transaction_at) AS INTEGER) AS weekday, f.transaction_hour AS hour,
       count(*) AS tx_count, CAST(sum(f.amount) AS DECIMAL(25,2)) AS tx_value
FROM fact_transaction f WHERE {_OK} GROUP BY 1, 2
"""

AMOUNT_SEGMENT_MIX_SQL = f"""
SELECT CAST(year({_DAY}) AS INTEGER) AS year, CAST(month({_DAY}) AS INTEGER) AS month,
       f.amount_segment, count(*) AS tx_count, CAST(sum(f.amount) AS DECIMAL(25,2)) AS tx_value
FROM fact_transaction f WHERE {_OK} GROUP BY 1, 2, 3
"""

FAILURE_RATE_BY_CHANNEL_SQL = """
SELECT ch.channel_name, f.transaction_hour, count(*) AS tx_count,
       count(*) FILTER (WHERE f.status = 'FAILED') AS failed_count,
       count(*) FILTER (WHERE f.status = 'PENDING') AS pending_count,
       CAST(count(*) FILTER (WHERE f.status = 'FAILED') AS DOUBLE) / count(*) AS failure_rate
FROM fact_transaction f JOIN dim_channels ch ON f.channel_id = ch.channel_id
GROUP BY ch.channel_name, f.transaction_hour
"""

HOLIDAY_VS_BUSINESS_DAY_SQL = f"""
WITH per_day AS (SELECT date_id, count(*) AS n, sum(amount) AS v FROM fact_transaction f
            WHERE {_OK} GROUP BY date_id),
kinds AS (SELECT date_id, CASE WHEN is_holiday THEN 'holiday' WHEN is_weekend THEN 'weekend'
                               ELSE 'business_day' END AS day_kind FROM dim_date)
SELECT day_kind, count(*) AS day_count, CAST(coalesce(sum(n), 0) AS BIGINT) AS tx_count,
       CAST(sum(v) AS DECIMAL(25,2)) AS tx_value,
       CAST(CAST(sum(v) AS DECIMAL(25,2)) AS DOUBLE) / count(*) AS avg_per_day
FROM kinds LEFT JOIN per_day USING (date_id) GROUP BY day_kind
"""

PRODUCT_YEARLY_PIVOT_SQL = f"""
SELECT a.product_name,
       CAST(sum(f.amount) FILTER (WHERE year({_DAY}) = 2023) AS DECIMAL(25,2)) AS value_2023,
       CAST(sum(f.amount) FILTER (WHERE year({_DAY}) = 2024) AS DECIMAL(25,2)) AS value_2024,
       CAST(sum(f.amount) FILTER (WHERE year({_DAY}) = 2025) AS DECIMAL(25,2)) AS value_2025
FROM fact_transaction f JOIN dim_accounts a ON f.account_id = a.account_id
WHERE {_OK} GROUP BY a.product_name
"""

REGISTRATION_COHORTS_SQL = f"""
WITH t AS (SELECT customer_id, count(*) AS n, sum(amount) AS v FROM fact_transaction f
      WHERE {_OK} GROUP BY customer_id)
SELECT CAST(year(c.registration_date) AS INTEGER) AS cohort_year, count(*) AS customers,
       count(*) FILTER (WHERE t.n > 0) AS active_customers,
       CAST(sum(t.v) AS DECIMAL(25,2)) AS tx_value
FROM dim_customers c LEFT JOIN t USING (customer_id) GROUP BY 1
"""

DAILY_RUNNING_TOTALS_SQL = f"""
WITH d AS (SELECT {_DAY} AS day, CAST(coalesce(sum(f.amount), 0) AS DECIMAL(25,2)) AS day_value
      FROM fact_transaction f WHERE {_OK} GROUP BY 1)
SELECT day, day_value,
       CAST(sum(day_value) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(25,2)) AS running_value,
       CAST(sum(day_value) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
            AS DECIMAL(25,2)) AS trailing_7d_value
FROM d
"""

REGION_CHANNEL_ROLLUP_SQL = f"""
SELECT CAST(CASE grouping(b.region, ch.channel_name) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END
            AS INTEGER) AS level,
       b.region, ch.channel_name, count(*) AS tx_count,
       CAST(sum(f.amount) AS DECIMAL(25,2)) AS tx_value
FROM fact_transaction f JOIN dim_branches b ON f.branch_id = b.branch_id
JOIN dim_channels ch ON f.channel_id = ch.channel_id
WHERE {_OK}
GROUP BY ROLLUP (b.region, ch.channel_name)
"""

CURRENCY_EXPOSURE_SQL = f"""
SELECT CAST(year({_DAY}) AS INTEGER) AS year, CAST(month({_DAY}) AS INTEGER) AS month,
       a.currency, count(*) AS tx_count, CAST(sum(f.amount) AS DECIMAL(25,2)) AS tx_value
FROM fact_transaction f JOIN dim_accounts a ON f.account_id = a.account_id
WHERE {_OK} GROUP BY 1, 2, 3
"""

CUSTOMER_ACCOUNT_MIX_SQL = """
WITH p AS (SELECT customer_id, bool_or(account_type = 'TABUNGAN') AS s,
             bool_or(account_type = 'GIRO') AS c, bool_or(account_type = 'DEPOSITO') AS d,
             count(*) AS n
      FROM dim_accounts GROUP BY customer_id)
SELECT coalesce(p.s, false) AS has_savings, coalesce(p.c, false) AS has_current,
       coalesce(p.d, false) AS has_deposit, count(*) AS customer_count,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS accounts
FROM dim_customers c LEFT JOIN p USING (customer_id) GROUP BY 1, 2, 3
"""

UNUSUAL_AMOUNT_ALERTS_SQL = f"""
WITH r AS (SELECT transaction_id, account_id, amount FROM fact_transaction f
      WHERE {_OK} AND account_id IS NOT NULL AND amount IS NOT NULL),
s AS (SELECT account_id, avg(CAST(amount AS DOUBLE)) AS account_mean,
             stddev_pop(CAST(amount AS DOUBLE)) AS account_stddev
      FROM r GROUP BY account_id HAVING count(*) >= 10)
SELECT r.transaction_id, r.account_id, r.amount, s.account_mean, s.account_stddev
FROM r JOIN s USING (account_id)
WHERE CAST(r.amount AS DOUBLE) > s.account_mean + 3 * s.account_stddev
"""
