"""Star-schema builds: five dimensions and the fraud-enriched transaction fact.

Each build is a pure ``DataFrame -> DataFrame`` function over a staged table
(one row per key).  Text limits, decimal precision and date parsing are part
of the column expressions, so writing a table fails on a value the warehouse
schema cannot hold.  Relations between tables are checked by
``tellerflow.plans.load`` after the tables are written.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerflow import schemas as S
from tellerflow.functions import columns as C
from tellerflow.operators.keys import stage_by_key
from tellerflow.sources.feeds import LazyTables


def _text(spec: S.TableSpec, name: str, expr: Column | None = None,
          strict: bool = True) -> Column:
    e = F.col(name) if expr is None else expr
    limit = spec.lengths.get(name)
    if strict and limit is not None:
        e = C.conform_text(e, limit, f"{spec.name}.{name}")
    return e.alias(name)


def _money(c: str, p: int, s: int, what: str, strict: bool) -> Column:
    if strict:
        return C.conform_decimal(c, p, s, what).alias(c)
    return F.col(c).cast(f"decimal({p},{s})").alias(c)


def dim_branches(stg: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Branch dimension: opening date, active flag and age in whole years."""
    spec = S.DIM_BRANCHES
    open_date = C.parse_date("open_date", what="branches.open_date")
    return stg.select(
        F.col("branch_id"),
        *[_text(spec, c) for c in ("branch_code", "branch_name", "city", "province",
                                   "region", "branch_type")],
        open_date.alias("open_date"),
        C.text_to_bool("is_active").alias("is_active"),
        C.whole_years(open_date, C.as_of_date(as_of)).alias("branch_age_years"),
    )


def dim_channels(stg: DataFrame) -> DataFrame:
    """Channel dimension: upper-cased category (untrimmed) and digital flag."""
    spec = S.DIM_CHANNELS
    return stg.select(
        F.col("channel_id"),
        _text(spec, "channel_code"),
        _text(spec, "channel_name"),
        _text(spec, "channel_category", F.upper("channel_category")),
        C.text_to_bool("is_digital").alias("is_digital"),
        _text(spec, "description"),
    )


def dim_date(stg: DataFrame) -> DataFrame:
    """Date dimension: parsed date and flags, business-day flag, month label."""
    spec = S.DIM_DATE
    full_date = C.parse_date("full_date", what="calendar.full_date")
    return stg.select(
        F.col("date_id"),
        full_date.alias("full_date"),
        "year", "quarter", "month",
        _text(spec, "month_name"),
        "week_of_year", "day_of_month", "day_of_week",
        _text(spec, "day_name"),
        C.text_to_bool("is_weekend").alias("is_weekend"),
        C.text_to_bool("is_holiday").alias("is_holiday"),
        (F.lower("is_weekend").eqNullSafe("false")
         & F.lower("is_holiday").eqNullSafe("false")).alias("is_business_day"),
        _text(spec, "month_year_label", C.month_label(full_date)),
    )


def dim_customers(stg: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Customer dimension: dates, active flag, age, credit and salary segments."""
    spec = S.DIM_CUSTOMERS
    birth = C.parse_date("birth_date", what="customers.birth_date")
    return stg.select(
        F.col("customer_id"),
        *[_text(spec, c) for c in ("customer_code", "full_name", "gender")],
        birth.alias("birth_date"),
        *[_text(spec, c) for c in ("email", "phone", "segment", "job_segment",
                                   "city", "province")],
        C.parse_date("registration_date", what="customers.registration_date")
        .alias("registration_date"),
        F.col("branch_id"),
        C.text_to_bool("is_active").alias("is_active"),
        F.col("credit_score"),
        C.conform_decimal("estimated_salary", 15, 2, "customers.estimated_salary")
        .alias("estimated_salary"),
        C.whole_years(birth, C.as_of_date(as_of)).alias("age"),
        C.bucketize("credit_score", C.CREDIT_SCORE_SEGMENTS).alias("credit_score_segment"),
        # Segments use the staged (unrounded) salary.
        C.bucketize("estimated_salary", C.SALARY_SEGMENTS).alias("salary_segment"),
    )


def dim_accounts(stg: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Account dimension: dates, closed flag, age and tenure segment."""
    spec = S.DIM_ACCOUNTS
    open_date = C.parse_date("open_date", what="accounts.open_date")
    close_date = C.parse_date(C.blank_to_null("close_date"), what="accounts.close_date")
    age = C.whole_years(open_date, F.coalesce(close_date, C.as_of_date(as_of)))
    return stg.select(
        F.col("account_id"),
        *[_text(spec, c) for c in ("account_no", "account_type", "product_name", "currency")],
        open_date.alias("open_date"),
        close_date.alias("close_date"),
        _text(spec, "status"),
        C.conform_decimal("interest_rate", 5, 2, "accounts.interest_rate").alias("interest_rate"),
        F.col("customer_id"),
        F.col("branch_id"),
        C.flag_equals("status", "CLOSED").alias("is_closed"),
        age.alias("account_age_years"),
        C.bucketize(age, C.TENURE_SEGMENTS).alias("tenure_segment"),
    )


def fact_transaction(stg_tx: DataFrame, stg_labels: DataFrame, strict: bool = True) -> DataFrame:
    """Transaction fact: labels attached, times parsed, keys and segments derived.

    A left join keeps every transaction; labels whose transaction never
    arrived vanish.  Both inputs are unique by transaction_id.  ``strict``
    adds the warehouse's text-length and precision checks (used when the
    table is written); without it the same values are computed with plain
    casts, so filters reach the scan.  The status is upper-cased, as reports compare it exactly.
    """
    spec = S.FACT_TRANSACTION
    labels = stg_labels.select(
        "transaction_id",
        F.col("is_fraud").alias("_label_is_fraud"),
        "fraud_type", "fraud_score",
    )
    j = stg_tx.join(labels, on="transaction_id", how="left").select(
        "*",
        C.parse_date("transaction_date", what="transactions.transaction_date").alias("_day"),
        C.parse_timestamp("transaction_at", what="transactions.transaction_at").alias("_ts"))
    day, ts = F.col("_day"), F.col("_ts")

    def money(c):
        return _money(c, 15, 2, f"transactions.{c}", strict)

    def text(c, expr=None):
        return _text(spec, c, expr, strict)

    return j.select(
        F.col("transaction_id"),
        text("transaction_code"),
        "account_id", "customer_id", "branch_id", "channel_id",
        C.date_key(day).alias("date_id"),
        ts.alias("transaction_at"),
        text("transaction_type", F.upper("transaction_type")),
        money("amount"), money("balance_before"), money("balance_after"),
        text("status", F.upper("status")),
        text("reference_no"),
        C.text_to_bool("_label_is_fraud").alias("is_fraud"),
        text("fraud_type"),
        _money("fraud_score", 6, 4, "fraud_labels.fraud_score", strict),
        F.hour(ts).cast("short").alias("transaction_hour"),
        C.is_weekend(day).alias("is_weekend_transaction"),
        # The segment reads the staged amount, before rounding to cents.
        C.bucketize("amount", C.AMOUNT_SEGMENTS).alias("amount_segment"),
        C.flag_equals("status", "SUCCESS").alias("is_success"),
    )


# Columns that most reports filter or group by.
FILTERED = {"transactions": ("status", "transaction_date")}


def staged(feeds, spec: S.FeedSpec, strict: bool = True) -> DataFrame:
    """A feed as its staging table holds it: one row per key, repeats once.

    ``strict`` enforces the key gate (NULL or conflicting keys fail the job).
    Without it rows are grouped by their key, relying on the delivery's
    promise that rows sharing a key are copies.  Columns that a report does
    not read then leave the plan, so neither the scan nor the shuffle carries
    them; filters on ``FILTERED`` columns, grouped as well, reach the scan.
    """
    if strict:
        return stage_by_key(feeds[spec.feed], spec.key, spec.staging)
    feed = feeds[spec.feed]
    keys = [*spec.key, *FILTERED.get(spec.feed, ())]
    rest = [F.max(c).alias(c) for c in feed.columns if c not in keys]
    return feed.groupBy(*keys).agg(*rest).select(*feed.columns)


def star_schema(feeds, as_of: _dt.date | str | None = None, strict: bool = True):
    """All six warehouse tables over raw feeds; each is planned when first used.

    ``strict=False`` is the read path for analytics over deliveries whose
    keys are known to be clean (see ``staged``); loads always build strictly.
    """
    def st(spec):
        return staged(feeds, spec, strict)

    def labels():
        if strict:
            return st(S.FRAUD_LABELS)
        # Labels are unique by transaction_id.  Grouping them by that key lets
        # Catalyst drop the fact's left join with labels from every plan that
        # reads no label column, so those reports never shuffle the fact for it.
        return feeds[S.FRAUD_LABELS.feed].dropDuplicates(list(S.FRAUD_LABELS.key))

    return LazyTables({
        "dim_branches": lambda: dim_branches(st(S.BRANCHES), as_of),
        "dim_channels": lambda: dim_channels(st(S.CHANNELS)),
        "dim_date": lambda: dim_date(st(S.CALENDAR)),
        "dim_customers": lambda: dim_customers(st(S.CUSTOMERS), as_of),
        "dim_accounts": lambda: dim_accounts(st(S.ACCOUNTS), as_of),
        "fact_transaction": lambda: fact_transaction(st(S.TRANSACTIONS), labels(), strict),
    })


# The fact as headed CSV text: fixed forms for numbers, dates, times and flags.
EXPORT_FACT_CSV_SQL = """
SELECT CAST(transaction_id AS VARCHAR) AS transaction_id, transaction_code,
       CAST(account_id AS VARCHAR) AS account_id, CAST(customer_id AS VARCHAR) AS customer_id,
       CAST(branch_id AS VARCHAR) AS branch_id, CAST(channel_id AS VARCHAR) AS channel_id,
       CAST(date_id AS VARCHAR) AS date_id,
       strftime(transaction_at, '%Y-%m-%d %H:%M:%S') ||
         CASE WHEN microsecond(transaction_at) % 1000000 = 0 THEN ''
              ELSE '.' || rtrim(lpad(CAST(microsecond(transaction_at) % 1000000 AS VARCHAR), 6, '0'), '0')
         END AS transaction_at,
       transaction_type, CAST(amount AS VARCHAR) AS amount,
       CAST(balance_before AS VARCHAR) AS balance_before,
       CAST(balance_after AS VARCHAR) AS balance_after, status, reference_no,
       CASE WHEN is_fraud THEN 'True' ELSE 'False' END AS is_fraud, fraud_type,
       CAST(fraud_score AS VARCHAR) AS fraud_score,
       CAST(transaction_hour AS VARCHAR) AS transaction_hour,
       CASE WHEN is_weekend_transaction THEN 'True' ELSE 'False' END AS is_weekend_transaction,
       amount_segment, CASE WHEN is_success THEN 'True' ELSE 'False' END AS is_success
FROM fact_transaction
"""
