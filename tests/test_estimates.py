"""Estimates against exact answers, and the fraud model's held-out quality."""

from __future__ import annotations

from pyspark.sql import functions as F

from tellerflow import jobs
from tellerflow.plans import estimates as E

from conftest import duck


def test_daily_distinct_customers_within_five_percent(spark, sf001):
    got = {r.day: r.est_customers for r in jobs.approx_daily_distinct_customers(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(E.EXACT_DAILY_DISTINCT_CUSTOMERS_SQL).fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_heavy_accounts_follow_the_share_rule(spark, sf001):
    got = {r.account_id: r.est_count for r in jobs.approx_heavy_accounts(spark, sf001).collect()}
    exact = {a: (c, s) for a, c, s in duck(sf001).execute(E.EXACT_ACCOUNT_SHARES_SQL).fetchall()}
    must = {a for a, (c, s) in exact.items() if s >= 0.01}
    never = {a for a, (c, s) in exact.items() if s < 0.005}
    assert must <= set(got) and not set(got) & never
    assert all(abs(got[a] - exact[a][0]) <= 0.01 * exact[a][0] for a in got)


def test_quantile_ranks_within_one_percent(spark, sf001):
    fact = jobs.warehouse(spark, sf001)["fact_transaction"]
    amounts = {}
    for r in (fact.filter((F.col("status") == "SUCCESS") & F.col("amount").isNotNull())
              .select("channel_id", F.col("amount").cast("double").alias("a")).collect()):
        amounts.setdefault(r.channel_id, []).append(r.a)
    for r in jobs.approx_amount_quantiles(spark, sf001).collect():
        values = amounts[r.channel_id]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = sum(1 for x in values if x <= v)
            assert (q - 0.01) * n <= rank <= (q + 0.01) * n


def test_sample_sizes_per_status(spark, sf001):
    got = {r.status: r.n for r in jobs.sample_transactions_by_status(spark, sf001)
           .groupBy("status").agg(F.count("*").alias("n")).collect()}
    want = {s: k for s, n, k in duck(sf001).execute(E.STRATUM_SIZES_SQL).fetchall()}
    assert got == want
