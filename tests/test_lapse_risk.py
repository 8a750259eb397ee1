"""The lapse model ranks customers well and never looks past the cut-off day."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tellerflow import jobs
from tellerflow import schemas as S
from tellerflow.plans.lapse_risk import lapse_risk
from tellerflow.sources.feeds import read_feed

CUTOFF = dt.date(2025, 10, 1)


def test_ranking_of_what_then_happened(spark, data_root):
    folder = f"{data_root.rstrip('/')}/sf0.1"
    later = (read_feed(spark, folder, S.TRANSACTIONS).filter("transaction_date >= '2025-10-01'")
             .select("customer_id", F.lit(0.0).alias("lapsed")).distinct())
    got = jobs.customer_lapse_risk(spark, folder).join(later, "customer_id", "left") \
        .fillna(1.0, ["lapsed"])
    auc = BinaryClassificationEvaluator(rawPredictionCol="lapse_probability", labelCol="lapsed")
    assert auc.evaluate(got) >= 0.7


def test_later_rows_copies_and_order_change_nothing(spark, sf0001):
    tx = read_feed(spark, sf0001, S.TRANSACTIONS)
    base = {tuple(r) for r in lapse_risk(tx, CUTOFF).collect()}
    changed = (tx.filter("transaction_date < '2025-10-01'").unionByName(tx.limit(50))
               .repartition(5, "amount"))
    assert {tuple(r) for r in lapse_risk(changed, CUTOFF).collect()} == base
    assert all(0 <= p <= 1 for _, p in base)


def test_only_new_customers_and_no_customers(spark):
    tx = spark.createDataFrame([(1, "2025-09-30"), (None, "2025-09-30"), (2, "2025-10-01")],
                               "customer_id long, transaction_date string")
    assert [tuple(r) for r in lapse_risk(tx, CUTOFF).collect()] == [(1, 0.5)]
    assert lapse_risk(tx.limit(0), CUTOFF).count() == 0
