"""Which customers are about to fall silent: the chance of no transaction in the coming quarter.

The model learns from the quarter before the cut-off day: what a customer did
before that quarter, and whether they fell silent in it.  It then scores what
the customer did before the cut-off.  Nothing dated on or after the cut-off is read.

Activity is measured in active days, put into buckets whose width doubles.  The
training rows are counts per combination of buckets, a table whose size does not grow with
the customers, so all customers take part and equal inputs give equal probabilities.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerflow.functions import columns as C

QUARTER = 92
FEATURES = ("silent_days", "days_in_quarter", "days_in_year", "days_known")


def _bucket(n: Column) -> Column:
    """Half steps of the binary logarithm: 0, 1, 2, 3, 4, ... for ever longer spans."""
    return F.floor(2 * F.log2(n + 1)).cast("int")


def _activity(before: _dt.date, prefix: str) -> list[Column]:
    """A customer's bucketed activity up to the day ``before``."""
    age = F.datediff(F.lit(before), F.col("day"))
    past = F.when(age > 0, age)
    values = (F.min(past), F.count_if(age.between(1, QUARTER)), F.count_if(age.between(1, 365)),
              F.max(past))
    return [_bucket(v).alias(prefix + name) for v, name in zip(values, FEATURES, strict=True)]


def lapse_risk(transactions: DataFrame, cutoff: _dt.date) -> DataFrame:
    """(customer_id, lapse_probability) of every customer with a transaction before ``cutoff``.

    Repeated rows change nothing.  Without a customer old enough to learn from, the
    probability is 0.5 for all.  The session needs a checkpoint folder.
    """
    start = cutoff - _dt.timedelta(days=QUARTER)
    days = (transactions.select("customer_id", C.parse_date(
                "transaction_date", what="transactions.transaction_date").alias("day"))
            .filter(F.col("customer_id").isNotNull() & (F.col("day") < F.lit(cutoff))).distinct())
    customers = days.groupBy("customer_id").agg(
        *_activity(start, "then_"), *_activity(cutoff, "now_"),
        (F.max("day") < F.lit(start)).cast("double").alias("lapsed")).checkpoint()
    past = [F.col("then_" + n).alias(n) for n in FEATURES]
    known = (customers.filter(F.col("then_silent_days").isNotNull()).select(*past, "lapsed")
             .groupBy(*FEATURES, "lapsed").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    # One partition in a fixed order: sums of floating-point numbers then repeat exactly.
    known = known.coalesce(1).sortWithinPartitions(*FEATURES, "lapsed")
    if known.isEmpty():
        return customers.select("customer_id", F.lit(0.5).alias("lapse_probability"))
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(labelCol="lapsed", weightCol="weight", regParam=0.001).fit(
        vector.transform(known))
    now = customers.select("customer_id", *[F.col("now_" + n).alias(n) for n in FEATURES])
    return model.transform(vector.transform(now)).select(
        "customer_id", vector_to_array("probability")[1].alias("lapse_probability"))
