"""Customer versions over time, kept from successive deliveries of the customers feed.

Staging keeps a customer's latest row only.  The history keeps every version
with the dates between which it was valid, so that a report can use what was
known on the day of a transaction.  A customer has at most one row per delivery,
so the windows over a customer stay small however many customers there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerflow import schemas as S
from tellerflow.functions import columns as C
from tellerflow.operators.keys import stage_by_key
from tellerflow.plans.updates import last_applied, state_name
from tellerflow.sources import store

_VERSION = ("version", "valid_from", "valid_to", "is_current")


def clean_segment(segment: str | Column) -> Column:
    """The segment without any Unicode white space, upper-cased; NULL when nothing is left."""
    text = F.upper(F.regexp_replace(C.col(segment), r"(?U)\s+", ""))
    return F.when(text != "", text)


def first_versions(customers: DataFrame) -> DataFrame:
    """Version 1 of every customer known before the first delivery, valid since ever."""
    return customers.select("customer_id", F.lit(1).alias("version"),
                            F.lit(None).cast("date").alias("valid_from"),
                            F.lit(None).cast("date").alias("valid_to"),
                            F.lit(True).alias("is_current"),
                            *[c for c in customers.columns if c != "customer_id"])


def add_deliveries(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The history after ``deliveries``, which hold one row per customer and delivery.

    A row that differs from the customer's version before it, NULL being equal
    to NULL, closes that version and opens the next.  Equal rows change nothing.
    """
    state = [c for c in history.columns if c not in ("customer_id", *_VERSION)]
    known = history.filter("is_current").select(
        "customer_id", F.lit(None).cast("int").alias("delivery_no"), "version", "valid_from", *state)
    new = deliveries.select(
        "customer_id", "delivery_no", F.lit(None).cast("int").alias("version"),
        C.parse_date("delivered_on", what="customer_deliveries.delivered_on").alias("valid_from"),
        *state)
    by_delivery = Window.partitionBy("customer_id").orderBy(F.col("delivery_no").asc_nulls_first())
    row = F.struct(*state)
    opened = (known.unionByName(new).withColumn("_before", F.lag(row).over(by_delivery))
              .filter(F.col("_before").isNull() | ~row.eqNullSafe(F.col("_before"))))
    follows = F.lead("valid_from").over(by_delivery)
    versions = opened.select(
        "customer_id",
        (F.coalesce(F.first("version").over(by_delivery), F.lit(1))
         + F.row_number().over(by_delivery) - 1).cast("int").alias("version"),
        "valid_from", follows.alias("valid_to"), follows.isNull().alias("is_current"), *state)
    return history.filter("NOT is_current").unionByName(versions)


def record_deliveries(spark: SparkSession, customers: DataFrame, deliveries: DataFrame,
                      root: str) -> DataFrame:
    """Write the history table with every delivery not yet in it; returns the table.

    The table's folder is named after its last delivery and committed once it
    is complete.  Applying a delivery again therefore changes nothing, and a job that
    stopped goes on from the last complete table.
    """
    stored = last_applied(spark, root)
    if stored:
        history = store.spark_read(spark, stored[1])
        deliveries = deliveries.filter(F.col("delivery_no") > stored[0])
    else:
        history = first_versions(stage_by_key(customers, S.CUSTOMERS.key, "customers"))
    last = deliveries.agg(F.max("delivery_no")).first()[0]
    if last is None and stored:
        return history
    batch = stage_by_key(deliveries, S.CUSTOMER_DELIVERIES.key, "customer_deliveries")
    out = state_name(root, last or 0)
    add_deliveries(history, batch).write.parquet(out)
    store.commit(spark, out)
    return store.spark_read(spark, out)


def segment_value_over_time(fact: DataFrame, customers: DataFrame,
                            deliveries: DataFrame) -> DataFrame:
    """Monthly successful value by the segment that customers held on the transaction's day.

    Transactions are summed per customer and day first, so a busy customer
    meets its versions with one row per day.  Customers without a version valid on
    the day drop out.
    """
    segments = add_deliveries(
        first_versions(customers.select("customer_id", "segment").dropDuplicates(["customer_id"])),
        deliveries.select("customer_id", "delivery_no", "delivered_on", "segment")
        .dropDuplicates(["customer_id", "delivery_no"]))
    days = (fact.filter(C.is_status("status", "SUCCESS") & F.col("customer_id").isNotNull())
            .groupBy("customer_id", "date_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("value"))
            .withColumn("day", C.key_to_date("date_id")))
    valid = ((F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("day")))
             & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("day"))))
    return (days.join(segments, "customer_id").filter(valid)
            .groupBy(F.year("day").alias("year"), F.month("day").alias("month"),
                     clean_segment("segment").alias("segment"))
            .agg(F.sum("n").alias("tx_count"),
                 F.sum("value").cast("decimal(25,2)").alias("tx_value")))


def segment_drift(customers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Customers whose segment is spelled in several ways that differ by case or spacing only.

    ``customers`` count as delivery 0.  One row per customer and cleaned segment,
    with the number of spellings and the latest of them.
    """
    rows = (customers.select("customer_id", F.lit(0).alias("delivery_no"), "segment")
            .unionByName(deliveries.select("customer_id", "delivery_no", "segment"))
            .withColumn("clean_segment", clean_segment("segment"))
            .filter(F.col("clean_segment").isNotNull()))
    latest = F.max(F.struct("delivery_no", "segment"))
    return (rows.groupBy("customer_id", "clean_segment", "segment")
            .agg(F.max("delivery_no").alias("delivery_no"))
            .groupBy("customer_id", "clean_segment")
            .agg(F.count(F.lit(1)).alias("spellings"), latest.alias("_last"))
            .filter("spellings > 1")
            .select("customer_id", "clean_segment", "spellings",
                    F.col("_last.segment").alias("latest_segment"),
                    F.col("_last.delivery_no").alias("latest_delivery")))
