"""Customer record linkage: groups of customers sharing an email or a phone.

Emails compare after trimming spaces and lower-casing; phones compare
exactly; NULL or empty values never link.  Links chain, so groups are the
connected components of the record--contact graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.operators.graph import connected_components
from tellerflow.sources import store


def contact_edges(customers: DataFrame) -> DataFrame:
    """(customer_id, contact key) pairs: one per usable email and phone."""
    email = F.lower(F.trim(F.col("email")))
    phone = F.col("phone")
    emails = customers.select("customer_id", F.concat(F.lit("e:"), email).alias("contact")) \
        .filter(email.isNotNull() & (email != ""))
    phones = customers.select("customer_id", F.concat(F.lit("p:"), phone).alias("contact")) \
        .filter(phone.isNotNull() & (phone != ""))
    return emails.unionByName(phones).filter(F.col("customer_id").isNotNull())


def customer_contact_groups(staged_customers: DataFrame) -> DataFrame:
    """customer_id, group_id (smallest id in the group), group_size, for groups of 2+."""
    labels = connected_components(contact_edges(staged_customers), "customer_id", "contact")
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes.filter(F.col("group_size") >= 2), "group_id")
            .select("customer_id", "group_id", "group_size"))


def fraud_contact_distance(spark: SparkSession, customers: DataFrame, fact: DataFrame,
                           root: str) -> DataFrame:
    """How many shared contacts away each customer is from one with confirmed fraud.

    Returns (customer_id, hops, nearest_source): the fewest links, and the smallest of the
    fraud customers at that distance.  Those with fraud of their own, and those who reach
    none, are absent.  The search spreads by one link a round and stores each round,
    so it takes as many rounds as the farthest customer has links.  A contact passes on one
    row, its smallest source, however many customers share it.
    """
    run = store.new_run(root, "contacts")
    store.write_table(contact_edges(customers).distinct(), run, "links")
    links = store.read_table(spark, run, "links")
    level = (fact.filter(F.col("is_fraud") & F.col("customer_id").isNotNull()).select("customer_id").distinct()
             .select("customer_id", F.lit(0).alias("hops"), F.col("customer_id").alias("nearest_source")))
    paths = [store.write_table(level, run, "hops-0")]
    while True:
        last = spark.read.schema(level.schema).parquet(paths[-1])
        reached = spark.read.schema(level.schema).parquet(*paths)
        if last.isEmpty():
            return reached.filter("hops > 0")
        smallest = F.min("nearest_source").alias("nearest_source")
        found = (last.join(links, "customer_id").groupBy("contact").agg(smallest)
                 .join(links, "contact").groupBy("customer_id").agg(smallest)
                 .join(reached.select("customer_id"), "customer_id", "left_anti")
                 .select("customer_id", F.lit(len(paths)).alias("hops"), "nearest_source"))
        paths.append(store.write_table(found, run, f"hops-{len(paths)}"))


# The expected rows as DuckDB SQL: components as a recursive closure of shared contacts.
CUSTOMER_CONTACT_GROUPS_SQL = """
WITH RECURSIVE c AS (SELECT DISTINCT customer_id, email, phone FROM customers),
e AS (SELECT customer_id, 'e:' || lower(trim(email)) AS k FROM c
      WHERE email IS NOT NULL AND trim(email) <> ''
      UNION SELECT customer_id, 'p:' || phone FROM c WHERE phone IS NOT NULL AND phone <> ''),
pairs AS (SELECT DISTINCT a.customer_id AS x, b.customer_id AS y FROM e a JOIN e b USING (k)),
reach(x, y) AS (SELECT x, y FROM pairs
                UNION SELECT r.x, p.y FROM reach r JOIN pairs p ON r.y = p.x),
g AS (SELECT x AS customer_id, min(y) AS group_id FROM reach GROUP BY x),
s AS (SELECT group_id, count(*) AS group_size FROM g GROUP BY group_id)
SELECT g.customer_id, g.group_id, s.group_size FROM g JOIN s USING (group_id)
WHERE s.group_size >= 2
"""
