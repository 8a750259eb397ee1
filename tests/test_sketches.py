"""Heavy hitters, stratified samples and contact components on made-up rows."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tellerflow.operators.graph import connected_components
from tellerflow.operators.sketches import heavy_hitters, stratified_sample
from tellerflow.plans.customers import customer_contact_groups


def test_heavy_hitters_are_counted_exactly(spark):
    rnd = random.Random(11)
    ids = [1] * 3000 + [2] * 150 + [3] * 40 + [rnd.randint(10, 5000) for _ in range(5810)]
    rnd.shuffle(ids)
    df = spark.createDataFrame([(i,) for i in ids], "account_id long").repartition(7)
    got = {r.account_id: r.est_count for r in
           heavy_hitters(df, "account_id", 0.01).collect()}
    assert got == {1: 3000, 2: 150}


def test_stratified_sample_is_exact_and_repeatable(spark):
    rows = [(i, "SUCCESS" if i % 10 < 7 else ("FAILED" if i % 10 < 9 else None))
            for i in range(5000)]
    rows += [(9000 + i, "odd ") for i in range(3)]
    df = spark.createDataFrame(rows, "transaction_id long, status string")
    a = stratified_sample(df, "status", "transaction_id", 0.01, 42, bucket_bits=6)
    b = stratified_sample(df, "status", "transaction_id", 0.01, 42, bucket_bits=6)
    sizes = {r.status: r.n for r in a.groupBy("status").agg(F.count("*").alias("n")).collect()}
    assert sizes == {"SUCCESS": math.ceil(3500 * 0.01), "FAILED": 10, None: 5, "odd ": 1}
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    c = stratified_sample(df, "status", "transaction_id", 0.01, 7, bucket_bits=6)
    assert sorted(r[0] for r in a.collect()) != sorted(r[0] for r in c.collect())


def test_components_follow_chains(spark):
    edges = spark.createDataFrame([(1, "x"), (2, "x"), (2, "y"), (3, "y"), (4, "z"), (5, "w")],
                                  "r long, k string")
    got = {r.r: r.group_id for r in connected_components(edges, "r", "k").collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5}


def test_components_join_hubs_and_many_small_groups(spark):
    # One key holds a third of the records; the others come in chains of three.
    edges = [(i, "hub") for i in range(3000)]
    for i in range(3000, 9000, 3):
        edges += [(i, f"a{i}"), (i + 2, f"a{i}"), (i + 2, f"b{i}"), (i + 1, f"b{i}")]
    edges.append((2999, "a8997"))
    df = spark.createDataFrame(edges, "r long, k string")
    got = {r.r: r.group_id for r in connected_components(df, "r", "k").collect()}
    assert got == {i: 0 if i < 3000 or i >= 8997 else i - i % 3 for i in range(9000)}


def test_contact_groups_normalise_email_and_skip_blanks(spark):
    # Made-up customers for the test.
    rows = [(1, " Ana@Mail.com ", "0811"), (2, "ana@mail.com", "0822"), (3, None, "0822"),
            (4, "", ""), (5, "", ""), (6, "solo@mail.com", None)]
    df = spark.createDataFrame(rows, "customer_id long, email string, phone string")
    got = {r.customer_id: (r.group_id, r.group_size) for r in customer_contact_groups(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3)}
