"""Writing jobs: staging, the nightly load, reruns, appends and status corrections."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tellerflow import schemas as S
from tellerflow.operators.keys import upsert_by_key
from tellerflow.plans import load as L
from tellerflow.plans import updates as U
from tellerflow.plans import warehouse as W
from tellerflow.sources import store
from tellerflow.sources.feeds import read_feed, read_feeds

from conftest import as_bag

AS_OF = "2026-01-01"


def counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_load_twice_gives_the_same_tables(spark, sf0001, scratch):
    feeds = read_feeds(spark, sf0001, S.LOAD_FEEDS)
    first = counts(L.load_warehouse(spark, feeds, scratch, AS_OF))
    run1 = store.latest_run(spark, scratch)
    second = counts(L.load_warehouse(spark, feeds, scratch, AS_OF))
    run2 = store.latest_run(spark, scratch)
    assert run1 != run2 and first == second and len(first) == 13
    for t in ("stg_transactions", "dim_customers", "fact_transaction"):
        a = store.read_table(spark, run1, t).collect()
        b = store.read_table(spark, run2, t).collect()
        assert as_bag(a) == as_bag(b)


def test_failed_load_leaves_previous_run_readable(spark, sf0001, scratch):
    feeds = dict(read_feeds(spark, sf0001, S.LOAD_FEEDS))
    L.load_warehouse(spark, feeds, scratch, AS_OF)
    good = store.latest_run(spark, scratch)
    # Made-up bad delivery for the test: one branch key carries two rows.
    branches = feeds["branches"]
    clash = branches.limit(1).withColumn("branch_name", F.lit("another name"))
    feeds["branches"] = branches.unionByName(clash)
    with pytest.raises(Exception, match="key carries different rows"):
        L.load_warehouse(spark, feeds, scratch, AS_OF)
    assert store.latest_run(spark, scratch) == good


def test_orphan_account_fails_the_build(spark, sf0001, scratch):
    feeds = dict(read_feeds(spark, sf0001, S.LOAD_FEEDS))
    # Made-up orphan for the test: a transaction on an account that does not exist.
    tx = feeds["transactions"]
    ghost = tx.limit(1).withColumn("transaction_id", F.lit(10**15)) \
        .withColumn("account_id", F.lit(10**15))
    feeds["transactions"] = tx.unionByName(ghost)
    with pytest.raises(Exception, match="account_id has values missing"):
        L.build_from_feeds(spark, feeds, scratch, AS_OF)
    assert store.latest_run(spark, scratch) is None


def test_append_refuses_a_key_already_in_the_fact(spark, sf0001, scratch):
    feeds = read_feeds(spark, sf0001, S.LOAD_FEEDS)
    run = L.build_from_feeds(spark, feeds, scratch, AS_OF)
    fact_path = store.table_path(run, "fact_transaction")
    before = spark.read.parquet(fact_path).count()
    staged_tx = W.staged(feeds, S.TRANSACTIONS)
    labels = W.staged(feeds, S.FRAUD_LABELS)
    with pytest.raises(ValueError, match="already in the fact"):
        L.append_fact(spark, fact_path, staged_tx.limit(3), labels, run)
    assert spark.read.parquet(fact_path).count() == before


def test_create_tables_leaves_existing_ones(spark, sf0001, scratch):
    run = store.new_run(scratch)
    L.stage_feeds(spark, read_feeds(spark, sf0001, S.LOAD_FEEDS), run, None, (S.BRANCHES,))
    out = {r.table_name: (r.existed, r.row_count) for r in L.create_tables(spark, run).collect()}
    assert out["stg_branches"] == (True, 30)
    assert out["fact_transaction"] == (False, 0) and len(out) == 13
    again = {r.table_name: r.existed for r in L.create_tables(spark, run).collect()}
    assert all(again.values())


def test_updates_collapsed_equals_batch_by_batch_and_resume(spark, sf0001, scratch):
    staged_tx = W.staged(read_feeds(spark, sf0001, (S.TRANSACTIONS,)), S.TRANSACTIONS)
    updates = read_feed(spark, sf0001, S.TRANSACTION_UPDATES)
    collapsed = as_bag(U.apply_transaction_updates(spark, staged_tx, updates,
                                                   f"{scratch}/a").collect())
    stepwise = as_bag(U.apply_transaction_updates(spark, staged_tx, updates, f"{scratch}/b",
                                                  per_batch=True).collect())
    assert collapsed == stepwise
    root = f"{scratch}/c"
    done = U.apply_transaction_updates(spark, staged_tx, updates, root, through_batch=2,
                                       per_batch=True)
    assert U.last_applied(spark, root)[0] == 2
    half = U.net_corrections(updates.filter(F.col("batch_no") == 3)).limit(5)
    upsert_by_key(done, half, "transaction_id").write.parquet(U.state_name(root, 3))
    resumed = U.apply_transaction_updates(spark, staged_tx, updates, root)
    assert as_bag(resumed.collect()) == collapsed
    again = U.apply_transaction_updates(spark, staged_tx, updates, root)
    assert as_bag(again.collect()) == collapsed


def test_later_batches_store_only_their_corrections(spark, scratch, monkeypatch):
    staged = spark.createDataFrame([(i, f"T{i}", "PENDING") for i in range(100)],
                                   "transaction_id long, transaction_code string, status string")
    updates = spark.createDataFrame(
        [(1, 1, "FAILED"), (2, 1, "SUCCESS"), (2, 2, None), (3, 500, "FAILED"), (4, 2, "SUCCESS")],
        "batch_no int, transaction_id long, status string")
    expected = {i: "PENDING" for i in range(100)} | {1: "SUCCESS", 2: "SUCCESS", 500: "FAILED"}
    for per_table in (32, 2):
        monkeypatch.setattr(U, "STATES_PER_TABLE", per_table)
        root = f"{scratch}/{per_table}"
        for last in (2, 4):  # a first run, and one that goes on from its state
            got = U.apply_transaction_updates(spark, staged, updates, root, last, per_batch=True)
        assert {r.transaction_id: r.status for r in got.collect()} == expected
        rows = [spark.read.parquet(s).count() for s in store.committed_runs(spark, root, "applied")]
        assert rows == ([100, 2, 1, 1] if per_table == 32 else [100, 2, 101, 1])


def test_ingest_csv_stages_a_text_feed(spark, scratch):
    # Made-up branch feed for the test, with a repeated line.
    path = f"{scratch}/branches.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("branch_id,branch_code,branch_name,city,province,region,branch_type,open_date,"
                "is_active\n"
                "1,KCU001,KCU Pusat,Jakarta,,Jawa,KCU,2006-01-01,True\n"
                "1,KCU001,KCU Pusat,Jakarta,,Jawa,KCU,2006-01-01,True\n"
                "2,KCP002,KCP Dua,Bandung,Jawa Barat,Jawa,KCP,2010-05-05,t\n")
    run = store.new_run(scratch)
    assert L.ingest_csv(spark, path, S.BRANCHES, run) == 3
    staged = store.read_table(spark, run, "stg_branches").orderBy("branch_id").collect()
    assert [(r.branch_id, r.province, r.is_active) for r in staged] == \
        [(1, None, "True"), (2, "Jawa Barat", "t")]


def test_ingest_csv_refuses_conflicts_and_bad_numbers(spark, scratch):
    header = ("branch_id,branch_code,branch_name,city,province,region,branch_type,open_date,"
              "is_active\n")
    # Made-up deliveries for the test: a key with two different rows, and a bad id.
    conflict = f"{scratch}/conflict.csv"
    with open(conflict, "w", encoding="utf-8") as f:
        f.write(header + "1,A,One,X,,R,KK,2006-01-01,True\n1,A,Uno,X,,R,KK,2006-01-01,True\n")
    bad_id = f"{scratch}/bad.csv"
    with open(bad_id, "w", encoding="utf-8") as f:
        f.write(header + "1.5,A,One,X,,R,KK,2006-01-01,True\n")
    for path, message in ((conflict, "key carries different rows"), (bad_id, "not a bigint")):
        run = store.new_run(scratch)
        with pytest.raises(Exception, match=message):
            L.ingest_csv(spark, path, S.BRANCHES, run)
        assert not store.has_table(spark, run, "stg_branches")
