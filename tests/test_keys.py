"""Keyed staging, upserts and the key and relation checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tellerflow.operators.keys import (bounded_broadcast, key_violations, orphans,
                                       relation_orphans, some_rows, stage_by_key, upsert_by_key)

SCHEMA = "k long, a string, b string"


def rows(df, order="k"):
    return [tuple(r) for r in df.orderBy(order).collect()]


def test_stage_keeps_one_copy_of_exact_repeats(spark):
    df = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, "b", "x")], SCHEMA)
    assert rows(stage_by_key(df, "k")) == [(1, "a", None), (2, "b", "x")]


def test_stage_fails_on_conflicting_key(spark):
    df = spark.createDataFrame([(1, "a", "x"), (1, "a", "y")], SCHEMA)
    with pytest.raises(Exception, match="key carries different rows"):
        stage_by_key(df, "k", "stg_t").collect()


def test_stage_fails_on_null_key(spark):
    df = spark.createDataFrame([(None, "a", "x")], SCHEMA)
    with pytest.raises(Exception, match="NULL key"):
        stage_by_key(df, "k", "stg_t").collect()


def test_stage_composite_key(spark):
    df = spark.createDataFrame([(1, 10, "a"), (1, 10, "a"), (2, 10, "b")], "b long, t long, s string")
    assert stage_by_key(df, ["b", "t"]).count() == 2


def test_upsert_overwrites_with_null_and_adds(spark):
    target = spark.createDataFrame([(1, "a", "p"), (2, "b", "q")], SCHEMA)
    batch = spark.createDataFrame([(2, None, "q"), (3, "c", "r")], SCHEMA)
    assert rows(upsert_by_key(target, batch, "k")) == [(1, "a", "p"), (2, None, "q"), (3, "c", "r")]


def test_upsert_partial_batch_keeps_missing_columns(spark):
    target = spark.createDataFrame([(1, "a", "x")], SCHEMA)
    batch = spark.createDataFrame([(1, "b"), (2, "c")], "k long, a string")
    assert rows(upsert_by_key(target, batch, "k")) == [(1, "b", "x"), (2, "c", None)]


def test_upsert_twice_changes_nothing(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], SCHEMA)
    batch = spark.createDataFrame([(2, "z", None), (4, "d", "w")], SCHEMA)
    once = upsert_by_key(target, batch, "k")
    twice = upsert_by_key(once, batch, "k")
    assert rows(once) == rows(twice)


def test_upsert_rejects_unknown_column(spark):
    target = spark.createDataFrame([(1, "a", "x")], SCHEMA)
    batch = spark.createDataFrame([(1, "z")], "k long, zzz string")
    with pytest.raises(ValueError):
        upsert_by_key(target, batch, "k")


def test_key_violations_counts_repeats_and_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k long")
    got = sorted((r.k if r.k is not None else -1, r.row_count) for r in key_violations(df, "k").collect())
    assert got == [(-1, 2), (1, 2)]


def test_orphans_ignore_null_children(spark):
    child = spark.createDataFrame([(1,), (5,), (5,), (None,)], "fk long")
    parent = spark.createDataFrame([(1,), (2,)], "id long")
    got = [(r["_value"], r["row_count"]) for r in orphans(child, "fk", parent, "id").collect()]
    assert got == [(5, 2)]


def test_bounded_broadcast_only_under_the_bound(spark):
    small = spark.range(10)
    big = spark.range(1000)
    plan_small = small.join(bounded_broadcast(small, 100), "id")._jdf.queryExecution() \
        .executedPlan().toString()
    plan_big = big.join(bounded_broadcast(big, 100), "id")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "BroadcastExchange" in plan_small
    assert bounded_broadcast(big, 100) is big
    assert plan_big.count("Exchange") >= 1
    assert F is not None


def test_orphans_of_whole_number_keys_are_compared_as_numbers(spark):
    child = spark.createDataFrame([(1, 7, "x"), (3, 7, "y"), (3, None, None)], "a long, b int, c string")
    parent = spark.createDataFrame([(1, "x"), (2, "z")], "id int, name string")
    relations = [("a", "a", parent, "id"), ("b", "b", parent, "id")]
    found = relation_orphans(child, relations)
    assert sorted(map(tuple, some_rows(found))) == [("a", "3", 2), ("b", "7", 2)]
    assert len(some_rows(found, 1)) == 1 and some_rows(found.filter("row_count > 2")) == []
    joined = found._jdf.queryExecution().optimizedPlan().toString().split("Join LeftAnti")[1]
    assert "as string" not in joined
    mixed = relation_orphans(child, [*relations, ("c", "c", parent, "name")])
    assert sorted(map(tuple, mixed.collect())) == [("a", "3", 2), ("b", "7", 2), ("c", "y", 1)]


def test_staged_rows_join_on_their_key_without_another_shuffle(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c")], "k long, a string")
    other = spark.createDataFrame([(1, 5), (2, 6)], "k long, n long")
    staged = stage_by_key(rows, "k", "stg_t")
    plan = staged.hint("merge").join(other, "k")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    # An inner join drops NULL keys, but only after they were found.
    with pytest.raises(Exception, match="NULL key"):
        staged.join(other, "k").collect()


def test_skew_aware_join_equals_a_plain_join(spark):
    from tellerflow.operators.keys import skew_aware_join
    # A made-up hot key holding a third of the rows.
    rows = spark.createDataFrame([(i, 1 if i % 3 == 0 else i % 50 + 2) for i in range(3000)],
                                 "rid long, k long")
    per_key = rows.groupBy("k").agg(F.count("*").alias("n"), F.max("rid").alias("top"))
    per_key = per_key.filter(F.col("k") != 7)  # one key without statistics
    plain_inner = rows.join(per_key, "k")
    plain_left = rows.join(per_key, "k", "left")
    for hot in (10, 100, 10_000):
        got = skew_aware_join(rows, per_key, "k", "n", hot_rows=hot)
        assert sorted(map(tuple, got.select(*plain_inner.columns).collect())) == \
            sorted(map(tuple, plain_inner.collect()))
        got = skew_aware_join(rows, per_key, "k", "n", hot_rows=hot, how="left")
        assert sorted(map(tuple, got.select(*plain_left.columns).collect()), key=repr) == \
            sorted(map(tuple, plain_left.collect()), key=repr)
