"""Mixing: targets against step-by-step sharing, and totals that meet them."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tellerflow.llm import mixing


def shared_out(sizes, weights, most):
    """Share by weight, stop sources at their cap, and share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, left = dict.fromkeys(sizes, 0.0), set(sizes), float(sum(sizes.values()))
    while left > 1e-9 and open_:
        total, extra = sum(weight[s] for s in open_), 0.0
        for s in list(open_):
            target[s] += left * weight[s] / total
            if target[s] >= most * sizes[s]:
                extra += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_.remove(s)
        left = extra
    return target


def corpus(spark):
    draw = random.Random(11)
    rows = []
    for source, n in (("a", 900), ("b", 40), ("B", 300), ("é", 5), (None, 60), ("c", 1)):
        rows += [(len(rows) + i, source, "w " * int(draw.expovariate(0.02))) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


def test_targets_and_totals(spark):
    docs = corpus(spark)
    taken = mixing.copies_to_take(docs).collect()
    sizes, got, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in taken:
        sizes[r.source] += r["size"]
        got[r.source] += r["size"] * r.copies
        largest[r.source] = max(largest[r.source], r["size"])
        assert 0 <= r.copies <= 3
    assert len(taken) == docs.count() == len({r.doc_id for r in taken})
    for source, target in shared_out(sizes, (5, 2, 1), 3.0).items():
        assert abs(next(r.target for r in taken if r.source == source) - target) < 1e-6 * target + 1e-6
        assert abs(got[source] - target) <= largest[source]
    again = mixing.copies_to_take(docs.repartition(7)).collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in taken}


def test_a_document_s_expected_copies_follow_its_source(spark):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 3000, "a").otherwise("b").alias("source"),
        F.expr("repeat('x ', int(1 + id % 50))").alias("text"))
    for source, rate, small, large in (
            mixing.copies_to_take(docs).groupBy("source").agg(
                F.first(F.col("target") / F.col("source_size")).alias("rate"),
                F.avg(F.when(F.col("size") <= 25, F.col("copies"))).alias("small"),
                F.avg(F.when(F.col("size") > 25, F.col("copies"))).alias("large")).collect()):
        assert abs(small - rate) < 0.1 and abs(large - rate) < 0.1, source


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, None, 1), (1, None, None, 1), (None, "s", "one two", 2), (2, "s", " ", 3)],
        "doc_id long, source string, text string, target int")
    rows = mixing.copies_to_take(docs).collect()
    assert len(rows) == 4 and sum(r["size"] * r.copies for r in rows) == 2
    assert mixing.copies_to_take(docs.limit(0)).count() == 0
    assert mixing.mix(docs.filter("source = 's'")).columns == [*docs.columns, "copy"]


def test_documents_without_an_own_id_are_not_multiplied(spark):
    docs = spark.createDataFrame([(None, "s", f"word{i} and more") for i in range(8)]
                                 + [(7, "s", "some text"), (7, "s", "other text")],
                                 "doc_id long, source string, text string")
    rows = mixing.mix(docs, most=1.0).collect()
    assert len(rows) == len({r.text for r in rows}) == 10
