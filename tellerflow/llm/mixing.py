"""Mix sources to target weights by pivotal rounding of document copies.

Every document of a source should appear target / source size times.  The
whole part is certain; the fraction is settled by pivotal rounding.  Two
documents with open fractions trade words: one gains what the other loses,
at random and fairly, until one of them is fully in or out.  The source's
total never moves, and each document's expected number of copies is exact.

Trades run as a reduction tree.  Each block of about ``BLOCK`` documents of one source
settles all but one of them; the open ones form the blocks of the next
level.  A source with most of the corpus is many blocks, never one task.
Random choices are hashes of document ids, so reruns agree.
"""

from __future__ import annotations

from itertools import chain, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerflow.llm.texts import saved

BLOCK = 64
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """(source, source_size, documents, target): how many words each source should give.

    Sources in code point order, NULL last, weigh ``weights`` in turn and share the
    total size.  A target stops at ``most`` times its source's size, and the
    others share the excess by weight.  Equivalent to one level L with targets
    min(cap, L * weight), found by running sums over sources in order of
    cap / weight.  The windows see one row for each source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count(F.lit(1)).alias("documents"))
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights))
    rows = sources.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    ranked = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = ranked.rowsBetween(Window.unboundedPreceding, -1)
    after = ranked.rowsBetween(0, Window.unboundedFollowing)
    every = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = (rows.withColumn("total", F.sum("source_size").over(every))
            .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                        / F.sum("weight").over(after))
            .withColumn("level", F.min(F.when(
                F.col("level") * F.col("weight") <= F.col("cap") * (1 + 1e-12),
                F.struct(F.row_number().over(ranked).alias("n"), "level"))).over(every)["level"]))
    return rows.select("source", "source_size", "documents",
                       F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def _chance(*of: Column) -> Column:
    """A uniform number in [0, 1) from a hash."""
    return F.shiftrightunsigned(F.xxhash64(*of), 11) * F.lit(2.0 ** -53)


def _trade(state: Column, b: Column, level: int) -> Column:
    """Settle the open document or ``b`` by moving words between them."""
    a = state["open"]
    gain_a, gain_b = (1 - a["p"]) * a["size"], (1 - b["p"]) * b["size"]
    have_a, have_b = a["p"] * a["size"], b["p"] * b["size"]
    up, down = F.least(gain_a, have_b), F.least(have_a, gain_b)  # words for a, words for b
    a_gains = _chance(a["doc_id"], b["doc_id"], F.lit(level)) * (up + down) < down

    def settled(done, take, left, p):
        one = lambda d, p: F.struct(d["doc_id"].alias("doc_id"), d["size"].alias("size"),
                                    d["whole"].alias("whole"), p.cast("double").alias("p"))
        return F.struct(one(left, F.greatest(F.least(p, F.lit(1.0)), F.lit(0.0))).alias("open"),
                        F.concat(state["done"], F.array(one(done, F.lit(take)))).alias("done"))

    return (F.when(a_gains & (gain_a <= have_b), settled(a, 1.0, b, b["p"] - up / b["size"]))
            .when(a_gains, settled(b, 0.0, a, a["p"] + up / a["size"]))
            .when(have_a <= gain_b, settled(a, 0.0, b, b["p"] + down / b["size"]))
            .otherwise(settled(b, 1.0, a, a["p"] - down / a["size"])))


def _settle(rows: DataFrame, level: int) -> DataFrame:
    """One level of the tree: (source, blocks, open, done) for every block."""
    doc = F.struct("doc_id", "size", "whole", "p")
    # Large documents first: what stays open at the end is then small.
    blocks = (rows.groupBy("source", "blocks", "block")
              .agg(F.sort_array(F.collect_list(F.struct("size", "doc_id", doc.alias("doc"))),
                                asc=False).alias("all")))
    none = F.array().cast("array<struct<doc_id:bigint,size:bigint,whole:bigint,p:double>>")
    walked = F.aggregate(F.slice("all", 2, F.size("all")),
                         F.struct(F.get("all", F.lit(0))["doc"].alias("open"), none.alias("done")),
                         lambda state, x: _trade(state, x["doc"], level))
    return blocks.select("source", "blocks", walked.alias("w")).select("source", "blocks", "w.*")


def copies_to_take(docs: DataFrame, weights: tuple = (5, 2, 1), most: float = 3.0,
                   doc_id: str = "doc_id", source: str = "source",
                   text: str = "text") -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) of every row.

    ``size`` counts words.  A NULL or blank text has size 0 and as many copies
    as are certain.  A NULL source is a source.  Rows that repeat an id are settled as
    documents of their own.  An empty table gives an empty result.
    """
    sizes = saved(docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(source).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "mixing")
    targets = saved(source_targets(sizes, weights, most), "mixing")
    t = targets.select(F.col("source").alias("_source"), "source_size", "documents", "target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(rate + 1e-9)
    blocks = F.ceil(F.col("documents") / BLOCK)
    rows = sizes.join(t, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", whole.alias("whole"),
        F.greatest(rate - whole, F.lit(0.0)).alias("p"), blocks.alias("blocks"),
        F.pmod(F.xxhash64("doc_id"), blocks).alias("block"))
    part = (F.col("p") > 1e-9) & (F.col("size") > 0)
    decided = [rows.filter(~part).select("source", "doc_id", "size", F.col("whole").alias("copies"))]
    level, most_blocks = 0, targets.agg(F.max(F.ceil(F.col("documents") / BLOCK))).first()[0] or 0
    rows = rows.filter(part)
    while most_blocks:
        settled = saved(_settle(rows, level), "mixing")
        done = settled.select("source", F.explode("done").alias("d"))
        more = F.ceil(F.col("blocks") / BLOCK)
        rows = settled.filter(F.col("blocks") > 1).select(
            "open.*", "source", more.alias("blocks"),
            F.pmod(F.xxhash64("open.doc_id", F.lit(level)), more).alias("block"))
        last = settled.filter(F.col("blocks") == 1).select("source", F.struct(
            "open.doc_id", "open.size", "open.whole", F.round("open.p").alias("p")).alias("d"))
        decided.append(done.unionByName(last).select(
            "source", "d.doc_id", "d.size", (F.col("d.whole") + F.col("d.p")).cast("long")
            .alias("copies")))
        level, most_blocks = level + 1, -(-most_blocks // BLOCK) if most_blocks > 1 else 0
    every = decided[0]
    for d in decided[1:]:
        every = every.unionByName(d)
    return (every.join(t, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def mix(docs: DataFrame, weights: tuple = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """The mixed corpus: every document as many times as taken, numbered in ``copy``.

    Rows that share an id or have none are settled one by one.  Rows equal in all
    columns are numbered together.  Documents taken zero times are absent.  All columns stay;
    if one is named ``copy`` already, the number is in the first free of ``copy_2``, ``copy_3``, ...
    """
    columns = [F.col(f"`{n}`") for n in docs.columns]
    keyed = docs.select(F.struct(*columns).alias("_row"), "source", "text", F.xxhash64(
        *columns, *[c.isNull() for c in columns]).alias("_key"))
    taken = (copies_to_take(keyed, weights, most, doc_id="_key").groupBy("doc_id")
             .agg(F.sum("copies").cast("int").alias("_copies")).filter(F.col("_copies") > 0)
             .withColumnRenamed("doc_id", "_key"))
    joined = keyed.select("_key", "_row").dropDuplicates(["_key"]).join(taken, "_key")
    free = (n for n in chain(["copy"], (f"copy_{i}" for i in count(2)))
            if n not in {c.lower() for c in docs.columns})
    return joined.select(*[F.col(f"_row.`{n}`").alias(n) for n in docs.columns], F.explode(
        F.sequence(F.lit(1), F.col("_copies"))).alias(next(free)))
