"""Connected components of records and of links, in logarithmically many rounds.

``link_components`` alternates two star operations on the links.  The large
star re-attaches every larger neighbour of a node to the smallest node next
to it; the small star does the same with the smaller neighbours.  Paths at
least halve in a round, so a chain of a million records takes about twenty
rounds, not a million.  A node with very many links is one key of a partial
aggregation, and its links are joined where they lie instead of in one task.
Each round is checkpointed to the cluster's shared folder, so lineage stays
short and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.sources.store import shared_root


HUBS = 1000


def _with_smallest(rows: DataFrame, smallest: DataFrame, key: str, total: int) -> DataFrame:
    """Add ``m`` of ``smallest`` (key, m, n) to ``rows``; no task gets all rows of one key.

    ``n`` counts the rows of a key.  Keys that hold more than one row in
    ``HUBS`` of ``total`` are joined by broadcast, where their rows lie; there
    are fewer than ``HUBS`` of those per ``total`` rows.  The others are shuffled.
    """
    heavy = F.col("n") * HUBS > total
    marked = rows.join(F.broadcast(smallest.filter(heavy)), key, "left")
    return marked.filter("n IS NOT NULL").drop("n").unionByName(
        marked.filter("n IS NULL").drop("m", "n").join(smallest.filter(~heavy).drop("n"), key))


def _large_star(links: DataFrame, total: int) -> DataFrame:
    both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    nearest = both.groupBy("hi").agg(F.least(F.min("lo"), F.col("hi")).alias("m"),
                                     F.count(F.lit(1)).alias("n"))
    return (_with_smallest(both.filter(F.col("lo") > F.col("hi")), nearest, "hi", total)
            .select(F.col("lo").alias("hi"), F.col("m").alias("lo")).distinct())


def _small_star(links: DataFrame, total: int) -> DataFrame:
    nearest = links.groupBy("hi").agg(F.min("lo").alias("m"), F.count(F.lit(1)).alias("n"))
    moved = (_with_smallest(links, nearest, "hi", total).filter(F.col("lo") != F.col("m"))
             .select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
    return moved.unionByName(nearest.select("hi", F.col("m").alias("lo"))).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def link_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root): the smallest node reachable from every node that has a link.

    ``a`` and ``b`` name the two ends.  Links with a NULL end and links from a
    node to itself say nothing and are left out; nodes without any other link
    do not appear.  Repeated links and either direction give the same result.
    """
    shared_root(links.sparkSession)
    ends = links.filter(F.col(a) != F.col(b))
    links = ends.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")) \
        .distinct().checkpoint(eager=True)
    before = _state(links)
    while True:
        links = _small_star(_large_star(links, before[0]), before[0]).checkpoint(eager=True)
        after = _state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("root")).unionByName(roots)


def connected_components(edges: DataFrame, record: str, key: str) -> DataFrame:
    """Label every record of ``edges`` (record, key) with the smallest record id it reaches.

    Records sharing a key are linked to the smallest record of that key, so a
    key held by very many records adds one link per record, not one per pair.
    """
    shared_root(edges.sparkSession)
    held = edges.select(F.col(record).alias("r"), F.col(key).alias("k")).dropDuplicates() \
        .checkpoint(eager=True)
    first = held.groupBy("k").agg(F.min("r").alias("m"), F.count(F.lit(1)).alias("n"))
    roots = link_components(_with_smallest(held, first, "k", held.count()), "r", "m")
    return (held.select("r").distinct()
            .join(roots.withColumnRenamed("node", "r"), "r", "left")
            .select(F.col("r").alias(record), F.coalesce("root", "r").alias("group_id")))
