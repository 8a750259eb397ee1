"""Bounded-memory summaries and repeatable sampling.

- ``heavy_hitters``: exact counts by a partial aggregation, which spills to
  disk when the items of a task outgrow its memory.
- ``stratified_sample``: exactly ceil(fraction * n) rows per stratum, chosen by
  a seeded 64-bit hash.  A histogram of the hash's top bits finds, per
  stratum, the bucket where the sample ends; only the rows of that one bucket
  are ranked, so no task ever holds a whole stratum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01) -> DataFrame:
    """Items holding at least ``support`` of the non-NULL rows, with counts and shares."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("total"))  # one row
    return (counts.crossJoin(F.broadcast(total)).filter(F.col("n") >= support * F.col("total"))
            .select(column, F.col("n").cast("double").alias("est_count"),
                    (F.col("n") / F.col("total")).alias("share")))


def seeded_hash(seed: int, *cols) -> F.Column:
    """A repeatable 64-bit pseudo-random value per row."""
    return F.xxhash64(F.lit(seed), *cols)


def stratified_sample(df: DataFrame, stratum: str, row_id: str, fraction: float,
                      seed: int, bucket_bits: int = 20) -> DataFrame:
    """Exactly ceil(fraction * n) distinct rows of each stratum; NULL is a stratum.

    Rows are ordered by a seeded hash of ``row_id`` (ties by ``row_id``), and
    each stratum keeps its first rows in that order.
    """
    h = seeded_hash(seed, F.col(row_id))
    rows = df.select(stratum, row_id, h.alias("_h")) \
        .withColumn("_b", F.shiftright("_h", 64 - bucket_bits))
    hist = rows.groupBy(stratum, "_b").agg(F.count(F.lit(1)).alias("_n"))
    # One histogram row per (stratum, bucket): at most 2**bucket_bits per stratum.
    by_bucket = Window.partitionBy(stratum).orderBy("_b")
    totals = Window.partitionBy(stratum)
    cum = hist.select(
        stratum, "_b", "_n",
        (F.sum("_n").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
        F.sum("_n").over(totals).alias("_total"))
    cum = cum.fillna(0, subset=["_before"])
    need = F.ceil(F.col("_total") * F.lit(fraction)).cast("long")
    cuts = (cum.withColumn("_k", need)
            .filter((F.col("_before") < F.col("_k")) & (F.col("_before") + F.col("_n") >= F.col("_k")))
            .select(F.col(stratum).alias("_s"), F.col("_b").alias("_cut_b"),
                    (F.col("_k") - F.col("_before")).alias("_rest")))
    # One row per stratum, so the hottest stratum is never shuffled as one key.
    joined = rows.join(F.broadcast(cuts), rows[stratum].eqNullSafe(cuts["_s"]), "inner")
    whole = joined.filter(F.col("_b") < F.col("_cut_b"))
    edge = joined.filter(F.col("_b") == F.col("_cut_b"))
    rank = F.row_number().over(Window.partitionBy("_s").orderBy("_h", row_id))
    edge_kept = edge.withColumn("_r", rank).filter(F.col("_r") <= F.col("_rest")).drop("_r")
    return whole.unionByName(edge_kept).select(row_id, stratum)

