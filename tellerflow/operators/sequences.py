"""Order- and time-dependent operators that stay distributed.

``prefix_max_before`` computes, for every row, the maximum of a value over
all rows earlier in a global order (a running high-water mark) without a
single-partition window: rows are cut into blocks at quantiles of the order, so
that far-off keys leave the blocks even.  Each block's
maximum is carried forward over the short list of blocks, and the running
maximum inside a block is a window over that block only.

``max_rows_in_window`` finds, per entity, the largest number of events in a
half-open time window ``[t, t + width)`` starting at one of its own events.
Events are bucketed by ``width``; each event is also copied into the previous
bucket, so every window is complete inside one (entity, bucket) partition.  A
hot entity is therefore split into as many tasks as it has busy buckets.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BLOCKS = 10_000


def _block_cuts(df: DataFrame, order_col: str, rows_per_block: int) -> list[float]:
    """Where blocks of about ``rows_per_block`` rows meet; none if one block holds all rows."""
    blocks = min(MAX_BLOCKS, -(-df.count() // rows_per_block))
    if blocks <= 1:
        return []
    at = df.select(F.col(order_col).cast("double").alias("_at"))
    return sorted(set(at.approxQuantile("_at", [i / blocks for i in range(1, blocks)], 0.1 / blocks)))


def _in_blocks(df: DataFrame, order_col: str, cuts: list[float]) -> DataFrame:
    if not cuts:
        return df.withColumn("_block", F.lit(0.0))
    splits = [float("-inf"), *cuts, float("inf")]
    return Bucketizer(splits=splits, inputCol="_at", outputCol="_block").transform(
        df.withColumn("_at", F.col(order_col).cast("double"))).drop("_at")


def even_blocks(df: DataFrame, order_col: str, rows_per_block: int) -> DataFrame:
    """Add ``_block``: numbers that rise with ``order_col``, each for about as many rows.

    Beyond ``MAX_BLOCKS`` blocks they hold more rows each instead.
    """
    return _in_blocks(df, order_col, _block_cuts(df, order_col, rows_per_block))


def prefix_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                      rows_per_block: int = 1_000_000) -> DataFrame:
    """Add ``out_col``: max of ``value_col`` over rows with a smaller ``order_col``.

    ``order_col`` must be unique and non-NULL.  The first row gets NULL.
    """
    cuts = _block_cuts(df, order_col, rows_per_block)
    with_block = _in_blocks(df, order_col, cuts)
    inside = Window.partitionBy("_block").orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, -1)
    running = F.max(value_col).over(inside)
    if not cuts:  # nothing to carry in
        return with_block.withColumn(out_col, running).drop("_block")
    # Carry-in: the maximum of every earlier block (a list of at most ``MAX_BLOCKS`` rows).
    block_max = with_block.groupBy("_block").agg(F.max(value_col).alias("_bmax"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = F.broadcast(block_max.select("_block", F.max("_bmax").over(earlier).alias("_carry")))
    return (with_block.join(carry, "_block")
            .withColumn(out_col, F.greatest(F.col("_carry"), running))
            .drop("_block", "_carry"))


def window_counts(own: DataFrame, look: DataFrame, entity: str, width_micros: int) -> DataFrame:
    """Count, for each ``own`` row, rows in ``[t, t + width)`` of its entity.

    Both inputs carry ``entity``, ``_us`` (microseconds) and ``_bucket``
    (``_us // width``).  ``look`` holds the rows that may fall in windows
    starting in their previous bucket; they are copied there before counting.
    """
    mine = own.withColumn("_own", F.lit(True))
    ahead = look.withColumn("_bucket", F.col("_bucket") - 1).withColumn("_own", F.lit(False))
    w = (Window.partitionBy(entity, "_bucket").orderBy("_us")
         .rangeBetween(0, width_micros - 1))
    return (mine.unionByName(ahead, allowMissingColumns=True)
            .withColumn("_n", F.count(F.lit(1)).over(w))
            .filter(F.col("_own")).drop("_own"))


def best_window(counted: DataFrame, entity: str, ts_col: str) -> DataFrame:
    """Per entity: the largest ``_n`` and the earliest start reaching it, as a struct."""
    return counted.groupBy(entity).agg(
        F.max(F.struct(F.col("_n"), (-F.col("_us")).alias("_neg"),
                       F.col(ts_col).alias("_start"))).alias("_best"))


def max_rows_in_window(df: DataFrame, entity: str, ts_micros: str | Column,
                       width_micros: int, ts_col: str) -> DataFrame:
    """Per entity: the largest count of rows in ``[t, t + width)`` and the earliest such t.

    Returns ``entity, max_in_window, window_start`` where ``window_start`` is
    the value of ``ts_col`` of the row that starts the best window.
    """
    us = F.col(ts_micros) if isinstance(ts_micros, str) else ts_micros
    base = df.select(F.col(entity), F.col(ts_col), us.alias("_us"))
    base = base.withColumn("_bucket", F.floor(F.col("_us") / F.lit(width_micros)).cast("long"))
    best = best_window(window_counts(base, base, entity, width_micros), entity, ts_col)
    return best.select(entity, F.col("_best._n").alias("max_in_window"),
                       F.col("_best._start").alias("window_start"))


def rows_near(df: DataFrame, entity: str, ts_micros: str | Column, width_micros: int,
              out_col: str, counted: Column | None = None) -> DataFrame:
    """Add ``out_col``: rows of the same entity with time in ``[t - width, t + width]``.

    The row itself is counted.  With ``counted`` only rows that meet it count.
    Rows are bucketed by ``width``; their entity and time are copied into the
    neighbouring buckets, so each window is complete inside one
    (entity, bucket) partition and a hot entity spreads over its buckets.
    """
    us = F.col(ts_micros) if isinstance(ts_micros, str) else ts_micros
    base = df.withColumn("_us", us).withColumn(
        "_bucket", F.floor(F.col("_us") / F.lit(width_micros)).cast("long"))
    counts = F.lit(True) if counted is None else F.coalesce(counted, F.lit(False))
    own = F.col("_step") == 0
    steps = F.when(F.col("_counts"), F.array(F.lit(0), F.lit(-1), F.lit(1))).otherwise(F.array(F.lit(0)))
    # Copied in one pass, so that ``df`` is computed once; copies carry no other columns.
    spread = base.withColumn("_counts", counts).withColumn("_step", F.explode(steps)).select(
        *[F.col(c) if c == entity else F.when(own, F.col(c)).alias(c) for c in df.columns],
        "_us", "_counts", (F.col("_bucket") + F.col("_step")).alias("_bucket"), own.alias("_own"))
    w = (Window.partitionBy(entity, "_bucket").orderBy("_us")
         .rangeBetween(-width_micros, width_micros))
    found = spread.withColumn(out_col, F.count_if("_counts").over(w))
    return found.filter(F.col("_own")).drop("_own", "_counts", "_bucket", "_us")
