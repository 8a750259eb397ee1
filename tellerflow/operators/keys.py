"""Keyed tables on plain files: staging gate, upsert, key and relation checks.

Parquet tables have no primary or foreign keys, so these operators give the
warehouse the rules a database would enforce:

- ``stage_by_key`` keeps one copy of exactly repeated rows and fails the job
  when a key is NULL or carries two different rows.  It shuffles once, on the
  key, after copies have collapsed in a partial aggregation.
- ``upsert_by_key`` merges a batch into a target: matched rows take the
  batch's values (NULL included), new keys are added, nothing is deleted.
- ``key_violations`` and ``orphans`` return offending rows for reports and
  for gates that must refuse a load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tellerflow.functions.columns import fail
from tellerflow.sources.store import shared_root


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _key_text(keys: list[str]) -> Column:
    return F.concat_ws(":", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys])


def stage_by_key(batch: DataFrame, key: str | Sequence[str], table: str = "table") -> DataFrame:
    """One row per key; exact repeats kept once; NULL or conflicting keys fail.

    One aggregation on the key keeps the smallest and the largest whole row
    of each key.  Both are partial aggregates, so copies collapse before the
    shuffle (a row repeated a billion times sends one copy per task), the
    only exchange is on the key, and each key holds two rows of state.  The
    key carries different rows exactly when the two differ.  Any job that
    reads the rows fails on a violation.  They stay divided by key, so a join
    on the key does not shuffle them again.
    """
    keys = _keys(key)
    cols = batch.columns
    row = F.struct(*[F.col(c) for c in cols])
    ends = batch.groupBy(*keys).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    null_key = None
    for k in keys:
        null_key = F.col(k).isNull() if null_key is None else (null_key | F.col(k).isNull())
    bad_dup = ~F.col("_lo").eqNullSafe(F.col("_hi"))
    msg_dup = F.concat(F.lit(f"{table}: key carries different rows: "), _key_text(keys))
    msg_null = F.lit(f"{table}: NULL key")
    gate = (F.when(null_key, fail(msg_null).cast("boolean"))
            .when(bad_dup, fail(msg_dup).cast("boolean")).otherwise(F.lit(True)))
    # The partition's number, unknown while planning, keeps later filters from moving below the gate.
    return (ends.filter(gate & (F.spark_partition_id() >= 0))
            .select(*[F.col(c) if c in keys else F.col(f"_lo.{c}").alias(c) for c in cols]))


def upsert_by_key(target: DataFrame | None, batch: DataFrame,
                  key: str | Sequence[str]) -> DataFrame:
    """Merge a staged batch into a target table by key.

    Matched rows take the batch's value in every column the batch carries,
    NULL included; columns the batch lacks keep the target's value on
    matched rows and are NULL on new rows; target rows absent from the batch
    stay.  Applying the same batch twice changes nothing.  The batch must
    already be unique by key (``stage_by_key``).
    """
    keys = _keys(key)
    if target is None:
        return batch
    unknown = [c for c in batch.columns if c not in target.columns]
    if unknown:
        raise ValueError(f"batch has columns the target lacks: {unknown}")
    if set(batch.columns) == set(target.columns):
        kept = target.join(batch.select(*keys), on=keys, how="left_anti")
        return kept.unionByName(batch)
    # Partial batch: full outer join with a presence marker, so an incoming
    # NULL still overwrites (a coalesce would keep the old value).
    b = batch.select(*[F.col(c).alias(c) if c in keys else F.col(c).alias(f"_new_{c}")
                       for c in batch.columns]).withColumn("_in_batch", F.lit(True))
    j = target.join(b, on=keys, how="full_outer")
    present = F.col("_in_batch").eqNullSafe(F.lit(True))
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in batch.columns:
            out.append(F.when(present, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def key_violations(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Key values held by more than one row, and one row for NULL keys.

    Returns the key columns and ``row_count``.  A partial count runs before
    the shuffle, so a hot key costs one row per task.
    """
    keys = _keys(key)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    null_key = None
    for k in keys:
        null_key = F.col(k).isNull() if null_key is None else (null_key | F.col(k).isNull())
    return counts.filter((F.col("row_count") > 1) | null_key)


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-NULL child values with no parent row, with their row counts.

    The child side is aggregated to distinct values first (partial counts
    before the shuffle), so the anti join only sees one row per value.
    """
    values = (child.filter(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("_value"))
              .agg(F.count(F.lit(1)).alias("row_count")))
    parents = parent.select(F.col(parent_column).alias("_value")).distinct()
    return values.join(parents, on="_value", how="left_anti")


def relation_orphans(child: DataFrame, relations) -> DataFrame:
    """Orphans of several foreign keys of one child table, in one pass over it.

    ``relations`` holds (name, child column, parent DataFrame, parent column).
    The child's key columns are unpivoted into (relation, value) pairs and
    counted with a partial aggregation; parents contribute their distinct key
    values under the same relation name, and one anti join keeps the values
    without a parent.  Values compare as whole numbers if all keys are, which
    is faster, and otherwise as text, so that text keys such as dates mix in.
    """
    whole = all(dict(side.dtypes)[column] in ("tinyint", "smallint", "int", "bigint")
                for _, child_col, parent, parent_col in relations
                for side, column in ((child, child_col), (parent, parent_col)))
    kind = "bigint" if whole else "string"
    names = F.array(*[F.lit(name) for name, _, _, _ in relations])
    fan_out = F.explode(F.array(*[
        F.struct(F.lit(i).alias("relation"), F.col(column).cast(kind).alias("orphan_value"))
        for i, (_, column, _, _) in enumerate(relations)])).alias("_pair")
    pairs = child.select(fan_out).select("_pair.relation", "_pair.orphan_value")
    counts = (pairs.filter(F.col("orphan_value").isNotNull())
              .groupBy("relation", "orphan_value").agg(F.count(F.lit(1)).alias("row_count")))
    keys = None
    for i, (_, _, parent, parent_col) in enumerate(relations):
        part = parent.select(F.lit(i).alias("relation"), F.col(parent_col).cast(kind).alias("orphan_value"))
        keys = part if keys is None else keys.unionByName(part)
    return (counts.join(keys.distinct(), ["relation", "orphan_value"], "left_anti")
            .select(names[F.col("relation")].alias("relation"),
                    F.col("orphan_value").cast("string").alias("orphan_value"), "row_count"))


def some_rows(df: DataFrame, n: int = 5) -> list[Row]:
    """Up to ``n`` rows of a check that should find none.

    All partitions are searched at once; ``take`` would try one, then a few more, and so on.
    """
    return df.limit(n).agg(F.collect_list(F.struct(*df.columns)).alias("found")).first().found


def assert_empty(df: DataFrame, message: str) -> None:
    """Fail the load when the check returned any row; shows a few of them."""
    found = some_rows(df)
    if found:
        raise ValueError(f"{message}: {[r.asDict() for r in found]}")


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast a side only after proving it has at most ``max_rows`` rows.

    The proof is a limited count, which stops after ``max_rows + 1`` rows.
    Larger sides are returned unchanged and join by shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def skew_aware_join(rows: DataFrame, per_key: DataFrame, key: str, count_col: str,
                    hot_rows: int = 1_000_000, max_hot_keys: int = 1_000_000,
                    how: str = "inner", materialize: bool = True) -> DataFrame:
    """Join raw rows to a one-row-per-key table, splitting hot keys off.

    ``per_key[count_col]`` holds how many rows each key has.  Keys above
    ``hot_rows`` are joined through a broadcast of just those keys (there
    can be at most total_rows / hot_rows of them; the broadcast is still
    proven at most ``max_hot_keys`` rows), so a key holding a third of all
    rows is joined map-side on every task.  The other keys join by shuffle,
    where no partition can exceed ``hot_rows`` rows of one key.  Without any
    such key it is one plain join, so ``rows`` are computed once.

    With ``materialize`` the one-row-per-key table is checkpointed first (to
    the cluster's checkpoint folder), so the size check and both joins read
    it instead of aggregating the rows again.
    """
    if materialize:
        shared_root(per_key.sparkSession)
        per_key = per_key.checkpoint(eager=True)
    hot = per_key.filter(F.col(count_col) > hot_rows)
    if hot.isEmpty():
        return rows.join(per_key, key, how)
    cool = per_key.filter(~(F.col(count_col) > hot_rows) | F.col(count_col).isNull())
    hot_side = bounded_broadcast(hot, max_hot_keys)
    hot_keys = hot.select(key)
    rest = rows.join(F.broadcast(hot_keys) if hot_side is not hot else hot_keys, key, "left_anti")
    return rows.join(hot_side, key, "inner").unionByName(rest.join(cool, key, how))
