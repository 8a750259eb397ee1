"""Late status corrections applied to the staged transactions.

Corrections arrive in numbered batches; each names (transaction_id, status)
at most once.  Applying them in ascending batch order means each id ends
with the status of the highest batch naming it.  That lets every pending
batch be merged in one pass: per id, the correction of the highest batch is
kept (one aggregation on transaction_id) and upserted once.  ``per_batch``
applies and records batches one at a time instead, for an audit trail per
batch.

Progress is durable: state folders are named after the last batch they
contain and are committed only after the write succeeds, so a restart
resumes from the newest committed state and never skips or reorders a batch.
The first state holds the whole table.  Each later one holds only the
corrections of its batches, and its marker lists the folders that make up the
table, which readers merge.  After ``STATES_PER_TABLE`` of them the table is
written in whole again.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.operators.keys import stage_by_key, upsert_by_key
from tellerflow.sources import store

_PREFIX = "applied"
STATES_PER_TABLE = 32


def state_name(root: str, batch: int) -> str:
    """A fresh folder for the state after ``batch``; ``last_applied`` finds it once committed."""
    return store.new_run(root, f"{_PREFIX}-{batch:010d}")


def last_applied(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """(last applied batch, its state folder) from the newest committed state."""
    fs = store.Files(spark, root)
    best = None
    for name in fs.subdirs(root):
        if name.startswith(_PREFIX + "-") and fs.exists(f"{root}/{name}/{store.COMMITTED}"):
            batch = int(name.split("-")[1])
            if best is None or (batch, name) > best[:2]:
                best = (batch, name, f"{root}/{name}")
    return None if best is None else (best[0], best[2])


def net_corrections(updates: DataFrame) -> DataFrame:
    """Per transaction_id, the status of the highest batch naming it."""
    return corrections_of(updates).select("transaction_id", "status")


def corrections_of(updates: DataFrame) -> DataFrame:
    """Per transaction_id, the number and the status of the highest batch naming it."""
    one = stage_by_key(updates.select("batch_no", "transaction_id", "status"),
                       ["batch_no", "transaction_id"], "transaction_updates")
    return _highest(one)


def _highest(corrections: DataFrame) -> DataFrame:
    """Per transaction_id, the correction of the highest batch."""
    best = corrections.groupBy("transaction_id").agg(F.max(F.struct("batch_no", "status")).alias("_last"))
    return best.select("transaction_id", "_last.*")


def _folders(spark: SparkSession, state: str) -> list[str]:
    """The folders that make up a committed state: a whole table, then later corrections."""
    note = store.Files(spark, state).read_text(f"{state}/{store.COMMITTED}")
    root = state.rsplit("/", 1)[0]
    return [f"{root}/{name}" for name in json.loads(note)] if note.startswith("[") else [state]


def _table(spark: SparkSession, folders: list[str]) -> DataFrame:
    whole, *later = folders
    rows = store.spark_read(spark, whole)
    if not later:
        return rows
    corrections = _highest(spark.read.parquet(*later)).select("transaction_id", "status")
    return upsert_by_key(rows, corrections, "transaction_id")


def apply_transaction_updates(spark: SparkSession, staged_tx: DataFrame, updates: DataFrame,
                              root: str, through_batch: int | None = None,
                              per_batch: bool = False) -> DataFrame:
    """Apply every pending batch (up to ``through_batch``) and return the staging table."""
    state = last_applied(spark, root)
    done = state[0] if state else None
    folders = _folders(spark, state[1]) if state else []
    pending = updates.filter(F.col("batch_no").isNotNull())
    if done is not None:
        pending = pending.filter(F.col("batch_no") > done)
    if through_batch is not None:
        pending = pending.filter(F.col("batch_no") <= through_batch)
    # The distinct batch numbers: one small row per batch.
    batches = sorted(r["batch_no"] for r in pending.select("batch_no").distinct().collect())
    if not batches:
        return _table(spark, folders) if folders else staged_tx
    steps = [[b] for b in batches] if per_batch else [batches]
    for step in steps:
        batch = pending.filter(F.col("batch_no").isin(step))
        out = state_name(root, step[-1])
        if 0 < len(folders) < STATES_PER_TABLE:
            corrections_of(batch).write.parquet(out)
            folders = [*folders, out]
        else:
            current = _table(spark, folders) if folders else staged_tx
            upsert_by_key(current, net_corrections(batch), "transaction_id").write.parquet(out)
            folders = [out]
        store.commit(spark, out, json.dumps([f.rsplit("/", 1)[1] for f in folders]))
    return _table(spark, folders)


# The expected rows as DuckDB SQL over the raw feeds: the staging table after every batch.
APPLY_TRANSACTION_UPDATES_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions),
u AS (SELECT DISTINCT * FROM transaction_updates),
last AS (SELECT transaction_id, max(batch_no) AS b FROM u GROUP BY transaction_id),
fixed AS (SELECT u.transaction_id, u.status FROM u JOIN last
          ON u.transaction_id = last.transaction_id AND u.batch_no = last.b)
SELECT coalesce(t.transaction_id, f.transaction_id) AS transaction_id, t.transaction_code,
       t.account_id, t.customer_id, t.branch_id, t.channel_id, t.transaction_date,
       t.transaction_at, t.transaction_type, t.amount, t.balance_before, t.balance_after,
       CASE WHEN f.transaction_id IS NOT NULL THEN f.status ELSE t.status END AS status,
       t.reference_no
FROM t FULL OUTER JOIN fixed f ON t.transaction_id = f.transaction_id
"""
