"""Stream jobs over the transaction and correction feeds.

Every job reads a file stream, handles each micro-batch in ``foreachBatch``
with ordinary DataFrame operations, and keeps its state in tables on the
shared file system (``tellerflow.streaming.state``), with the stream's own
checkpoint next to them.  A stopped job restarts from its checkpoint; a
replayed micro-batch finds its writes already committed and changes nothing.

Repeats are detected against a history of the transaction ids already seen,
so a copy arriving in a later micro-batch counts once.  History is read only
for the event days (or times) the batch touches, which Parquet statistics
prune.  No watermark drops data: rows of any lateness (45 days and more) are
folded into the results, because results are merged per batch instead of
being finalised when a window closes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tellerflow import schemas as S
from tellerflow.functions import columns as C
from tellerflow.operators.keys import stage_by_key, upsert_by_key
from tellerflow.operators.sequences import best_window, window_counts
from tellerflow.sources import store
from tellerflow.streaming.state import SegmentTable, VersionedTable

DAY_HISTORY = T.StructType([T.StructField("transaction_id", T.LongType()),
                            T.StructField("day", T.DateType())])


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files at ``path`` (a folder, a glob or one file)."""
    files = store.Files(spark, path)
    if files.exists(path) and not files.is_dir(path):
        # A single file: a one-name glob makes it a valid stream source.
        parent, name = path.rstrip("/").rsplit("/", 1)
        path = f"{parent}/{{{name}}}"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, handler, root: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    q = (stream.writeStream.foreachBatch(handler)
         .option("checkpointLocation", f"{root}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _fresh(batch: DataFrame, history: SegmentTable, batch_id: int, day: str = "day") -> DataFrame:
    """Rows of the batch whose transaction_id no earlier batch delivered.

    Exact copies share their event day, so only those days of the history
    are read.
    """
    rows = batch.dropDuplicates()
    days = rows.agg(F.min(day).alias("lo"), F.max(day).alias("hi")).first()
    if days is None or days["lo"] is None:
        seen = history.read(batch_id).select("transaction_id")
    else:
        seen = (history.read(batch_id)
                .filter(F.col("day").between(days["lo"], days["hi"]) | F.col("day").isNull())
                .select("transaction_id"))
    return rows.join(seen, "transaction_id", "left_anti")


def _with_day(batch: DataFrame) -> DataFrame:
    return batch.withColumn("day", C.parse_date("transaction_date"))


# Staging ------------------------------------------------------------------

STAGED = T.StructType(list(S.TRANSACTIONS.schema.fields) +
                      [T.StructField("_row_hash", T.LongType())])
# Ids follow the order of arrival, so a micro-batch meets few blocks of so many ids.
IDS_PER_BLOCK = 1_000_000


def _id_block() -> Column:
    return F.floor(F.col("transaction_id") / IDS_PER_BLOCK)


def row_hash(cols: list[str]) -> Column:
    """A hash of whole rows; the hash function skips NULLs, so their places are hashed too."""
    return F.xxhash64(*cols, *[F.col(c).isNull() for c in cols])


def staging_table(spark: SparkSession, root: str) -> SegmentTable:
    """The staging table that ``stage_transactions_stream`` keeps under ``root``."""
    return SegmentTable(spark, f"{root}/stg_transactions", STAGED,
                        ("id_block", _id_block()))


def stage_micro_batch(table: SegmentTable, batch: DataFrame, batch_id: int,
                      merge_after: int = 32) -> None:
    """Add a micro-batch's new rows; a replayed micro-batch changes nothing.

    Rows are compared with the blocks of ids that the micro-batch touches, not with the whole
    table; an id far from the others adds one block.
    The folders of ``merge_after`` micro-batches are merged into one.
    """
    if table.is_committed(batch_id):
        return
    cols = S.TRANSACTIONS.names
    rows = stage_by_key(batch.select(*cols), "transaction_id", "stg_transactions") \
        .withColumn("_row_hash", row_hash(cols))
    blocks = {r[0] for r in batch.select(_id_block()).distinct().collect()}  # a number per block
    old = table.read(batch_id, blocks).select("transaction_id", F.col("_row_hash").alias("_old"))
    j = rows.join(old, "transaction_id", "left")
    # The check is part of the filter, so that the rows are joined once, while they are written.
    changed = C.fail(F.concat(F.lit("stg_transactions: key arrived again with a different row: "),
                              F.col("transaction_id").cast("string")))
    new = (F.when(F.col("_old").isNull(), True)
           .when(F.col("_old") != F.col("_row_hash"), changed.cast("boolean")).otherwise(False))
    table.append(j.filter(new).drop("_old"), batch_id)
    table.compact(batch_id, merge_after)


def stage_transactions_stream(spark: SparkSession, stream: DataFrame, root: str,
                              merge_after: int = 32) -> DataFrame:
    """Upsert streamed transactions into the keyed staging table; returns it.

    A key arriving again with the same row changes nothing; with a different
    row the job stops with an error.
    """
    table = staging_table(spark, root)
    run_until_caught_up(stream, lambda batch, batch_id: stage_micro_batch(
        table, batch, batch_id, merge_after), root)
    return table.read().select(*S.TRANSACTIONS.names)


# Additive totals ------------------------------------------------------------

def _totals_stream(spark: SparkSession, stream: DataFrame, root: str, keys: list,
                   key_schema: list[T.StructField], rows_filter) -> VersionedTable:
    history = SegmentTable(spark, f"{root}/seen", DAY_HISTORY)
    schema = T.StructType(key_schema + [T.StructField("tx_count", T.LongType()),
                                        T.StructField("tx_value", T.DecimalType(28, 3))])
    totals = VersionedTable(spark, f"{root}/totals", schema)
    names = [f.name for f in key_schema]

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = _fresh(_with_day(batch), history, batch_id).persist()
        try:
            history.append(fresh.select("transaction_id", "day"), batch_id)
            history.compact(batch_id)
            if totals.is_committed(batch_id):
                return
            added = (fresh.filter(rows_filter).groupBy(*keys)
                     .agg(F.count(F.lit(1)).alias("tx_count"),
                          F.sum("amount").alias("tx_value")))
            merged = (totals.latest(batch_id).unionByName(added)
                      .groupBy(*names)
                      .agg(F.sum("tx_count").alias("tx_count"),
                           F.sum("tx_value").cast("decimal(28,3)").alias("tx_value")))
            totals.write(merged, batch_id)
        finally:
            fresh.unpersist()

    run_until_caught_up(stream, handle, root)
    return totals


def daily_totals_stream(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Daily successful count and value, kept current as rows (late ones too) arrive."""
    totals = _totals_stream(spark, stream, root, [F.col("day")],
                            [T.StructField("day", T.DateType())],
                            C.is_status("status", "SUCCESS"))
    return totals.latest().withColumnRenamed("tx_count", "tx_volume")


def channel_hourly_stream(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Count and value per channel and clock hour of transaction_at, any status."""
    hour = C.hour_start(C.parse_timestamp("transaction_at"))
    totals = _totals_stream(spark, stream, root, [F.col("channel_id"), hour.alias("window_start")],
                            [T.StructField("channel_id", T.LongType()),
                             T.StructField("window_start", T.TimestampNTZType())],
                            F.lit(True))
    return totals.latest()


# Alerts ---------------------------------------------------------------------

ALERTS = T.StructType([
    T.StructField("transaction_id", T.LongType()), T.StructField("account_id", T.LongType()),
    T.StructField("amount", T.DecimalType(18, 3)), T.StructField("fraud_score", T.DecimalType(9, 5)),
    T.StructField("alert_reason", T.StringType()),
])


def fraud_alerts_stream(spark: SparkSession, stream: DataFrame, labels: DataFrame,
                        root: str, threshold: float = 0.7) -> DataFrame:
    """One alert per streamed transaction with a confirmed label or a score above threshold."""
    alerts = SegmentTable(spark, f"{root}/alerts", ALERTS)
    lab = labels.select("transaction_id", F.col("is_fraud").alias("_label"), "fraud_score")
    over = F.col("fraud_score") > F.lit(threshold).cast("decimal(9,5)")
    reason = (F.when(C.text_to_bool("_label"), "confirmed").when(over, "score"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if alerts.is_committed(batch_id):
            return
        rows = batch.select("transaction_id", "account_id", "amount").dropDuplicates()
        found = (rows.join(lab, "transaction_id")
                 .withColumn("alert_reason", reason)
                 .filter(F.col("alert_reason").isNotNull()))
        new = found.join(alerts.read(batch_id).select("transaction_id"), "transaction_id",
                         "left_anti")
        alerts.append(new, batch_id)
        alerts.compact(batch_id)

    run_until_caught_up(stream, handle, root)
    return alerts.read()


VELOCITY_HISTORY = T.StructType([
    T.StructField("transaction_id", T.LongType()), T.StructField("account_id", T.LongType()),
    T.StructField("transaction_at", T.TimestampNTZType()), T.StructField("_us", T.LongType()),
    T.StructField("_bucket", T.LongType()), T.StructField("day", T.DateType()),
])
VELOCITY_BEST = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("_best", T.StructType([T.StructField("_n", T.LongType()),
                                         T.StructField("_neg", T.LongType()),
                                         T.StructField("_start", T.TimestampNTZType())])),
])


def velocity_alerts_stream(spark: SparkSession, stream: DataFrame, root: str,
                           min_rows: int = 5, window_seconds: int = 600) -> DataFrame:
    """Accounts whose busiest ``window_seconds`` window holds at least ``min_rows`` rows.

    Each batch recounts only the windows its new rows can change: those
    starting in the new rows' time buckets and the bucket before.  Counts
    never shrink, so each account's best window merges by maximum.
    """
    width = window_seconds * 1_000_000
    history = SegmentTable(spark, f"{root}/seen", VELOCITY_HISTORY)
    best = VersionedTable(spark, f"{root}/best", VELOCITY_BEST)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ts = C.parse_timestamp("transaction_at")
        rows = (_with_day(batch).filter(F.col("account_id").isNotNull())
                .select("transaction_id", "account_id", ts.alias("transaction_at"), "day")
                .withColumn("_us", C.micros("transaction_at"))
                .withColumn("_bucket", F.floor(F.col("_us") / F.lit(width)).cast("long")))
        fresh = _fresh(rows, history, batch_id).persist()
        try:
            history.append(fresh, batch_id)
            history.compact(batch_id)
            if best.is_committed(batch_id):
                return
            span = fresh.agg(F.min("_us").alias("lo"), F.max("_us").alias("hi")).first()
            if span is None or span["lo"] is None:
                best.write(best.latest(batch_id), batch_id)
                return
            near = (history.read(batch_id)
                    .filter(F.col("_us").between(span["lo"] - 2 * width, span["hi"] + 2 * width))
                    .unionByName(fresh))
            touched = (fresh.select("account_id", "_bucket")
                       .unionByName(fresh.select("account_id", (F.col("_bucket") - 1).alias("_bucket")))
                       .distinct())
            own = near.join(touched, ["account_id", "_bucket"], "left_semi")
            look = near.join(touched.select("account_id", (F.col("_bucket") + 1).alias("_bucket")),
                             ["account_id", "_bucket"], "left_semi")
            counted = window_counts(own, look, "account_id", width)
            merged = (best.latest(batch_id).unionByName(best_window(counted, "account_id",
                                                                    "transaction_at"))
                      .groupBy("account_id").agg(F.max("_best").alias("_best")))
            best.write(merged, batch_id)
        finally:
            fresh.unpersist()

    run_until_caught_up(stream, handle, root)
    return (best.latest().filter(F.col("_best._n") >= min_rows)
            .select("account_id", F.col("_best._n").alias("max_in_window"),
                    F.col("_best._start").alias("window_start")))


# Status corrections -----------------------------------------------------------

CORRECTIONS = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("_last", T.StructType([T.StructField("batch_no", T.IntegerType()),
                                         T.StructField("status", T.StringType())])),
])


def apply_updates_stream(spark: SparkSession, staged_tx: DataFrame, stream: DataFrame,
                         root: str) -> DataFrame:
    """Fold streamed corrections so the highest batch wins whatever the arrival order.

    Returns the staging table with the corrections applied, written as a new
    committed version after the stream has caught up.
    """
    latest = VersionedTable(spark, f"{root}/corrections", CORRECTIONS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if latest.is_committed(batch_id):
            return
        incoming = (batch.select("batch_no", "transaction_id", "status").dropDuplicates()
                    .select("transaction_id", F.struct("batch_no", "status").alias("_last")))
        merged = (latest.latest(batch_id).unionByName(incoming)
                  .groupBy("transaction_id").agg(F.max("_last").alias("_last")))
        latest.write(merged, batch_id)

    run_until_caught_up(stream, handle, root)
    corrections = latest.latest().select("transaction_id", F.col("_last.status").alias("status"))
    out = store.new_run(f"{root}/stg_transactions")
    upsert_by_key(staged_tx, corrections, "transaction_id").write.parquet(out)
    store.commit(spark, out)
    return spark.read.parquet(out)


# The expected rows as DuckDB SQL over the raw feeds: what each stream holds once caught up.
DAILY_TOTALS_SQL = """
SELECT CAST(transaction_date AS DATE) AS day, count(*) AS tx_volume,
       CAST(sum(amount) AS DECIMAL(28,3)) AS tx_value
FROM (SELECT DISTINCT * FROM transactions) WHERE status = 'SUCCESS' GROUP BY 1
"""

CHANNEL_HOURLY_SQL = """
SELECT channel_id, date_trunc('hour', CAST(transaction_at AS TIMESTAMP)) AS window_start,
       count(*) AS tx_count, CAST(sum(amount) AS DECIMAL(28,3)) AS tx_value
FROM (SELECT DISTINCT * FROM transactions) GROUP BY 1, 2
"""

FRAUD_ALERTS_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, account_id, amount FROM transactions),
l AS (SELECT DISTINCT * FROM fraud_labels),
a AS (SELECT t.transaction_id, t.account_id, t.amount, l.fraud_score,
             CASE WHEN lower(l.is_fraud) = 'true' THEN 'confirmed'
                  WHEN l.fraud_score > 0.7 THEN 'score' END AS alert_reason
      FROM t JOIN l USING (transaction_id))
SELECT * FROM a WHERE alert_reason IS NOT NULL
"""
