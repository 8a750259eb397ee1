"""The nightly load: stage the feeds, build the star schema, publish reports.

Every step writes into one run folder (see ``tellerflow.sources.store``):

1. ``stage_feeds``: each feed is reduced to one row per key
   (``stage_by_key``; a NULL key or a key with two different rows fails the
   write) and upserted into the previous committed staging table.
2. ``build_star_schema``: dimensions (parents first) and the fact are built
   from the written staging tables and written; text limits, decimal
   precision and date parsing fail the write on bad values.  Keys and
   relations are then checked on the written tables, reading only key
   columns.
3. The run is committed.  A failed check raises before the commit, so the
   previous run stays the one readers see, and a rerun after a stop starts a
   fresh run from the last committed staging; upserts are idempotent, so it
   equals one clean run.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tellerflow import schemas as S
from tellerflow.operators.keys import (assert_empty, key_violations, relation_orphans,
                                       some_rows, stage_by_key, upsert_by_key)
from tellerflow.plans import reports as R
from tellerflow.plans import warehouse as W
from tellerflow.sources import store
from tellerflow.sources.csv import cast_by_map, read_csv_text


def _counts(spark: SparkSession, run_dir: str, tables: list[str],
            name_col: str = "table_name") -> DataFrame:
    parts = [store.read_table(spark, run_dir, t)
             .agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias(name_col), "row_count") for t in tables]
    return reduce(DataFrame.unionByName, parts)


def counted(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """The rows, and their number ``n`` once the job that reads them has run."""
    seen = Observation()
    return rows.observe(seen, F.count(F.lit(1)).alias("n")), seen


def stage_feed(spark: SparkSession, feed: DataFrame, spec: S.FeedSpec, run_dir: str,
               previous_run: str | None = None) -> DataFrame:
    """Upsert one feed into its staging table; returns the written table.

    The target is the staging table of ``previous_run`` (empty when None).
    """
    batch = stage_by_key(feed.select(*spec.names), spec.key, spec.staging)
    target = None
    if previous_run and store.has_table(spark, previous_run, spec.staging):
        target = store.read_table(spark, previous_run, spec.staging)
    store.write_table(upsert_by_key(target, batch, spec.key), run_dir, spec.staging)
    return store.read_table(spark, run_dir, spec.staging)


def stage_feeds(spark: SparkSession, feeds: dict[str, DataFrame], run_dir: str,
                previous_run: str | None = None,
                specs: tuple[S.FeedSpec, ...] = S.LOAD_FEEDS) -> dict[str, DataFrame]:
    """Stage every feed of ``specs``, side by side; returns the staging tables by feed name."""
    staged = store.together(lambda s: stage_feed(spark, feeds[s.feed], s, run_dir, previous_run), specs)
    return {s.feed: table for s, table in zip(specs, staged)}


# Parents before children; each entry names the staging feeds it reads.
BUILD_ORDER = ("dim_branches", "dim_channels", "dim_date", "dim_customers", "dim_accounts",
                "fact_transaction")
_PARENTS = {"dim_customers": {"dim_branches"},
            "dim_accounts": {"dim_customers", "dim_branches"},
            "fact_transaction": {"dim_branches", "dim_channels", "dim_date", "dim_customers",
                                 "dim_accounts"}}

# The feeds that each table is built from.
FEEDS_OF = {"dim_branches": ("branches",), "dim_channels": ("channels",),
            "dim_date": ("calendar_days",), "dim_customers": ("customers",),
            "dim_accounts": ("accounts",), "fact_transaction": ("transactions", "fraud_labels")}


def _with_parents(tables) -> list[str]:
    want = set(tables)
    changed = True
    while changed:
        changed = False
        for t in list(want):
            for p in _PARENTS.get(t, ()):
                if p not in want:
                    want.add(p)
                    changed = True
    return [t for t in BUILD_ORDER if t in want]


def build_table(name: str, staged: Mapping[str, DataFrame], as_of) -> DataFrame:
    """One warehouse table from the staging tables, given by feed name."""
    if name == "dim_branches":
        return W.dim_branches(staged["branches"], as_of)
    if name == "dim_channels":
        return W.dim_channels(staged["channels"])
    if name == "dim_date":
        return W.dim_date(staged["calendar_days"])
    if name == "dim_customers":
        return W.dim_customers(staged["customers"], as_of)
    if name == "dim_accounts":
        return W.dim_accounts(staged["accounts"], as_of)
    return W.fact_transaction(staged["transactions"], staged["fraud_labels"])


def check_relations(spec: S.TableSpec, child: DataFrame,
                    tables: Mapping[str, DataFrame]) -> None:
    """Fail when a non-NULL foreign key of ``spec`` has no parent row in ``tables``."""
    if not spec.parents:
        return
    rels = [(f"{spec.name}.{column} has values missing from {parent}", column,
             tables[parent], parent_key)
            for column, parent, parent_key in spec.parents]
    found = some_rows(relation_orphans(child, rels))
    if found:
        raise ValueError(f"{found[0]['relation']}: {[r.asDict() for r in found]}")


def build_star_schema(spark: SparkSession, staged: dict[str, DataFrame], run_dir: str,
                      as_of: _dt.date | str | None = None,
                      tables=BUILD_ORDER) -> list[str]:
    """Build, write and check the requested tables (and their parents), side by side."""
    names = _with_parents(tables)

    def write(name: str) -> DataFrame:
        store.write_table(build_table(name, staged, as_of), run_dir, name)
        return store.read_table(spark, run_dir, name)

    built = dict(zip(names, store.together(write, names)))
    store.together(lambda name: check_written(name, built), names)
    return names


def check_written(name: str, built: Mapping[str, DataFrame]) -> None:
    """Check the key and the relations of a written warehouse table."""
    spec, written = S.TABLES_BY_NAME[name], built[name]
    if name != "fact_transaction":
        # Dimensions are small: recheck the key on what was written.  The
        # fact's key is unique by construction (both inputs passed the
        # staging gate and the label join is on that key).
        assert_empty(key_violations(written.select(spec.key), spec.key),
                     f"{name}: repeated or NULL {spec.key}")
    check_relations(spec, written, built)


def load_warehouse(spark: SparkSession, feeds: dict[str, DataFrame], root: str,
                   as_of: _dt.date | str | None = None) -> DataFrame:
    """The whole nightly job; returns row counts of the 13 tables it wrote."""
    previous = store.latest_run(spark, root)
    run_dir = store.new_run(root)
    staged = stage_feeds(spark, feeds, run_dir, previous)
    built = build_star_schema(spark, staged, run_dir, as_of)
    store.commit(spark, run_dir)
    return _counts(spark, run_dir, [s.staging for s in S.LOAD_FEEDS] + built)


def stage_all_feeds(spark: SparkSession, feeds: dict[str, DataFrame], root: str) -> DataFrame:
    """The ingest step alone: rows read per feed and rows staged per table.

    The rows read are counted while they are staged, not by reading the feeds again.
    """
    previous = store.latest_run(spark, root)
    run_dir = store.new_run(root)
    read = {}
    for spec in S.LOAD_FEEDS:
        feed, read[spec.staging] = counted(feeds[spec.feed])
        stage_feed(spark, feed, spec, run_dir, previous)
    store.commit(spark, run_dir)
    feed_rows = spark.createDataFrame([(name, rows.get["n"]) for name, rows in read.items()],
                                      "table_name string, feed_rows long")
    staged_rows = _counts(spark, run_dir, [s.staging for s in S.LOAD_FEEDS]) \
        .withColumnRenamed("row_count", "staged_rows")
    return feed_rows.join(staged_rows, "table_name")


def build_from_feeds(spark: SparkSession, feeds: dict[str, DataFrame], root: str,
                     as_of: _dt.date | str | None = None, tables=BUILD_ORDER) -> str:
    """Stage the feeds needed by ``tables`` and build them in a new committed run."""
    needed = _with_parents(tables)
    specs = tuple(s for s in S.LOAD_FEEDS if any(s.feed in FEEDS_OF[t] for t in needed))
    run_dir = store.new_run(root)
    staged = stage_feeds(spark, feeds, run_dir, None, specs)
    build_star_schema(spark, staged, run_dir, as_of, tables)
    store.commit(spark, run_dir)
    return run_dir


def build_counts(spark: SparkSession, feeds: dict[str, DataFrame], root: str,
                 as_of: _dt.date | str | None = None) -> DataFrame:
    """The transform step: the six tables built from staged feeds, with row counts."""
    run_dir = build_from_feeds(spark, feeds, root, as_of)
    return _counts(spark, run_dir, list(BUILD_ORDER))


def warehouse_tables(spark: SparkSession, run_dir: str) -> dict[str, DataFrame]:
    return {t: store.read_table(spark, run_dir, t) for t in BUILD_ORDER}


REPORT_NAMES = ("daily_transactions", "top_customers", "segment_distribution",
                "branch_performance", "channel_weekly", "product_performance", "top_fraud",
                "repeated_failures")


def standard_reports(w: dict[str, DataFrame]) -> dict[str, DataFrame]:
    fact = w["fact_transaction"]
    return {
        "daily_transactions": R.daily_transactions(fact, w["dim_date"]),
        "top_customers": R.top_customers(fact, w["dim_customers"]),
        "segment_distribution": R.segment_distribution(w["dim_customers"]),
        "branch_performance": R.branch_performance(fact, w["dim_branches"]),
        "channel_weekly": R.channel_weekly(fact, w["dim_channels"], w["dim_date"]),
        "product_performance": R.product_performance(fact, w["dim_accounts"]),
        "top_fraud": R.top_fraud(fact, w["dim_customers"], w["dim_channels"]),
        "repeated_failures": R.repeated_failures(fact),
    }


def refresh_reports(spark: SparkSession, warehouse_run: str, root: str) -> DataFrame:
    """Run the eight reports over a committed warehouse run and store each as a table."""
    run_dir = store.new_run(root, "reports")
    for name, df in standard_reports(warehouse_tables(spark, warehouse_run)).items():
        store.write_table(df, run_dir, name)
    store.commit(spark, run_dir)
    return _counts(spark, run_dir, list(REPORT_NAMES), name_col="report_name")


def append_fact(spark: SparkSession, fact_path: str, staged_tx: DataFrame,
                staged_labels: DataFrame, dims_run: str) -> None:
    """Append new transactions to an existing fact table in strict append mode.

    The rows are converted by the fact's own rules; a transaction_id already
    in the fact, or a foreign key without a parent in ``dims_run``, fails the
    append before anything is written.
    """
    rows = W.fact_transaction(staged_tx, staged_labels)
    existing = spark.read.parquet(fact_path).select("transaction_id")
    clash = staged_tx.select("transaction_id").join(existing, "transaction_id", "left_semi")
    assert_empty(clash, "append would repeat transaction_id already in the fact")
    rels = [(f"appended {column} values missing from {parent}", column,
             store.read_table(spark, dims_run, parent), parent_key)
            for column, parent, parent_key in S.FACT_TRANSACTION.parents]
    found = some_rows(relation_orphans(rows, rels))
    if found:
        raise ValueError(f"{found[0]['relation']}: {[r.asDict() for r in found]}")
    rows.write.mode("append").parquet(fact_path)


def create_tables(spark: SparkSession, run_dir: str) -> DataFrame:
    """Create the 7 staging and 6 warehouse tables that are absent; leave others untouched.

    Returns table_name, whether it already existed, and its row count now.
    """
    files = store.Files(spark, run_dir)
    shapes = [(s.staging, s.schema) for s in S.LOAD_FEEDS] + \
             [(t.name, t.schema) for t in S.WAREHOUSE_TABLES]
    existed = {}
    for name, schema in shapes:
        path = store.table_path(run_dir, name)
        existed[name] = files.exists(path)
        if not existed[name]:
            spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    parts = [store.read_table(spark, run_dir, n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), F.lit(existed[n]).alias("existed"), "row_count")
             for n, _ in shapes]
    return reduce(DataFrame.unionByName, parts)


# The expected rows as DuckDB SQL over the raw feeds.
def _stage_sql(feed: str) -> str:
    return f"SELECT DISTINCT * FROM {feed}"


STAGE_BRANCHES_SQL = _stage_sql("branches")
STAGE_CHANNELS_SQL = _stage_sql("channels")
STAGE_DATES_SQL = _stage_sql("calendar_days")
STAGE_CUSTOMERS_SQL = _stage_sql("customers")
STAGE_ACCOUNTS_SQL = _stage_sql("accounts")
STAGE_TRANSACTIONS_SQL = _stage_sql("transactions")
STAGE_FRAUD_LABELS_SQL = _stage_sql("fraud_labels")

STAGE_ALL_FEEDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.staging}' AS table_name, (SELECT count(*) FROM {s.feed}) AS feed_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {s.feed})) AS staged_rows"
    for s in S.LOAD_FEEDS)

BUILD_STAR_SCHEMA_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM {f})) AS row_count"
    for t, f in (("dim_branches", "branches"), ("dim_channels", "channels"),
                 ("dim_date", "calendar_days"), ("dim_customers", "customers"),
                 ("dim_accounts", "accounts"), ("fact_transaction", "transactions")))

LOAD_WAREHOUSE_SQL = STAGE_ALL_FEEDS_SQL.replace("feed_rows, ", "feed_rows_unused, ") \
    .replace("AS staged_rows", "AS row_count")
LOAD_WAREHOUSE_SQL = "SELECT table_name, row_count FROM (" + LOAD_WAREHOUSE_SQL + \
    ")\nUNION ALL\n" + BUILD_STAR_SCHEMA_SQL


def ingest_csv(spark: SparkSession, path: str, spec: S.FeedSpec, run_dir: str,
               previous_run: str | None = None, multiline: bool = False) -> int:
    """Stage one headed CSV feed: read as text, cast to staging types, upsert by key.

    Returns the number of data lines read (repeats included), as a loader
    reports it, not the number of rows changed.
    """
    text, lines = counted(read_csv_text(spark, path, spec.names, multiline=multiline))
    typed = cast_by_map(text, spec.cast_map(), spec.feed)
    stage_feed(spark, typed, spec, run_dir, previous_run)
    return lines.get["n"]
