"""Data-quality audits of the raw feeds, run before a delivery is staged.

Each audit returns a small report DataFrame; none of them fails the job, so a
data team can inspect what a strict load would refuse.  Feeds are read as
delivered: exact repeated rows are removed where the audit says so, and keys
are never assumed unique.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow import schemas as S
from tellerflow.functions import columns as C
from tellerflow.operators.keys import key_violations, relation_orphans
from tellerflow.operators.sequences import max_rows_in_window, prefix_max_before


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def distinct_on(df: DataFrame, feed: str, columns) -> DataFrame:
    """Exact repeats removed, keeping only ``columns`` (plus the feed's key).

    Each feed promises that rows sharing a key are copies, so removing
    repeats from the key and the needed columns equals removing them from
    whole rows, and the shuffle carries only those columns.
    """
    keep = list(S.FEEDS_BY_NAME[feed].key)
    keep += [c for c in columns if c not in keep]
    return df.select(*keep).dropDuplicates()


def _key_text(keys: list[str]):
    if len(keys) == 1:
        return F.col(keys[0]).cast("string")
    return F.concat_ws(":", *[F.col(k).cast("string") for k in keys])


def _null_key(keys: list[str]):
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def primary_key_report(feeds: dict[str, DataFrame],
                       specs: tuple[S.FeedSpec, ...] = S.ALL_FEEDS) -> DataFrame:
    """Key values held by more than one row (exact repeats counted), and NULL keys."""
    parts = []
    for spec in specs:
        keys = list(spec.key)
        v = key_violations(feeds[spec.feed].select(*keys), keys)
        parts.append(v.select(F.lit(spec.feed).alias("table_name"),
                              F.when(_null_key(keys), F.lit(None).cast("string"))
                              .otherwise(_key_text(keys)).alias("key_value"),
                              "row_count"))
    # NULL keys form one group per column combination; fold them into one row.
    return (_union(parts).groupBy("table_name", "key_value")
            .agg(F.sum("row_count").alias("row_count")))


def foreign_key_report(feeds, relations=S.FEED_RELATIONS) -> DataFrame:
    """Orphan child values per relation, after removing exact repeated rows.

    Each child feed is deduplicated and scanned once for all its relations.
    """
    parts = []
    children = []
    for child, *_ in relations:
        if child not in children:
            children.append(child)
    for child in children:
        rels = [(f"{c}.{col}", col, feeds[p], pcol)
                for c, col, p, pcol in relations if c == child]
        rows = distinct_on(feeds[child], child, [r[1] for r in rels])
        parts.append(relation_orphans(rows, rels))
    return _union(parts)


def duplicate_row_report(feeds: dict[str, DataFrame],
                         specs: tuple[S.FeedSpec, ...] = S.ALL_FEEDS) -> DataFrame:
    """Rows, distinct rows, distinct keys, conflicting keys and NULL keys per feed."""
    parts = []
    for spec in specs:
        df = feeds[spec.feed]
        keys = list(spec.key)
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_versions"),
                                          F.sum("_n").alias("_rows"))
        is_null = _null_key(keys)
        parts.append(per_key.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
            F.coalesce(F.sum("_versions"), F.lit(0)).cast("long").alias("distinct_rows"),
            F.count_if(~is_null).alias("distinct_keys"),
            F.count_if(~is_null & (F.col("_versions") > 1)).alias("conflicting_keys"),
            F.coalesce(F.sum(F.when(is_null, F.col("_rows"))), F.lit(0)).cast("long")
            .alias("null_keys"),
        ).select(F.lit(spec.feed).alias("table_name"), "row_count", "distinct_rows",
                 "distinct_keys", "conflicting_keys", "null_keys"))
    return _union(parts)


def balance_consistency(transactions: DataFrame) -> DataFrame:
    """Per upper-cased type: rows checked, rows whose balance_after is off, rows unchecked."""
    t = distinct_on(transactions, "transactions",
                    ["transaction_type", "amount", "balance_before", "balance_after"])
    checked = (F.col("transaction_type").isNotNull() & F.col("amount").isNotNull()
               & F.col("balance_before").isNotNull() & F.col("balance_after").isNotNull())
    expected = C.post_balance("transaction_type", "balance_before", "amount")
    return (t.groupBy(F.upper("transaction_type").alias("transaction_type"))
            .agg(F.count_if(checked).alias("checked"),
                 F.count_if(checked & (F.col("balance_after") != expected)).alias("mismatched"),
                 F.count_if(~checked).alias("unchecked")))


def code_format(feeds: dict[str, DataFrame]) -> DataFrame:
    """Do business codes agree with their ids?  One row per code."""
    checks = [
        ("customer_code", "customers", "customer_code", C.padded_code("CST", "customer_id", 6)),
        ("account_no", "accounts", "account_no", C.padded_code("000", "account_id", 8)),
        ("transaction_code", "transactions", "transaction_code",
         C.padded_code("TRX", "transaction_id", 10)),
        ("label_transaction_code", "fraud_labels", "transaction_code",
         C.padded_code("TRX", "transaction_id", 10)),
        ("reference_no", "transactions", "reference_no",
         C.reference_code("transaction_date", "transaction_id")),
    ]
    needed = {"customers": ["customer_code"], "accounts": ["account_no"],
              "transactions": ["transaction_code", "reference_no", "transaction_date"],
              "fraud_labels": ["transaction_code"]}
    distinct = {}
    parts = []
    for name, feed, code, expected in checks:
        if feed not in distinct:
            distinct[feed] = distinct_on(feeds[feed], feed, needed[feed])
        present = F.col(code).isNotNull()
        parts.append(distinct[feed].agg(
            F.count_if(present).alias("checked"),
            F.count_if(present & ~F.col(code).eqNullSafe(expected)).alias("mismatched"),
            F.count_if(~present).alias("missing"),
        ).select(F.lit(name).alias("check_name"), "checked", "mismatched", "missing"))
    return _union(parts)


def fraud_label_audit(labels: DataFrame, transactions: DataFrame) -> DataFrame:
    """Label counts per issue: orphan, not_success, code_mismatch, flagged_before."""
    tx = (distinct_on(transactions, "transactions",
                      ["transaction_code", "status", "transaction_at"])
          .select("transaction_id", F.col("transaction_code").alias("_tx_code"),
                  F.col("status").alias("_status"),
                  C.try_timestamp("transaction_at").alias("_tx_at"),
                  F.lit(True).alias("_present")))
    lb = labels.dropDuplicates()
    j = lb.join(tx, "transaction_id", "left")
    present = F.col("_present").eqNullSafe(True)
    flagged = C.try_timestamp("flagged_at")
    counts = j.agg(
        F.count_if(~present).alias("orphan"),
        F.count_if(present & ~C.is_status("_status", "SUCCESS")).alias("not_success"),
        F.count_if(present & ~F.col("transaction_code").eqNullSafe(F.col("_tx_code")))
        .alias("code_mismatch"),
        F.count_if(present & (flagged < F.col("_tx_at"))).alias("flagged_before"),
    )
    return counts.unpivot([], ["orphan", "not_success", "code_mismatch", "flagged_before"],
                          "issue", "label_count")


def late_arrivals(transactions: DataFrame, tolerance_seconds: int = 86_400,
                  rows_per_block: int = 1_000_000) -> DataFrame:
    """Per day: rows, rows that arrived late against the arrival order, worst delay.

    Arrival order is ascending transaction_id.  A row is late when its time
    is more than ``tolerance_seconds`` before the latest time among earlier
    arrivals (its high-water mark).
    """
    t = (distinct_on(transactions, "transactions", ["transaction_date", "transaction_at"])
         .select("transaction_id", "transaction_date",
                 C.micros(C.parse_timestamp("transaction_at")).alias("_us")))
    marked = prefix_max_before(t, "transaction_id", "_us", "_hwm", rows_per_block)
    delay = (F.col("_hwm") - F.col("_us")) / F.lit(1_000_000.0)
    late = delay > tolerance_seconds
    return (marked.groupBy(C.parse_date("transaction_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(late).alias("late_rows"),
                 F.max(F.when(late, delay)).alias("max_delay_seconds")))


def velocity_alerts(transactions: DataFrame, min_rows: int = 5,
                    window_seconds: int = 600) -> DataFrame:
    """Accounts with at least ``min_rows`` transactions inside some ``window_seconds`` window."""
    t = (distinct_on(transactions, "transactions", ["account_id", "transaction_at"])
         .filter(F.col("account_id").isNotNull())
         .select("account_id", C.parse_timestamp("transaction_at").alias("transaction_at")))
    best = max_rows_in_window(t, "account_id", C.micros("transaction_at"),
                              window_seconds * 1_000_000, "transaction_at")
    return best.filter(F.col("max_in_window") >= min_rows)


# The expected rows as DuckDB SQL over the raw feeds.
def _pk_sql(table: str, keys: list[str]) -> str:
    kv = keys[0] + "::VARCHAR" if len(keys) == 1 else \
        " || ':' || ".join(f"{k}::VARCHAR" for k in keys)
    null = " OR ".join(f"{k} IS NULL" for k in keys)
    return (f"SELECT '{table}' AS table_name, CASE WHEN {null} THEN NULL ELSE {kv} END AS key_value,"
            f" count(*) AS row_count FROM {table} GROUP BY 2 HAVING count(*) > 1 OR key_value IS NULL")


CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(_pk_sql(s.feed, list(s.key)) for s in S.ALL_FEEDS)


def _fk_sql(child, column, parent, parent_col) -> str:
    return (f"SELECT '{child}.{column}' AS relation, CAST(c.{column} AS VARCHAR) AS orphan_value,"
            f" count(*) AS row_count FROM (SELECT DISTINCT * FROM {child}) c"
            f" WHERE c.{column} IS NOT NULL AND c.{column} NOT IN"
            f" (SELECT {parent_col} FROM {parent} WHERE {parent_col} IS NOT NULL)"
            f" GROUP BY c.{column}")


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(_fk_sql(*r) for r in S.FEED_RELATIONS)


def _dup_sql(table: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    null = " OR ".join(f"{x} IS NULL" for x in keys)
    return (f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,"
            f" (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,"
            f" (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {table} WHERE NOT ({null})))"
            f" AS distinct_keys,"
            f" (SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {table})"
            f" WHERE NOT ({null}) GROUP BY {k} HAVING count(*) > 1)) AS conflicting_keys,"
            f" (SELECT count(*) FROM {table} WHERE {null}) AS null_keys")


DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(_dup_sql(s.feed, list(s.key)) for s in S.ALL_FEEDS)

BALANCE_CONSISTENCY_CHECK_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions),
c AS (SELECT upper(transaction_type) AS transaction_type,
             (transaction_type IS NOT NULL AND amount IS NOT NULL AND balance_before IS NOT NULL
              AND balance_after IS NOT NULL) AS ok,
             CASE WHEN upper(transaction_type) IN ('DEBIT', 'TRANSFER_OUT', 'TARIK_TUNAI', 'PEMBAYARAN')
                  THEN balance_before - amount ELSE balance_before + amount END AS expected,
             balance_after FROM t)
SELECT transaction_type, count(*) FILTER (WHERE ok) AS checked,
       count(*) FILTER (WHERE ok AND balance_after <> expected) AS mismatched,
       count(*) FILTER (WHERE NOT ok) AS unchecked
FROM c GROUP BY transaction_type
"""


def _pad(expr: str, n: int) -> str:
    return f"CASE WHEN length(CAST({expr} AS VARCHAR)) >= {n} THEN CAST({expr} AS VARCHAR) " \
           f"ELSE lpad(CAST({expr} AS VARCHAR), {n}, '0') END"


def _code_sql(name: str, table: str, code: str, expected: str) -> str:
    return (f"SELECT '{name}' AS check_name, count({code}) AS checked,"
            f" count(*) FILTER (WHERE {code} IS NOT NULL AND {code} IS DISTINCT FROM {expected})"
            f" AS mismatched, count(*) FILTER (WHERE {code} IS NULL) AS missing"
            f" FROM (SELECT DISTINCT * FROM {table})")


CODE_FORMAT_CHECK_SQL = "\nUNION ALL\n".join([
    _code_sql("customer_code", "customers", "customer_code", f"'CST' || {_pad('customer_id', 6)}"),
    _code_sql("account_no", "accounts", "account_no", f"'000' || {_pad('account_id', 8)}"),
    _code_sql("transaction_code", "transactions", "transaction_code",
              f"'TRX' || {_pad('transaction_id', 10)}"),
    _code_sql("label_transaction_code", "fraud_labels", "transaction_code",
              f"'TRX' || {_pad('transaction_id', 10)}"),
    _code_sql("reference_no", "transactions", "reference_no",
              f"'REF' || replace(transaction_date, '-', '') || {_pad('transaction_id', 8)}"),
])

FRAUD_LABEL_AUDIT_SQL = """
WITH l AS (SELECT DISTINCT * FROM fraud_labels),
t AS (SELECT DISTINCT transaction_id, transaction_code, status,
             CAST(transaction_at AS TIMESTAMP) AS tx_at FROM transactions),
j AS (SELECT l.*, t.transaction_id IS NOT NULL AS present, t.transaction_code AS tx_code,
             t.status, t.tx_at FROM l LEFT JOIN t USING (transaction_id))
SELECT 'orphan' AS issue, count(*) FILTER (WHERE NOT present) AS label_count FROM j
UNION ALL SELECT 'not_success', count(*) FILTER (WHERE present AND status IS DISTINCT FROM 'SUCCESS') FROM j
UNION ALL SELECT 'code_mismatch',
  count(*) FILTER (WHERE present AND transaction_code IS DISTINCT FROM tx_code) FROM j
UNION ALL SELECT 'flagged_before',
  count(*) FILTER (WHERE present AND CAST(flagged_at AS TIMESTAMP) < tx_at) FROM j
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, transaction_date, CAST(transaction_at AS TIMESTAMP) AS ts
           FROM transactions),
h AS (SELECT *, max(ts) OVER (ORDER BY transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS hwm FROM t),
d AS (SELECT *, epoch_us(hwm) - epoch_us(ts) AS delay_us FROM h)
SELECT CAST(transaction_date AS DATE) AS day, count(*) AS row_count,
       count(*) FILTER (WHERE delay_us > 86400000000) AS late_rows,
       max(delay_us / 1000000.0) FILTER (WHERE delay_us > 86400000000) AS max_delay_seconds
FROM d GROUP BY 1
"""

VELOCITY_ALERTS_SQL = """
WITH t AS (SELECT DISTINCT account_id, transaction_id, CAST(transaction_at AS TIMESTAMP) AS ts
           FROM transactions WHERE account_id IS NOT NULL),
c AS (SELECT a.account_id, a.ts, count(*) AS n
      FROM t a JOIN t b ON a.account_id = b.account_id
       AND b.ts >= a.ts AND b.ts < a.ts + INTERVAL 600 SECOND
      GROUP BY a.account_id, a.transaction_id, a.ts),
m AS (SELECT account_id, max(n) AS max_in_window FROM c GROUP BY account_id)
SELECT m.account_id, m.max_in_window, min(c.ts) AS window_start
FROM m JOIN c ON c.account_id = m.account_id AND c.n = m.max_in_window
WHERE m.max_in_window >= 5
GROUP BY m.account_id, m.max_in_window
"""
