"""Running SQL kept in a file against staging and warehouse tables.

A file holds one statement, or several between ``BEGIN`` and ``END`` with variables,
conditions and loops.  It names a table as ``{table}`` and a parameter as ``:name``.
Spark SQL plans it like any other query, and the session's own views are left alone.
"""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path
from string import Formatter
from typing import Any

from pyspark.sql import DataFrame, SparkSession

SQL_DIR = Path(__file__).parent / "sql"
MONTHLY_BRANCH_TYPE_SQL_PATH = str(SQL_DIR / "monthly_branch_type_summary.sql")
MONTH_CLOSE_SQL_PATH = str(SQL_DIR / "month_close.sql")


def run_sql_text(spark: SparkSession, text: str, tables: Mapping[str, DataFrame],
                 parameters: Mapping[str, Any] | None = None) -> DataFrame:
    """Run the SQL; of ``tables``, only those that it names are planned.

    Several statements run at once and in order, and the first that fails ends the job with its
    error.  They return the rows of their last query, which pass through the driver:
    that is for reports, while large results are written to tables by the statements.
    """
    named = {n: tables[n] for _, n, _, _ in Formatter().parse(text) if n}
    return spark.sql(text.strip().rstrip(";"), args=dict(parameters or {}), **named)


def run_sql_path(spark: SparkSession, path: str, tables: Mapping[str, DataFrame],
                 parameters: Mapping[str, Any] | None = None) -> DataFrame:
    """Run the SQL held in the file at ``path`` (read on the driver)."""
    return run_sql_text(spark, Path(path).read_text(encoding="utf-8"), tables, parameters)


# The expected rows of the packaged summary as DuckDB SQL over the warehouse tables.
MONTHLY_BRANCH_TYPE_SUMMARY_SQL = """
SELECT CAST(f.date_id // 10000 AS INTEGER) AS year,
       CAST(f.date_id // 100 % 100 AS INTEGER) AS month, b.branch_type,
       CAST(sum(f.amount) FILTER (WHERE f.status = 'SUCCESS') AS DECIMAL(25,2)) AS tx_value,
       count(*) FILTER (WHERE f.is_fraud) AS fraud_count
FROM fact_transaction f JOIN dim_branches b ON f.branch_id = b.branch_id
GROUP BY ALL
"""

# The expected rows of the month close as DuckDB SQL over the warehouse tables.
MONTH_CLOSE_SQL = """
WITH booked AS (
  SELECT * FROM fact_transaction
  WHERE date_id // 100 = (SELECT max(date_id) // 100 FROM fact_transaction)
)
SELECT CAST(f.date_id // 100 AS INTEGER) AS month, f.branch_id, b.branch_name,
       count(*) FILTER (WHERE f.status = 'SUCCESS') AS tx_count,
       CAST(sum(f.amount) FILTER (WHERE f.status = 'SUCCESS') AS DECIMAL(25,2)) AS tx_value,
       count(*) FILTER (WHERE f.status = 'FAILED') AS failed_count,
       count(*) FILTER (WHERE f.is_fraud) AS fraud_count
FROM booked f JOIN dim_branches b ON f.branch_id = b.branch_id
GROUP BY ALL
"""
