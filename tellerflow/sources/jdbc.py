"""Publishing tables to a relational database for BI tools.

Each table replaces the database table of the same name; the row counts are
read back from the database so the caller sees what the BI tool will see.
Spark writes through one connection per task; ``num_partitions`` caps the
concurrent connections.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], url: str,
                   properties: dict[str, str] | None = None,
                   num_partitions: int = 8) -> DataFrame:
    """Replace each named table in the database; returns (report_name, row_count) read back."""
    props = dict(properties or {})
    for name, df in tables.items():
        (df.coalesce(num_partitions).write.mode("overwrite")
         .option("truncate", False).jdbc(url, name, properties=props))
    parts = [spark.read.jdbc(url, name, properties=props)
             .agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("report_name"), "row_count") for name in tables]
    return reduce(DataFrame.unionByName, parts)
