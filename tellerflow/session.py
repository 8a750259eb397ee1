"""Session settings the jobs are designed around, for large clusters.

Nothing here is applied implicitly: a scheduler passes these to its session
builder (or ``spark-submit --conf``) once, sized for the cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins and partition counts from real sizes:
# it coalesces small shuffle partitions, splits skewed join partitions (a hot
# account or customer) and turns a join into a broadcast once a side proves
# small.  The initial shuffle width is high so the first stage of a
# many-terabyte job spreads out; AQE then coalesces toward the advisory size.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def builder_with_settings(builder: SparkSession.Builder,
                          overrides: dict[str, str] | None = None) -> SparkSession.Builder:
    """Apply ``CLUSTER_SETTINGS`` (then ``overrides``) to a session builder."""
    for key, value in {**CLUSTER_SETTINGS, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder
