"""Durable state for ``foreachBatch`` stream jobs, keyed by micro-batch id.

Structured Streaming replays a micro-batch after a restart when its output
was not recorded as done.  These tables make every write of a micro-batch a
pure function of (state committed by earlier batches, the batch's rows):

- a write for batch ``b`` goes to its own folder and is committed with a
  marker; a replay finds the marker and skips the write;
- readers of batch ``b`` see only state committed by batches before ``b``,
  so a replay computes exactly what the first attempt computed;
- folders without a marker (a write cut short) are ignored.

``SegmentTable`` grows by one segment per batch (history, staged rows,
alerts).  ``VersionedTable`` keeps one full version per batch (small merged
results such as daily totals).
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from tellerflow.sources import store


def _batch_of(name: str) -> int:
    return int(name.split("-")[1])


class _BatchFolders:
    prefix = "part"

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 parts: tuple[str, Column] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.parts = parts
        self.files = store.Files(spark, self.root)

    def _committed(self) -> list[tuple[int, str]]:
        out = []
        for name in self.files.subdirs(self.root):
            if name.startswith(self.prefix + "-") and \
                    self.files.exists(f"{self.root}/{name}/{store.COMMITTED}"):
                out.append((_batch_of(name), f"{self.root}/{name}"))
        return sorted(out)

    def is_committed(self, batch_id: int) -> bool:
        return any(b == batch_id for b, _ in self._committed())

    def _write(self, df: DataFrame, batch_id: int) -> None:
        if self.is_committed(batch_id):
            return
        path = f"{self.root}/{self.prefix}-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        self._save(df, path)
        store.commit(self.spark, path, f"batch {batch_id}")

    def _save(self, df: DataFrame, path: str) -> None:
        if self.parts is None:
            df.write.parquet(path)
        else:
            name, value = self.parts
            df.withColumn(name, value).repartition(name).write.partitionBy(name).parquet(path)

    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)


class SegmentTable(_BatchFolders):
    """A table made of one committed segment per micro-batch.

    ``compact`` folds the segments up to a batch into one committed base
    folder, so readers open a few large files instead of one small folder per
    batch.  A read before batch ``b`` takes the newest base covering only
    batches below ``b`` plus the segments after it, which are the same rows
    the segments alone hold, so replays stay exact.

    With ``parts``, a name and an expression with few values, every folder is divided by
    that value.  Readers can then open only the parts they need.
    """

    prefix = "seg"
    base_prefix = "base"

    def _bases(self) -> list[tuple[int, str]]:
        out = []
        for name in self.files.subdirs(self.root):
            if name.startswith(self.base_prefix + "-") and \
                    self.files.exists(f"{self.root}/{name}/{store.COMMITTED}"):
                out.append((_batch_of(name), f"{self.root}/{name}"))
        return sorted(out)

    def is_committed(self, batch_id: int) -> bool:
        return super().is_committed(batch_id) or any(b >= batch_id for b, _ in self._bases())

    def append(self, df: DataFrame, batch_id: int) -> None:
        self._write(df.select(*self.schema.names), batch_id)

    def _paths(self, before_batch: int | None) -> list[str]:
        bases = [(b, p) for b, p in self._bases() if before_batch is None or b < before_batch]
        covered = bases[-1][0] if bases else -1
        paths = [bases[-1][1]] if bases else []
        paths += [p for b, p in self._committed()
                  if b > covered and (before_batch is None or b < before_batch)]
        return paths

    def read(self, before_batch: int | None = None, parts: Collection | None = None) -> DataFrame:
        """The rows of all batches before ``before_batch``, or only of some ``parts``."""
        paths = self._paths(before_batch)
        if self.parts is not None:
            wanted = None if parts is None else {f"{self.parts[0]}={p}" for p in parts}
            paths = [f"{path}/{folder}" for path in paths for folder in self.files.subdirs(path)
                     if "=" in folder and (wanted is None or folder in wanted)]
        if not paths:
            return self._empty()
        return self.spark.read.schema(self.schema).parquet(*paths)

    def compact(self, through_batch: int, min_segments: int = 32,
                target_files: int | None = None) -> bool:
        """Fold everything up to ``through_batch`` into a base once enough segments pile up."""
        bases = self._bases()
        covered = bases[-1][0] if bases else -1
        pending = [b for b, _ in self._committed() if covered < b <= through_batch]
        if len(pending) < min_segments:
            return False
        rows = self.read(through_batch + 1)
        if target_files and self.parts is None:
            rows = rows.repartition(target_files)
        path = f"{self.root}/{self.base_prefix}-{through_batch:012d}-{uuid.uuid4().hex[:8]}"
        self._save(rows, path)
        store.commit(self.spark, path, f"batches up to {through_batch}")
        return True


class VersionedTable(_BatchFolders):
    """A table rewritten in full by each micro-batch; readers take the newest version."""

    prefix = "ver"

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._write(df.select(*self.schema.names), batch_id)

    def latest(self, before_batch: int | None = None) -> DataFrame:
        versions = [p for b, p in self._committed() if before_batch is None or b < before_batch]
        if not versions:
            return self._empty()
        return self.spark.read.schema(self.schema).parquet(versions[-1])
