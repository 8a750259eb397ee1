"""Helpers shared by the text operators: Arrow mapping and keyed Parquet steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.sources import store

# Texts handed to Python at once; a longer text still goes whole, in a slice of its own.
CHUNK_BYTES = 4_000_000


def map_rows(df: DataFrame, chunk: Callable[[list[tuple]], dict], schema: str,
             text_at: int | None = None) -> DataFrame:
    """Run ``chunk`` on lists of rows, returning columns; rows never leave their task.

    With ``text_at`` the lists hold about ``CHUNK_BYTES`` of that column at
    most, which bounds a task's memory whatever the length of the texts.
    """
    out = df.sparkSession.createDataFrame([], schema).schema
    fields = _arrow(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, text_at):
                columns = chunk(list(zip(*[c.to_pylist() for c in part.columns], strict=True)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[f.name], type=f.type) for f in fields], schema=fields)

    return df.mapInArrow(run, out)


def _arrow(schema) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schema)


def _slices(batch: pa.RecordBatch, text_at: int | None) -> Iterator[pa.RecordBatch]:
    if text_at is None or batch.num_rows == 0:
        if batch.num_rows:
            yield batch
        return
    import pyarrow.compute as pc
    sizes = pc.fill_null(pc.binary_length(batch.column(text_at)), 0).to_pylist()
    start, held = 0, 0
    for i, n in enumerate(sizes):
        if i > start and held + n > CHUNK_BYTES:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n
    yield batch.slice(start)


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write a step's rows once to the cluster's shared folder and read them back.

    Later steps then start from files that survive lost executors, and the
    step is not computed again for each of its readers.
    """
    spark: SparkSession = df.sparkSession
    path = store.write_table(df, store.new_run(store.job_root(spark, job)), "rows")
    return spark.read.schema(df.schema).parquet(path)


def utf8(column: str):
    """A text column as UTF-8 bytes, NULL as no bytes."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def schema_of(df: DataFrame) -> str:
    """The columns of ``df`` as a schema string."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
