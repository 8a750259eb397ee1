"""Fingerprint documents, a spliced edit of each, and compare neighbours.

The edit replaces the end of a text by the start of the next document, in
order of doc_id.  To meet its successor, each document goes to a block of
consecutive ids; the first document of a block also visits the block before.
So texts are shuffled once, and a task holds one block's rows in turn.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.llm.weighted_minhash import as_text, fingerprint, likeness

NAMES = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
         "near_edited", "near_next"]
SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
          "edited_fingerprint string, near_edited double, near_next double")


def spliced(text: str, following: str) -> str:
    """The text with its last quarter replaced by as much of the next text's start."""
    n = len(text) // 4
    return text[:len(text) - n] + following[:n]


def _in_blocks(rows: DataFrame, blocks: int) -> DataFrame:
    """Rows with ``block`` and ``visits``: each document, and each block's successor."""
    order = F.coalesce("doc_id", F.lit(-2 ** 63)).cast("double")
    low, cuts = rows.select(order.alias("o")).agg(
        F.min("o"), F.percentile_approx("o", [i / blocks for i in range(1, blocks)] or [0.5],
                                        100 * blocks)).first()
    starts = sorted({c for c in cuts or [] if c > low}) if blocks > 1 else []
    rows = rows.withColumn("o", order)
    if len(starts) > 1:
        rows = Bucketizer(splits=[-math.inf, *starts, math.inf], inputCol="o",
                          outputCol="b").transform(rows)
    else:
        starts, rows = [], rows.withColumn("b", F.lit(0.0))
    opens = F.array(*[F.lit(x) for x in [math.inf, *starts]])
    block = F.col("b").cast("int")
    goes = lambda to, visits: F.struct(to.alias("block"), F.lit(visits).alias("visits"))
    to = F.array(goes(block, False),
                 F.when(F.get(opens, block) == F.col("o"), goes(block - 1, True)),
                 F.when(F.col("o") == low, goes(F.lit(len(starts)), True)))
    return (rows.withColumn("to", F.explode(F.filter(to, lambda x: x.isNotNull())))
            .select("to.block", "to.visits", "doc_id", "text"))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One output row for every document that is not a visitor."""
    held, out = None, []
    for batch in batches:
        for i in range(batch.num_rows):
            block, visits, doc_id, text = (c[i].as_py() for c in batch.columns)
            own = fingerprint(text)
            if held and held[0] == block:
                _, before, old, old_print = held
                edited = spliced(old, text)
                edited_print = fingerprint(edited)
                out.append((before, len(old), hashlib.sha256(edited.encode()).hexdigest(),
                            as_text(old_print), as_text(edited_print),
                            likeness(old_print, edited_print), likeness(old_print, own)))
            held = None if visits else (block, doc_id, text, own)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)],
                                             names=NAMES)
            out = []


def compare_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       blocks: int | None = None) -> DataFrame:
    """Fingerprints of every document and of its edit, with both likenesses.

    After the last document comes the first; a single document follows
    itself.  A NULL text counts as empty.  NULL ids come first.  Rows that
    repeat an id follow each other in the order of their texts.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    blocks = blocks or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (_in_blocks(rows, blocks).repartition("block")
            .sortWithinPartitions("block", "visits", "doc_id", "text")
            .mapInArrow(_compared, SCHEMA))
