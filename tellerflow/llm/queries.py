"""The text operators applied to the Parquet tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.llm import (decontamination, fingerprints, masked_lm, mixing, packing,
                            passages, quality, search, secret_scan, simhash, toxicity)
from tellerflow.llm import token_counts as counts


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, so that a corpus keeps one of each group."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
                        .alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report which documents hold benchmark passages, and how much of them."""
    return decontamination.contamination_report(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint documents and edits of them, to see how likeness follows changes."""
    return fingerprints.compare_with_edits(_table(spark, folder, "documents"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """List where documents hold credentials, to redact them before training."""
    return secret_scan.secret_report(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take from every document so that sources meet their target weights."""
    taken = mixing.copies_to_take(_table(spark, folder, "documents"))
    return taken.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score how likely each document is good text, to drop junk before training."""
    return quality.score_quality(_table(spark, folder, "documents"),
                                 _table(spark, folder, "labels"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score how likely each document insults or threatens, to filter or review it."""
    return toxicity.score_toxicity(_table(spark, folder, "documents"),
                                   _table(spark, folder, "labels"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's tokens, to plan training budgets without encoding the text.

    The vocabulary is the SentencePiece file in the folder that TOKENIZER_DIR names.
    """
    return counts.count_tokens(_table(spark, folder, "documents"),
                               os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def fluency_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how well each document's words follow from their neighbours."""
    return masked_lm.score_fluency(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """List documents that share long passages, and where, to train on each passage once."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Plan training sequences of 2,048 tokens; a checksum stands for each piece's token ids.

    The vocabulary is the word tokenizer in the folder that TOKENIZER_DIR names.
    """
    packed = packing.pack(_table(spark, folder, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item by their words, to review for leaks."""
    return search.rank_documents(_table(spark, folder, "documents"),
                                 _table(spark, folder, "benchmark"))
