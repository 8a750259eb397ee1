"""Stream jobs across several micro-batches, restarts and replays."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tellerflow import schemas as S
from tellerflow.plans import audits as Q
from tellerflow.streaming import transactions as ST
from tellerflow.streaming.state import SegmentTable
from tellerflow.sources.feeds import read_feed

from conftest import as_bag, duck


def write_parts(spark, df, folder, parts, start=0):
    """Split rows by transaction_id order into ``parts`` Parquet files."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("transaction_id")))
    for p in range(1, parts + 1):
        ordered.filter(F.col("_part") == p).drop("_part").coalesce(1) \
            .write.parquet(f"{folder}/part-{start + p:03d}")


def stream_of(spark, folder):
    return (spark.readStream.schema(S.TRANSACTIONS.schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_daily_totals_survive_a_restart_and_repeats(spark, sf0001, scratch):
    tx = read_feed(spark, sf0001, S.TRANSACTIONS)
    src = f"{scratch}/src"
    first = tx.filter(F.col("transaction_id") % 2 == 0)
    write_parts(spark, first, src, 3)
    ST.daily_totals_stream(spark, stream_of(spark, src), f"{scratch}/job")
    # Later deliveries: the rest, plus every row sent again.
    write_parts(spark, tx.filter(F.col("transaction_id") % 2 == 1), src, 2, start=10)
    write_parts(spark, tx, src, 1, start=20)
    got = ST.daily_totals_stream(spark, stream_of(spark, src), f"{scratch}/job")
    want = duck(sf0001).execute(ST.DAILY_TOTALS_SQL).fetchall()
    assert as_bag(got.collect()) == as_bag(want)


def test_stage_stream_stops_on_a_changed_row(spark, sf0001, scratch):
    tx = read_feed(spark, sf0001, S.TRANSACTIONS).limit(50)
    src = f"{scratch}/src"
    write_parts(spark, tx, src, 2)
    staged = ST.stage_transactions_stream(spark, stream_of(spark, src), f"{scratch}/job")
    assert staged.count() == tx.dropDuplicates().count()
    # Made-up correction for the test: a staged key arrives with a new amount.
    changed = tx.limit(1).withColumn("amount", (F.col("amount") + 1).cast("decimal(18,3)"))
    changed.coalesce(1).write.parquet(f"{src}/part-900")
    with pytest.raises(Exception, match="different row"):
        ST.stage_transactions_stream(spark, stream_of(spark, src), f"{scratch}/job")


def test_velocity_stream_equals_batch_answer(spark, sf001, scratch):
    tx = read_feed(spark, sf001, S.TRANSACTIONS)
    src = f"{scratch}/src"
    write_parts(spark, tx, src, 4)
    got = ST.velocity_alerts_stream(spark, stream_of(spark, src), f"{scratch}/job")
    want = Q.velocity_alerts(tx)
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_replayed_batch_changes_nothing(spark, scratch):
    table = SegmentTable(spark, f"{scratch}/t", spark.range(1).schema)
    table.append(spark.range(3), 0)
    table.append(spark.range(100), 0)  # a replay of batch 0 after a restart
    table.append(spark.range(2), 1)
    assert table.read().count() == 5
    assert table.read(before_batch=1).count() == 3


def test_compaction_keeps_reads_and_replays_exact(spark, scratch):
    table = SegmentTable(spark, f"{scratch}/t", spark.range(1).schema)
    for b in range(6):
        table.append(spark.range(b * 10, b * 10 + 3), b)
    assert not table.compact(5, min_segments=10)
    assert table.compact(3, min_segments=2)
    assert table.is_committed(2) and table.is_committed(5)
    for before in (None, 1, 3, 4, 6):
        want = sum(3 for b in range(6) if before is None or b < before)
        assert table.read(before).count() == want
    table.append(spark.range(100, 150), 4)  # a replay of a folded batch changes nothing
    assert table.read().count() == 18
    table.append(spark.range(200, 202), 6)
    assert table.compact(6, min_segments=2)
    assert sorted(r.id for r in table.read(6).collect()) == sorted(
        i for b in range(6) for i in range(b * 10, b * 10 + 3))


def test_a_micro_batch_reads_only_the_blocks_of_ids_it_touches(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setattr(ST, "IDS_PER_BLOCK", 500)
    tx = read_feed(spark, sf0001, S.TRANSACTIONS).dropDuplicates().cache()
    table = ST.staging_table(spark, scratch)
    ST.stage_micro_batch(table, tx.filter("transaction_id < 1500"), 0)
    # Deliberately damaged for the test: reading this block would fail.
    for file in Path(scratch).glob("stg_transactions/seg-*/id_block=0/*.parquet"):
        file.write_bytes(b"damaged")
        (file.parent / f".{file.name}.crc").unlink()
    ST.stage_micro_batch(table, tx.filter("transaction_id BETWEEN 1200 AND 1999"), 1)
    kept = table.read(parts=[1, 2, 3]).select("transaction_id")
    want = tx.filter("transaction_id BETWEEN 500 AND 1999").select("transaction_id")
    assert as_bag(kept.collect()) == as_bag(want.collect())
    with pytest.raises(Exception):
        ST.stage_micro_batch(table, tx.filter("transaction_id < 10"), 2)


def test_a_micro_batch_is_computed_once_to_check_and_write_it(spark, sf0001, scratch):
    tx = read_feed(spark, sf0001, S.TRANSACTIONS).dropDuplicates().limit(50)
    computed = spark.sparkContext.accumulator(0)

    def counted(row):
        computed.add(1)
        return row

    batch = spark.createDataFrame(spark.sparkContext.parallelize(tx.collect(), 1).map(counted), tx.schema)
    table = ST.staging_table(spark, scratch)
    ST.stage_micro_batch(table, batch, 0)
    assert table.read().count() == 50
    assert computed.value == 100  # once more to list the blocks of ids
