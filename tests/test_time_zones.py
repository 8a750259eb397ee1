"""Times keep their text in a session whose time zone skips an hour."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from tellerflow.functions import columns as C
from tellerflow.sources.csv import write_csv
from tellerflow.streaming.transactions import row_hash


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_an_hour_that_clocks_skip_survives(new_york, scratch):
    text = new_york.createDataFrame([("2024-03-10 02:30:00",), ("2024-03-10 02:59:59.250000",)], "t string")
    times = text.select(C.parse_timestamp("t").alias("t"))
    assert [r.t for r in times.orderBy("t").collect()] == [
        dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 2, 59, 59, 250000)]
    assert {r[0] for r in times.select(C.hour_start("t")).collect()} == {dt.datetime(2024, 3, 10, 2)}
    write_csv(times.coalesce(1), f"{scratch}/out")
    lines = open(glob.glob(f"{scratch}/out/*.csv")[0]).read().split()
    assert sorted(" ".join(lines[1:]).replace(" 02", "_02").split()) == [
        "2024-03-10_02:30:00", "2024-03-10_02:59:59.25"]


def test_row_hash_tells_which_column_is_null(spark):
    rows = spark.createDataFrame([(5, None), (None, 5)], "a long, b long")
    assert rows.select(row_hash(["a", "b"])).distinct().count() == 2
