"""CSV feeds: text kept exactly, missing-value tokens, casts and export forms."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from tellerflow.sources.csv import cast_by_map, read_csv_text, write_csv

# Made-up feed lines for the test: quotes, commas, padding, leading zeros, tokens.
FEED = (
    'id,phone,note,amount\n'
    '1,007,"a, b",1.500\n'
    '2,0812," padded ",NA\n'
    '3,,"say ""hi""",null\n'
    '4,None,N/A,2\n'
)


def test_read_keeps_text_and_maps_tokens(spark, scratch):
    path = f"{scratch}/feed.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write(FEED)
    got = [tuple(r) for r in read_csv_text(spark, path, ["amount", "id", "phone", "note"])
           .orderBy("id").collect()]
    assert got == [("1.500", "1", "007", "a, b"), (None, "2", "0812", " padded "),
                   (None, "3", None, 'say "hi"'), ("2", "4", None, None)]


def test_read_line_breaks_need_multiline(spark, scratch):
    path = f"{scratch}/ml.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write('id,text\n1,"two\nlines"\n')
    rows = read_csv_text(spark, path, multiline=True).collect()
    assert [tuple(r) for r in rows] == [("1", "two\nlines")]


def test_cast_by_map_converts_and_fails_on_bad_values(spark):
    df = spark.createDataFrame([("1", "2.500", "x"), (None, None, "y")], "a string, b string, c string")
    out = cast_by_map(df, {"a": T.LongType(), "b": T.DecimalType(38, 18)})
    assert [tuple(r) for r in out.collect()] == [(1, Decimal("2.5"), "x"), (None, None, "y")]
    for bad in ("1.5", "abc"):
        df = spark.createDataFrame([(bad,)], "a string")
        with pytest.raises(Exception, match="not a bigint"):
            cast_by_map(df, {"a": "bigint"}).collect()


def test_write_uses_fixed_text_forms(spark, scratch):
    schema = "i long, d date, t timestamp_ntz, b boolean, m decimal(15,2), s string"
    df = spark.createDataFrame([
        (1, dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 3, 4, 5), True, Decimal("1234.5"), " x,y "),
        (2, None, dt.datetime(2024, 1, 2, 3, 4, 5, 120000), False, None, None),
    ], schema)
    out = f"{scratch}/out"
    write_csv(df, out)
    got = sorted(tuple(r) for r in read_csv_text(spark, out, na_tokens=("",)).collect())
    assert got == [("1", "2024-01-02", "2024-01-02 03:04:05", "True", "1234.50", " x,y "),
                   ("2", None, "2024-01-02 03:04:05.12", "False", None, None)]
