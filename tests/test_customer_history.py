"""Customer versions, segments over time and segment spellings on a few made-up customers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tellerflow import schemas as S
from tellerflow.plans import customer_history as CH

Q1, Q2, Q3 = "2024-03-31", "2024-06-30", "2024-09-30"


def customer(spark, rows, spec=S.CUSTOMERS):
    full = [tuple(r.get(n) for n in spec.names) for r in rows]
    return spark.createDataFrame(full, spec.schema)


@pytest.fixture(scope="module")
def customers(spark):
    ana = {"customer_id": 1, "segment": "RETAIL", "city": "Solo"}
    return customer(spark, [ana, ana, {"customer_id": 2, "segment": None, "phone": "08"}])


@pytest.fixture(scope="module")
def deliveries(spark):
    def row(no, day, **values):
        return {"delivery_no": no, "delivered_on": day} | values
    return customer(spark, [
        row(1, Q1, customer_id=1, segment="RETAIL", city="Solo"),    # unchanged
        row(2, Q2, customer_id=1, segment=" retail ", city="Solo"),
        row(2, Q2, customer_id=1, segment=" retail ", city="Solo"),  # sent twice
        row(3, Q3, customer_id=1, segment="RETAIL", city="Solo"),    # back to the first values
        row(2, Q2, customer_id=2, segment="08", phone=None),         # a value moves between columns
        row(3, Q3, customer_id=3, segment="VIP"),                    # a new customer
    ], S.CUSTOMER_DELIVERIES)


def versions(df):
    return sorted((r.customer_id, r.version, str(r.valid_from), str(r.valid_to), r.is_current,
                   r.segment) for r in df.collect())


EXPECTED = [
    (1, 1, "None", Q2, False, "RETAIL"), (1, 2, Q2, Q3, False, " retail "),
    (1, 3, Q3, "None", True, "RETAIL"),
    (2, 1, "None", Q2, False, None), (2, 2, Q2, "None", True, "08"),
    (3, 1, Q3, "None", True, "VIP")]


def test_history_keeps_every_version(spark, customers, deliveries, scratch):
    got = CH.record_deliveries(spark, customers, deliveries, scratch)
    assert versions(got) == EXPECTED
    assert got.columns == ["customer_id", "version", "valid_from", "valid_to", "is_current",
                           *S.CUSTOMERS.names[1:]]


def test_deliveries_one_by_one_and_again_give_the_same_history(spark, customers, deliveries, scratch):
    for last in (1, 2, 2, 3, 3):
        got = CH.record_deliveries(spark, customers, deliveries.filter(f"delivery_no <= {last}"),
                                   scratch)
    assert versions(got) == EXPECTED


def test_history_without_deliveries(spark, customers, deliveries, scratch):
    got = CH.record_deliveries(spark, customers, deliveries.limit(0), scratch)
    assert [(r[0], r[1], r[4]) for r in versions(got)] == [(1, 1, True), (2, 1, True)]


def test_segment_value_uses_the_segment_of_the_day(spark, customers, deliveries):
    fact = spark.createDataFrame([
        (1, 20240629, D("1.00"), "SUCCESS"), (1, 20240630, D("2.00"), "SUCCESS"),
        (2, 20240629, None, "SUCCESS"), (2, 20240630, D("4.00"), "SUCCESS"),
        (3, 20240629, D("8.00"), "SUCCESS"),      # not yet a customer
        (3, 20240930, D("16.00"), "SUCCESS"), (3, 20240930, D("32.00"), "FAILED"),
        (None, 20240630, D("64.00"), "SUCCESS"), (9, 20240630, D("64.00"), "SUCCESS"),
    ], "customer_id long, date_id int, amount decimal(15,2), status string")
    got = CH.segment_value_over_time(fact, customers, deliveries)
    assert {tuple(r) for r in got.collect()} == {
        (2024, 6, "RETAIL", 2, D("3.00")), (2024, 6, None, 1, None),
        (2024, 6, "08", 1, D("4.00")), (2024, 9, "VIP", 1, D("16.00"))}


def test_segment_drift_lists_spellings_not_changes(customers, deliveries):
    got = CH.segment_drift(customers, deliveries)
    assert [tuple(r) for r in got.collect()] == [(1, "RETAIL", 2, "RETAIL", 3)]


def test_valid_dates_are_dates(spark, customers, deliveries, scratch):
    got = CH.record_deliveries(spark, customers, deliveries, scratch)
    assert got.filter("customer_id = 3").first().valid_from == dt.date(2024, 9, 30)
