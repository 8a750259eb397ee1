"""Jobs over the small feed copy with NULLs, repeated rows and repeated keys, when present."""

from __future__ import annotations

import os

import pytest

from tellerflow import jobs
from tellerflow.plans import analytics as A
from tellerflow.plans import audits as Q

from conftest import as_bag, warehouse_duck

CASES = {
    "customer_360": A.CUSTOMER_360_SQL,
    "inactive_account_activity": A.INACTIVE_ACCOUNT_ACTIVITY_SQL,
    "check_primary_key": Q.CHECK_PRIMARY_KEY_SQL,
    "duplicate_row_report": Q.DUPLICATE_ROW_REPORT_SQL,
    "code_format_check": Q.CODE_FORMAT_CHECK_SQL,
}


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = f"{data_root.rstrip('/')}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-row feed copy next to the scale folders")
    return path


@pytest.fixture(scope="module")
def con(spark, odd_dir):
    return warehouse_duck(spark, odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows_match_duckdb(spark, odd_dir, con, name):
    got = getattr(jobs, name)(spark, odd_dir).collect()
    assert as_bag(got) == as_bag(con.execute(CASES[name]).fetchall())
