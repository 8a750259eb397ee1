"""SQL files of several statements.  The rows are made up for the tests."""

import pytest

from tellerflow.plans import sql_files


@pytest.fixture()
def tables(spark):
    fact = spark.createDataFrame(
        [(20240105, 1, "SUCCESS", 5, False), (20240131, 1, "FAILED", 7, True),
         (20240131, None, "SUCCESS", 9, False), (20240201, 2, "SUCCESS", 11, None),
         (20240301, 9, "SUCCESS", 13, False)],
        "date_id int, branch_id int, status string, amount int, is_fraud boolean")
    branches = spark.createDataFrame([(1, "North"), (2, "South")], "branch_id int, branch_name string")
    return {"fact_transaction": fact, "dim_branches": branches}


def close(spark, tables, month):
    rows = sql_files.run_sql_path(spark, sql_files.MONTH_CLOSE_SQL_PATH, tables, {"month": month})
    return [tuple(r) for r in rows.collect()]


def test_month_is_a_parameter(spark, tables):
    assert close(spark, tables, 202401) == [(202401, 1, "North", 1, 5, 1, 1)]
    assert close(spark, tables, 202402) == [(202402, 2, "South", 1, 11, 0, 0)]
    assert close(spark, tables, 202312) == []


def test_unknown_branch_stops_the_close(spark, tables):
    with pytest.raises(Exception, match="month 202403: 1 transactions of unknown branches"):
        close(spark, tables, None)


def test_later_statements_do_not_run_after_a_failed_one(spark, tables):
    text = "BEGIN SELECT raise_error('stop here'); SELECT count(*) FROM {dim_branches}; END"
    with pytest.raises(Exception, match="stop here"):
        sql_files.run_sql_text(spark, text, tables)
