"""CSV files in and out, and the daily refresh. Names, orders and files with faults are made up for the tests."""

import os

import pytest

from kpiwright.operators import cohorts
from kpiwright.plans import jobs, refresh
from kpiwright.plans import reference_sql as S
from kpiwright.sources.feeds import write_csv
from kpiwright.sources.store import TableStore
from tests.compare import assert_same_rows
from tests.conftest import data_dir

TEXTS = [None, "", " lead", "trail ", 'quo"te', "a,b", "line\nbreak", "crlf\r\nx", "\\", "é漢", "null", "\\N", "#no", '"', '""', "\r", " ", "ends\\"]


def files(spark, folder, **changed):
    """Four small CSV files that load, except for what is ``changed``."""
    tables = {
        "customer_feed": "SELECT 'x' AS extra, 'UK' AS country, 1 AS customer_id, 'a@example.com' AS email, '2022-01-01' AS signup_ts",
        "order_feed": "SELECT 7 AS order_id, 1 AS customer_id, '2022-01-05' AS order_ts, '10.00' AS gross, '1.00' AS discount",
        "order_line_feed": "SELECT 7 AS order_id, 3 AS product_id, '2' AS qty, '5.00' AS price",
        "spend_feed": "SELECT '2022-01-05' AS day, 'Email ' AS channel_name, '3.00' AS spend",
    }
    for name, sql in (tables | changed).items():
        write_csv(spark.sql(sql), f"{folder}/{name}")
    return {name: f"{folder}/{name}" for name in tables}


def test_texts_survive_csv(spark, scratch_dir):
    write_csv(spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(TEXTS)], "customer_id int, email string, country string, signup_ts string"), f"{scratch_dir}/t")
    from kpiwright.sources.feeds import read_csv_feed

    back = {r.customer_id: r.email for r in read_csv_feed(spark, f"{scratch_dir}/t", "customer_feed").collect()}
    assert back == dict(enumerate(TEXTS))


def test_refresh_survives_a_failing_report_and_a_stop(spark, scratch_dir, monkeypatch):
    root, place = data_dir("sf0.001"), os.path.join(scratch_dir, "w")
    store = TableStore(spark, place)
    start = {r.table_name: r for r in refresh.nightly_refresh(spark, root, place, upto=20230930).collect()}
    assert all(r.rows_before == 0 < r.rows_after for r in start.values())

    with monkeypatch.context() as patched:  # the run stops after the facts
        patched.setattr(refresh, "write_quality_report", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            refresh.nightly_refresh(spark, root, place)
    with monkeypatch.context() as patched:
        patched.setattr(cohorts, "cohort_summary", lambda *_: (_ for _ in ()).throw(ValueError("made up")))
        patched.setattr(refresh, "write_revenue_forecast", lambda *_: None)
        second = {r.table_name: r for r in refresh.nightly_refresh(spark, root, place).collect()}
    assert second["cohort_summary"].error == "ValueError: made up" and not second["daily_summary"].error
    assert second["cohort_summary"].rows_after == second["cohort_summary"].rows_before > 0
    last = refresh.nightly_refresh(spark, root, place).collect()
    assert not any(r.error for r in last)
    assert_same_rows(store.read("fact_orders").select(*jobs.ORDER_COLUMNS), S.CURRENT_ORDERS, root)
    assert_same_rows(store.read("fact_order_items").select(*jobs.LINE_COLUMNS), S.CURRENT_ORDER_LINES, root)
    assert_same_rows(store.read("daily_summary"), S.DAILY_SUMMARY, root)
    assert_same_rows(store.read("cohort_summary"), S.COHORT_SUMMARY, root)
    assert_same_rows(store.read("quality_report"), S.QUALITY_REPORT, root)
    assert_same_rows(store.read("delivery_log"), S.DELIVERY_REPORT, root)
