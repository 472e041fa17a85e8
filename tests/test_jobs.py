"""Write jobs: results equal the reference SQL, and reruns obey their laws."""

import os
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq

from kpiwright.plans import jobs
from kpiwright.plans import reference_sql as S
from kpiwright.sources.store import TableStore
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_load_warehouse_twice_is_identical(spark, scratch_dir):
    root = data_dir("sf0.01")
    store_root = os.path.join(scratch_dir, "w")
    first = sorted(jobs.load_warehouse(spark, root, store_root).collect())
    second = sorted(jobs.load_warehouse(spark, root, store_root).collect())
    assert first == second
    report = {r["table_name"]: r for r in first}
    assert {r["status"] for r in first} == {"ok"} and all(r["error"] is None for r in first)
    assert report["dim_date"]["rows"] == 4018
    store = TableStore(spark, store_root)
    assert_same_rows(store.read("fact_orders").select("order_id", "customer_id", "order_ts", "gross", "discount",
                                                      "net"), S.CURRENT_ORDERS, root)
    assert_same_rows(store.read("dim_channel"), S.CHANNEL_DIMENSION, root)
    assert_same_rows(store.read("delivery_log"), S.DELIVERY_REPORT, root)


def test_erase_twice_deletes_nothing_the_second_time(spark, scratch_dir):
    root = data_dir("sf0.01")
    store_root = os.path.join(scratch_dir, "e")
    first = jobs.erase_customer_orders(spark, root, store_root)
    assert_same_rows(first, S.ERASE_RESELLER_ORDERS, root)
    spend_before = TableStore(spark, store_root).rows("fact_marketing_spend")
    second = {r["table_name"]: r for r in jobs.erase_customer_orders(spark, root, store_root).collect()}
    assert all(r["rows_deleted"] == 0 for r in second.values())
    assert all(r["rows_after"] == r["rows_before"] - r["rows_deleted"] for r in second.values())
    assert TableStore(spark, store_root).rows("fact_marketing_spend") == spend_before


def test_upsert_equals_full_load_for_any_cutoff_and_replays_change_nothing(spark, scratch_dir):
    root = data_dir("sf0.01")
    for cutoff in (20210101, 20230630, 20990101):
        store_root = os.path.join(scratch_dir, f"u{cutoff}")
        assert_same_rows(jobs.upsert_fact_batches(spark, root, store_root, cutoff=cutoff), S.CURRENT_ORDERS, root)
    again = jobs.upsert_fact_batches(spark, root, os.path.join(scratch_dir, "u20230630"), cutoff=20230630)
    assert_same_rows(again, S.CURRENT_ORDERS, root)


def test_clustered_facts_read_back_unchanged(spark, scratch_dir):
    root = data_dir("sf0.01")
    store_root = os.path.join(scratch_dir, "c")
    assert_same_rows(jobs.write_clustered_facts(spark, root, store_root), S.CURRENT_ORDERS, root)
    stored = TableStore(spark, store_root).read("fact_orders")
    assert "order_month" in stored.columns  # one folder per order month
    assert stored.select("order_month").distinct().count() == stored.selectExpr(
        "trunc(to_date(order_ts), 'month')").distinct().count()
    layout = {"fact_orders": ["customer_id", "order_ts"], "fact_order_items": ["product_id", "order_id"],
              "fact_marketing_spend": ["day", "channel_id"]}
    for name, keys in layout.items():
        files = [unquote(urlparse(f).path) for f in TableStore(spark, store_root).read(name).inputFiles()]
        assert files
        for file in files:
            rows = pq.ParquetFile(file).read(columns=keys)
            values = list(zip(*(rows[k].to_pylist() for k in keys), strict=True))
            assert values == sorted(values), f"{name} is not sorted by {keys}"


def test_quality_and_quarantine_jobs(spark, scratch_dir):
    root = data_dir("sf0.01")
    assert_same_rows(jobs.quality_report(spark, root, os.path.join(scratch_dir, "q")), S.QUALITY_REPORT, root)
    quarantine_root = os.path.join(scratch_dir, "r")
    assert_same_rows(jobs.rejected_delivery_rows(spark, root, quarantine_root), S.REJECTED_DELIVERY_ROWS, root)
    # A second run keeps one copy per delivery.
    assert_same_rows(jobs.rejected_delivery_rows(spark, root, quarantine_root), S.REJECTED_DELIVERY_ROWS, root)
