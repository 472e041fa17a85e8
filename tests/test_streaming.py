"""Streaming loads end equal to the batch load, across micro-batches and restarts."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from kpiwright import streaming
from kpiwright.plans import reference_sql as S
from kpiwright.schemas import FEEDS
from kpiwright.sources.store import TableStore
from kpiwright.streaming import deliveries
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _split_feeds(src: str, dst: str, cuts: list[int]) -> None:
    """Copy the feeds into ``dst``; each fact feed becomes one file per range of deliveries."""
    os.makedirs(dst, exist_ok=True)
    for name in ("customer_feed", "product_feed", "events"):
        pq.write_table(pq.read_table(f"{src}/{name}.parquet"), f"{dst}/{name}.parquet")
    bounds = [0, *cuts, 10**9]
    for name in ("order_feed", "order_line_feed", "spend_feed"):
        table = pq.read_table(f"{src}/{name}.parquet")
        for part, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
            mask = pc.and_(pc.greater_equal(table["batch_id"], lo), pc.less(table["batch_id"], hi))
            pq.write_table(table.filter(mask), f"{dst}/{name}.parquet.part{part}")


def test_streams_equal_batch_over_several_micro_batches(spark, scratch_dir):
    feeds = os.path.join(scratch_dir, "feeds")
    _split_feeds(data_dir("sf0.01"), feeds, [20220101, 20230101, 20240101])
    # Batch reference over the same rows: the split files hold every row once.
    reference_root = data_dir("sf0.01")
    store = os.path.join(scratch_dir, "store")
    from kpiwright.streaming.deliveries import run_stream

    run_stream(spark, feeds, store, ["order_feed", "order_line_feed", "spend_feed"], ["daily_summary"],
               max_files_per_trigger=1)
    summary = TableStore(spark, store).read("daily_summary")
    assert_same_rows(summary, S.DAILY_SUMMARY, reference_root)
    # Restart: nothing new arrives, nothing changes.
    run_stream(spark, feeds, store, ["order_feed", "order_line_feed", "spend_feed"], ["daily_summary"],
               max_files_per_trigger=1)
    assert_same_rows(TableStore(spark, store).read("daily_summary"), S.DAILY_SUMMARY, reference_root)


def test_order_stream_and_quality_stream(spark, scratch_dir):
    root = data_dir("sf0.01")
    assert_same_rows(streaming.stream_order_upserts(spark, root, os.path.join(scratch_dir, "o")),
                     S.CURRENT_ORDERS, root)
    assert_same_rows(streaming.stream_kpi_daily(spark, root, os.path.join(scratch_dir, "k")), S.KPI_DAILY, root)
    assert_same_rows(streaming.stream_quality_checks(spark, root, os.path.join(scratch_dir, "q")),
                     S.ROW_RULE_COUNTS, root)


def test_stop_between_facts_and_daily_table_keeps_a_moved_order_on_one_day(spark, scratch_dir, monkeypatch):
    """Orders and customer are made up for the test."""
    feeds, store = os.path.join(scratch_dir, "feeds"), os.path.join(scratch_dir, "store")

    def deliver(name, *rows):
        values = ", ".join(rows)
        columns = ", ".join(FEEDS[name].names)
        df = spark.sql(f"SELECT * FROM VALUES {values} AS t({columns})")
        df = df.select(*[df[f.name].cast(f.dataType) for f in FEEDS[name].fields])
        df.write.mode("append").parquet(f"{feeds}/{name}.parquet")

    def run():
        deliveries.run_stream(spark, feeds, store, ["order_feed"], ["kpi_daily"])

    deliver("customer_feed", "(1, 'a@example.com', 'UK', '2022-01-01', '2022-01-01')")
    deliver("order_feed", "(1, 1, '2022-01-01', 10, 0, 20220101, '2022-01-01')", "(2, 1, '2022-01-01', 5, 0, 20220101, '2022-01-01')")
    run()
    deliver("order_feed", "(1, 1, '2022-01-02', 10, 0, 20220102, '2022-01-02')")

    def stop(*_):
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patched:
        patched.setattr(deliveries, "_swap_days", stop)
        with pytest.raises(Exception, match="stopped by the test"):
            run()
    run()
    daily = {str(r["day"]): (r["orders"], float(r["revenue"])) for r in TableStore(spark, store).read("kpi_daily").collect()}
    assert daily == {"2022-01-01": (1, 5.0), "2022-01-02": (1, 10.0)}
