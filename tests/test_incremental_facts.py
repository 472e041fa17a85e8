"""Merges write only the buckets that change, and end equal to a full load. Small orders are made up for the tests."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from kpiwright.plans import jobs
from kpiwright.plans import reference_sql as S
from kpiwright.sources.store import TableStore
from kpiwright.streaming.deliveries import WAITING, run_stream
from tests.compare import assert_same_rows
from tests.conftest import data_dir

FACTS = ("fact_orders", "fact_order_items")


@pytest.fixture()
def small_buckets(spark):
    spark.conf.set("kpiwright.orders.per.bucket", "100")
    yield
    spark.conf.unset("kpiwright.orders.per.bucket")


def folders(store, name):
    return dict(store.buckets(name).folders)


def test_a_day_of_deliveries_leaves_other_buckets_alone(spark, scratch_dir, small_buckets):
    root, place = data_dir("sf0.001"), os.path.join(scratch_dir, "w")
    last = pc.max(pq.read_table(f"{root}/order_feed.parquet")["batch_id"]).as_py()
    store = TableStore(spark, place)
    jobs.upsert_fact_batches(spark, root, place, cutoff=last - 1)
    newest = store.versions("fact_orders")[-1]
    before = {name: folders(store, name) for name in FACTS}
    merged = jobs.upsert_fact_batches(spark, root, place, cutoff=last - 1)
    assert store.versions("fact_orders")[-1] == newest + 1
    day = spark.read.parquet(f"{root}/order_feed.parquet").where(f"batch_id = {last}").selectExpr("order_id div 100 as b")
    touched = {r.b for r in day.distinct().collect()}
    for name in FACTS:
        after = folders(store, name)
        assert {b for b in after if after[b] != before[name].get(b)} <= touched
        assert len(after) > len(touched) > 0
    assert_same_rows(merged, S.CURRENT_ORDERS, root)
    assert_same_rows(store.read("fact_order_items").drop("batch_id"), S.CURRENT_ORDER_LINES, root)


def test_erasure_leaves_other_buckets_alone(spark, scratch_dir, small_buckets):
    root, place = data_dir("sf0.001"), os.path.join(scratch_dir, "w")
    jobs.load_facts(spark, root, place)
    store = TableStore(spark, place)
    orders, before = store.read("fact_orders").cache(), folders(store, "fact_orders")
    buyer = orders.where("customer_id <> 17").groupBy("customer_id").count().orderBy("count", "customer_id").first().customer_id
    theirs = {r.order_id for r in orders.where(f"customer_id = {buyer}").collect()}
    report = jobs.erase_customer_orders(spark, root, place, customer_ids=(buyer,)).collect()
    after = folders(store, "fact_orders")
    assert {b for b in before if after.get(b) != before[b]} == {i // 100 for i in theirs}
    assert report[0].rows_deleted == len(theirs)
    kept = {r.order_id for r in store.read("fact_orders").collect()}
    assert kept == {r.order_id for r in orders.collect()} - theirs
    assert not theirs & {r.order_id for r in store.read("fact_order_items").select("order_id").collect()}


def test_a_bucket_can_become_empty(spark, scratch_dir):
    from pyspark.sql import functions as F

    store = TableStore(spark, scratch_dir)
    rows = spark.createDataFrame([(1, "a"), (12, "b"), (25, None)], "order_id long, text string")
    bucket = F.expr("order_id div 10")
    store.commit(store.stage_buckets("t", rows, bucket))
    store.commit(store.stage_buckets("t", rows.limit(0), bucket, [1]))
    assert sorted(r.order_id for r in store.read("t").collect()) == [1, 25] and store.rows("t") == 2
    assert store.read("t", [1]).count() == 0 and store.read("t", [2, 9]).first().text is None
    store.commit(store.stage_buckets("t", rows.limit(0), bucket, [0, 2]))
    assert store.read("t").count() == 0 and store.read("t").schema == rows.schema


def test_deliveries_split_over_micro_batches_are_judged_whole(spark, scratch_dir):
    """Every delivery's rows are dealt over two files, which arrive in micro-batches of their own."""
    root, feeds = data_dir("sf0.001"), os.path.join(scratch_dir, "feeds")
    os.makedirs(feeds)
    pq.write_table(pq.read_table(f"{root}/customer_feed.parquet"), f"{feeds}/customer_feed.parquet")
    cut = 20230301
    for name in ("order_feed", "order_line_feed", "spend_feed"):
        rows = pq.read_table(f"{root}/{name}.parquet").sort_by("batch_id")
        middle = pc.sum(pc.less(rows["batch_id"], cut)).as_py() + pc.sum(pc.equal(rows["batch_id"], cut)).as_py() // 2
        pq.write_table(rows.slice(0, middle), f"{feeds}/{name}.parquet.1")
        pq.write_table(rows.slice(middle), f"{feeds}/{name}.parquet.2")
    place = os.path.join(scratch_dir, "s")
    arguments = (spark, feeds, place, ["order_feed", "order_line_feed", "spend_feed"], ["daily_summary"])
    store = run_stream(*arguments, max_files_per_trigger=1, finish=False)
    assert store.read(WAITING).where(f"batch_id < {cut}").count() == 0 < store.read(WAITING).count()
    run_stream(*arguments)
    assert store.read(WAITING).count() == 0
    assert_same_rows(store.read("daily_summary"), S.DAILY_SUMMARY, root)
    assert_same_rows(store.read("delivery_log"), S.DELIVERY_REPORT, root)
