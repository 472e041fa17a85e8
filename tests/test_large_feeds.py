"""What one task holds stays bounded while the feeds grow."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from kpiwright.functions import tasks
from kpiwright.operators.deliveries import LINE_FEED, load_fact_feeds, rejected_rows
from kpiwright.operators.kpis import daily_customer_rollup, kpi_daily
from kpiwright.operators.quality import check_unique_keys, unresolved
from kpiwright.plans import jobs
from kpiwright.plans.jobs import load_and_publish, write_clustered_facts
from kpiwright.schemas import FEEDS
from kpiwright.sources import feeds
from kpiwright.sources.feeds import feed_path, write_csv
from kpiwright.sources.store import TableStore

ORDERS, PER_TASK = 300, 50


@pytest.fixture()
def few_partitions(spark, monkeypatch):
    """A session with two shuffle partitions, and tasks that are full after ``PER_TASK`` rows."""
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", PER_TASK)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", usual)


def _feeds(spark):
    at = datetime(2024, 1, 5, 12)
    order = [(i, i % 40, at, i, 1, 20240105 + i % 3, at) for i in range(ORDERS)] + [(7, 7, at, 99, 0, 20240109, at)]
    line = [(i, p, 1 + p, 2, 20240110) for i in range(ORDERS) for p in (1, 2)]
    rows = {
        "order_feed": spark.createDataFrame(order, "order_id long, customer_id long, order_ts timestamp_ntz, gross int, discount int, batch_id long, received_at timestamp_ntz"),
        "order_line_feed": spark.createDataFrame(line, "order_id long, product_id long, qty int, price int, batch_id long"),
        "customer_feed": spark.range(40).withColumnRenamed("id", "customer_id"),
    }
    return [_typed(spark, name, rows.get(name)) for name in ("order_feed", "order_line_feed", "spend_feed", "customer_feed")]


def _typed(spark, name, rows):
    if rows is None:
        return spark.createDataFrame([], FEEDS[name])
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in FEEDS[name].fields])


def _most_in_a_task(df):
    return max(df.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect())


def test_fact_loads_use_more_tasks_for_more_rows(spark, few_partitions):
    load = load_fact_feeds(*_feeds(spark))
    orders, lines = load.orders.current, load.lines.current
    assert (orders.count(), lines.count()) == (ORDERS, 2 * ORDERS)
    assert orders.where("order_id = 7").first().gross == 99
    assert {r.status for r in load.report().collect()} == {"loaded"}
    assert _most_in_a_task(orders) < 3 * PER_TASK
    assert _most_in_a_task(lines) < 3 * PER_TASK


def test_many_usual_partitions_are_not_merged_into_few_tasks(spark, few_partitions):
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    lines = load_fact_feeds(*_feeds(spark)).lines.current
    assert _most_in_a_task(lines) < 3 * PER_TASK


def test_checks_find_the_same_with_more_tasks(spark, few_partitions):
    orders, lines, spend, _ = _feeds(spark)
    twice = lines.unionByName(lines.where("order_id = 5 and product_id = 2"))
    repeated = check_unique_keys(orders, twice, spend)
    assert repeated.rdd.getNumPartitions() >= 3 * ORDERS // PER_TASK
    assert [(r.record_key, r.copies) for r in repeated.collect()] == [("5|2", 2)]
    assert {r.order_id for r in unresolved(lines, "order_id", orders.where("order_id != 9")).collect()} == {9}


def test_clustered_facts_are_sorted_in_ranges_of_bounded_size(spark, few_partitions, scratch_dir):
    for name, rows in zip(("order_feed", "order_line_feed", "spend_feed", "customer_feed"), _feeds(spark)):
        rows.write.parquet(feed_path(scratch_dir, name))
    assert write_clustered_facts(spark, scratch_dir, f"{scratch_dir}/store").count() == ORDERS
    lines = TableStore(spark, f"{scratch_dir}/store").read("fact_order_items")
    assert lines.count() == 2 * ORDERS
    assert len(lines.inputFiles()) >= ORDERS // PER_TASK


def test_quarantine_uses_more_tasks_for_more_rows(spark, few_partitions):
    orders, lines, spend, customers = _feeds(spark)
    broken = lines.unionByName(lines.where("order_id = 5 and product_id = 2"))
    load = load_fact_feeds(orders, broken, spend, customers)
    kept = rejected_rows(LINE_FEED, broken, load.lines.status, order_loads=load.orders.current)
    assert [r.record_key for r in kept.where("row_rules = 'duplicate_key'").collect()] == ["5|2", "5|2"]
    assert kept.count() == 2 * ORDERS + 1
    assert _most_in_a_task(kept) < 3 * PER_TASK


def test_rows_of_a_busy_account_are_not_sorted_in_one_task(spark, few_partitions):
    orders = _feeds(spark)[0].withColumn("customer_id", F.expr("if(order_id % 10 > 0, 1, customer_id)"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = unresolved(orders, "customer_id", spark.range(2, 40).withColumnRenamed("id", "customer_id"))
        assert {(r.customer_id, r["count"]) for r in found.groupBy("customer_id").count().collect()} == {(0, 8), (1, 271)}
        assert "LeftSemi, BuildRight" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_daily_figures_are_the_same_with_more_tasks(spark, few_partitions):
    orders = load_fact_feeds(*_feeds(spark)).orders.current
    rollup = daily_customer_rollup(orders, tasks=7)
    assert rollup.rdd.getNumPartitions() == 7
    assert sorted(kpi_daily(orders, tasks=7).collect()) == sorted(kpi_daily(orders).collect())


def test_few_lines_that_meet_many_orders_use_enough_tasks(spark, few_partitions, scratch_dir):
    orders, lines, spend, customers = _feeds(spark)
    store = TableStore(spark, scratch_dir)
    channels = spark.createDataFrame([], "channel_id long, channel_name string")
    load_and_publish(store, orders, lines.limit(0), spend, customers, channels)
    asked = []
    status = jobs.line_delivery_status

    def noted(lines, order_loads, tasks=None):
        asked.append(tasks)
        return status(lines, order_loads, tasks)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(jobs, "line_delivery_status", noted)
        load_and_publish(store, orders.limit(0), lines.where("order_id = 5"), spend, customers, channels, merge=True)
    assert store.rows("fact_order_items") == 2
    assert asked[0] >= ORDERS // PER_TASK


def test_repeated_ids_in_csv_files_are_sought_in_enough_tasks(spark, few_partitions, monkeypatch, scratch_dir):
    write_csv(_feeds(spark)[0], f"{scratch_dir}/orders.csv")
    dealt = []
    monkeypatch.setattr(feeds, "deal", lambda rows, n, *keys: dealt.append(n) or tasks.deal(rows, n, *keys))
    with pytest.raises(ValueError, match="1 rows with a repeated order_id"):
        feeds.check_csv_feed(spark, f"{scratch_dir}/orders.csv", "order_feed", ["order_id"])
    assert dealt == [ORDERS // PER_TASK + 1]
