"""Properties that must hold whatever the data: sums agree, results ignore partitioning."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kpiwright.operators import cohorts, conform, kpis
from kpiwright.plans import jobs, model, reports
from kpiwright.sources.feeds import import_csv_feeds, read_csv_feed, read_feed, write_csv
from kpiwright.sources.generate import generate_feeds
from kpiwright.sources.store import DuplicateKeyError, TableStore
from tests.conftest import data_dir


def _total(df, col):
    return df.agg(F.sum(col)).first()[0] or Decimal(0)


def test_revenue_sums_agree(spark):
    root = data_dir("sf0.01")
    orders = reports.current_orders(spark, root)
    net = _total(orders, "net")
    assert _total(kpis.kpi_daily(orders), "revenue") == net
    assert _total(cohorts.cohort_ltv(orders), "total_revenue") == net
    assert _total(cohorts.customer_ltv(orders), "revenue") == net
    by_country = reports.kpi_daily_by_country(spark, root)
    assert _total(by_country, "revenue") == net
    curve = cohorts.ltv_curve(orders)
    last = curve.groupBy("cohort_month").agg(F.max_by("cohort_ltv", "m_offset").alias("ltv"))
    assert _total(last, "ltv") == net


def test_offset_zero_is_cohort_size(spark):
    orders = reports.current_orders(spark, data_dir("sf0.01"))
    sizes = cohorts.customer_firsts(orders).groupBy("cohort_month").count()
    zero = cohorts.retention_matrix(orders).where("m_offset = 0").select("cohort_month", "active_customers")
    joined = sizes.join(zero, "cohort_month", "full_outer")
    assert joined.where("count IS NULL OR active_customers IS NULL OR count != active_customers").count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    root = data_dir("sf0.01")
    before = sorted(reports.kpi_daily(spark, root).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(reports.kpi_daily(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_csv_feed_binds_columns_by_name(spark, scratch_dir):
    orders = read_feed(spark, data_dir("sf0.001"), "order_feed")
    path = os.path.join(scratch_dir, "orders_csv")
    # Columns written in another order, plus a column the reader must ignore.
    shuffled = orders.select("batch_id", "gross", F.lit("x").alias("note"), "order_id", "discount", "received_at",
                             "order_ts", "customer_id")
    write_csv(shuffled, path)
    back = read_csv_feed(spark, path, "order_feed")
    assert back.columns == orders.columns
    assert back.exceptAll(orders).count() == 0 and orders.exceptAll(back).count() == 0


def test_missing_discount_column_means_no_discount(spark, scratch_dir):
    path = os.path.join(scratch_dir, "no_discount")
    spark.createDataFrame([(1, 2, "2022-01-05 09:00:00", "10.00", 20220105)],
                          "order_id long, customer_id long, order_ts string, gross string, batch_id long") \
        .write.option("header", True).csv(path)
    row = read_csv_feed(spark, path, "order_feed").first()
    assert row["discount"] == Decimal("0.00") and row["order_ts"] == dt.datetime(2022, 1, 5, 9)


def test_csv_exports_without_delivery_columns_load_whole(spark, scratch_dir):
    """Customers and orders are made up for the test."""
    exports = {"customer_feed": os.path.join(scratch_dir, "customers"), "order_feed": os.path.join(scratch_dir, "orders")}
    write_csv(spark.createDataFrame([(1, "a@example.com", "UK", "2022-01-01")], "customer_id int, email string, country string, signup_ts string"),
              exports["customer_feed"])
    write_csv(spark.createDataFrame([(7, 1, "2022-01-05", "10.00", "1.00"), (8, 1, "2022-01-06", "20.00", "0.00")],
                                    "order_id int, customer_id int, order_ts string, gross string, discount string"), exports["order_feed"])
    with pytest.raises(ValueError, match="batch_id"):
        read_csv_feed(spark, exports["order_feed"], "order_feed")
    root, store = os.path.join(scratch_dir, "feeds"), os.path.join(scratch_dir, "store")
    import_csv_feeds(spark, exports, root, batch_id=20220107)
    report = {r["table_name"]: (r["status"], r["rows"]) for r in jobs.load_warehouse(spark, root, store).collect()}
    assert report["fact_orders"] == ("ok", 2)
    assert TableStore(spark, store).read("dim_customer").first()["country"] == "UK"


def test_sample_feeds_load_like_deliveries(spark, scratch_dir):
    out, store = os.path.join(scratch_dir, "sample"), os.path.join(scratch_dir, "store")
    written = {r["feed"]: r["rows"] for r in jobs.generate_sample_feeds(spark, data_dir("sf0.001"), out).collect()}
    loaded = {r["table_name"]: r["rows"] for r in jobs.load_warehouse(spark, out, store).collect()}
    assert loaded["dim_customer"] == written["customer_feed"]
    assert loaded["fact_orders"] == written["order_feed"] > 0
    assert loaded["fact_order_items"] == written["order_line_feed"] > written["order_feed"]
    assert loaded["fact_marketing_spend"] == written["spend_feed"]


def test_generated_orders_hold_distinct_products_from_all_over_the_catalogue(spark):
    lines = generate_feeds(spark, 50, 40, 2000, "2022-01-01", "2022-03-31", seed=7).lines
    per_order = lines.groupBy("order_id").agg(F.count("*").alias("n"), F.countDistinct("product_id").alias("products"),
                                              (F.max("product_id") - F.min("product_id")).alias("apart"))
    assert per_order.where("n != products or n > 3").count() == 0
    assert per_order.where("n > 1 and apart > 5").count() > per_order.where("n > 1").count() / 2


def test_generator_ignores_partitioning(spark):
    a = generate_feeds(spark, 50, 10, 200, "2022-01-01", "2022-03-31", seed=7)
    b = generate_feeds(spark, 50, 10, 200, "2022-01-01", "2022-03-31", seed=7)
    assert a.orders.repartition(5).exceptAll(b.orders.repartition(2)).count() == 0
    assert a.lines.groupBy("order_id").count().where("count > 3").count() == 0
    assert a.spend.count() == 90 * 6


def test_store_keeps_old_version_on_duplicate_key(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    good = spark.createDataFrame([(dt.date(2022, 1, 1), 1)], "day date, n int")
    store.replace("daily", good, unique_key=["day"])
    bad = good.unionByName(good)
    try:
        store.replace("daily", bad, unique_key=["day"])
        raise AssertionError("duplicate day accepted")
    except DuplicateKeyError:
        pass
    assert store.read("daily").count() == 1 and store.versions("daily") == [1]


def test_insert_missing_is_idempotent(spark):
    feed = read_feed(spark, data_dir("sf0.01"), "customer_feed")
    cut = F.lit("2023-01-01").cast("timestamp_ntz")
    target = conform.dim_customer(feed.where(F.col("updated_at") < cut))
    batch = feed.where(F.col("updated_at") >= cut)
    once = conform.insert_missing_customers(target, batch)
    twice = conform.insert_missing_customers(once, batch)
    assert once.count() == twice.count() and once.exceptAll(twice).count() == 0


def test_views_expose_the_model_to_sql(spark):
    names = model.register_views(spark, data_dir("sf0.001"))
    assert "kpi_daily" in names
    assert spark.sql("SELECT count(*) AS n FROM kpi_daily").first()["n"] > 0
    week = spark.sql("SELECT week, is_weekend FROM dim_date WHERE date_id = DATE'2021-01-01'").first()
    assert (week["week"], week["is_weekend"]) == (53, False)
    assert spark.sql("SELECT is_weekend FROM dim_date WHERE date_id = DATE'2021-01-02'").first()[0] is True
    assert spark.sql("SELECT count(*) FROM dim_date").first()[0] == 4018


def test_reports_over_published_facts_equal_reports_over_feeds(spark, scratch_dir):
    from kpiwright.plans import jobs

    root = data_dir("sf0.01")
    store = os.path.join(scratch_dir, "warehouse")
    statuses = {r["status"] for r in jobs.load_warehouse(spark, root, store).collect()}
    assert statuses == {"ok"}
    for report in (reports.kpi_daily, reports.retention_matrix, reports.category_revenue_daily, reports.current_spend):
        from_feeds = report(spark, root)
        from_store = report(spark, root, store)
        assert from_feeds.exceptAll(from_store).count() == 0 and from_store.exceptAll(from_feeds).count() == 0
