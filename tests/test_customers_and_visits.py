"""Laws and small worked examples for customer scores, forecasts, baskets and visits. Small rows are made up for the tests."""

from pyspark.sql import functions as F

from kpiwright.operators import customers, kpis, visits
from kpiwright.plans import reports
from tests.conftest import data_dir


def test_scores_of_equal_customers(spark):
    rows = [(i, 10 * i, n, n) for i, n in enumerate([1, 1, 1, 2, 9])]
    measures = spark.createDataFrame(rows, "customer_id long, recency_days int, orders long, revenue long")
    for ranges in (2, 200):
        scored = customers.rfm_scores(measures, ranges).orderBy("customer_id").collect()
        assert [r.frequency_score for r in scored] == [r.revenue_score for r in scored] == [1, 1, 1, 4, 5]
        assert [r.recency_score for r in scored] == [5, 4, 3, 2, 1]
    assert customers.rfm_scores(measures.limit(0)).count() == 0


def test_pairs_add_up_to_the_orders_sizes(spark):
    root = data_dir("sf0.001")
    sizes = reports.current_order_lines(spark, root).groupBy("order_id").count()
    pairs = sizes.agg(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[0]
    assert reports.products_bought_together(spark, root).agg(F.sum("orders")).first()[0] == pairs


def test_every_grain_of_the_cube_has_the_same_totals(spark):
    cube = reports.kpi_cube_monthly(spark, data_dir("odd"))
    totals = cube.groupBy("grain").agg(F.sum("units"), F.sum("line_revenue")).collect()
    assert len(totals) == 8 and len({tuple(r)[1:] for r in totals}) == 1


def test_channel_returns_add_up_to_the_month(spark):
    root = data_dir("sf0.01")
    names = ["orders", "revenue", "new_customers"]
    by_channel = reports.channel_returns_monthly(spark, root).groupBy("month").agg(*[F.sum(c).alias(c) for c in names]).where("orders > 0")
    assert sorted(by_channel.collect()) == sorted(reports.monthly_kpis(spark, root).select("month", *names).collect())


def test_the_latest_visit_within_thirty_days_is_credited(spark):
    orders = spark.sql("SELECT * FROM VALUES (1, 1, timestamp_ntz'2024-03-30 09:00', 10.0), (2, 1, timestamp_ntz'2024-04-02 00:00', 5.0), "
                       "(3, 2, timestamp_ntz'2024-03-30 09:00', 7.0) AS t(order_id, customer_id, order_ts, net)")
    seen = spark.sql("SELECT * FROM VALUES (1, 1, 'Email', timestamp_ntz'2024-03-01 23:00'), (2, 1, 'Search', timestamp_ntz'2024-03-03 10:00'), "
                     "(3, 1, NULL, timestamp_ntz'2024-04-02 18:00'), (4, 2, 'Email', timestamp_ntz'2024-02-29 10:00'), "
                     "(5, NULL, 'Email', timestamp_ntz'2024-03-30 08:00') AS t(visit_id, customer_id, channel_name, started_at)")
    found = visits.credited_orders(orders, seen).orderBy("customer_id", "day").collect()
    assert [(r.customer_id, r.channel_name, r.first) for r in found] == [(1, "Search", True), (1, None, False), (2, None, True)]


def test_customer_forecast_meets_its_accuracy_and_ignores_later_amounts(spark):
    orders = reports.current_orders(spark, data_dir("sf0.01"))
    daily = kpis.daily_customer_rollup(orders).select("customer_id", "day", "orders", "revenue").cache()
    found = {r.customer_id: r for r in customers.customer_revenue_forecast(daily).collect()}
    assert len(found) == orders.select("customer_id").distinct().count()
    assert all(r.expected_revenue >= 0 for r in found.values())
    pairs = [(r.holdout_expected, float(r.holdout_actual)) for r in found.values() if r.holdout_expected is not None]
    expected, actual = (sum(x) for x in zip(*pairs))
    assert 0.75 * actual < expected < 1.25 * actual
    assert sum((e - a) ** 2 for e, a in pairs) < sum((expected / len(pairs) - a) ** 2 for _, a in pairs)
    cutoff = daily.agg(F.date_sub(F.max("day"), 90)).first()[0]
    changed = daily.withColumn("revenue", F.when(F.col("day") > cutoff, F.col("revenue") * 7 - 100).otherwise(F.col("revenue")))
    again = customers.customer_revenue_forecast(changed).collect()
    assert {r.customer_id: r.holdout_expected for r in again} == {i: r.holdout_expected for i, r in found.items()}
