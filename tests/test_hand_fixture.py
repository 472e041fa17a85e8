"""A hand-checkable fixture: four customers, six orders, three lines, five spend rows.

Expected values were worked out by hand from the definitions. Customer 4 never
orders; order 105 has a discount larger than its gross (negative revenue);
order 106 comes thirteen months after its customer's first order, which the
legacy wrapped retention matrix folds into month 1.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from kpiwright.operators import cohorts, kpis, quality
from kpiwright.operators.deliveries import load_fact_feeds

ORDERS = [
    (101, 1, dt.datetime(2022, 1, 5, 9), D("100.00"), D("10.00")),
    (102, 2, dt.datetime(2022, 1, 5, 23, 59, 59), D("50.00"), D("0.00")),
    (103, 1, dt.datetime(2022, 1, 5, 12), D("20.00"), D("0.00")),
    (104, 1, dt.datetime(2022, 2, 10), D("40.00"), D("5.00")),
    (105, 3, dt.datetime(2022, 2, 11, 8), D("10.00"), D("15.00")),
    (106, 2, dt.datetime(2023, 2, 1, 10), D("60.00"), D("0.00")),
]
LINES = [(101, 501, 2, D("30.00")), (101, 502, 1, D("40.00")), (102, 501, 1, D("49.99"))]
SPEND = [
    (dt.date(2022, 1, 5), "Email", D("30.00")),
    (dt.date(2022, 1, 5), "LinkedIn", D("30.00")),
    (dt.date(2022, 1, 5), "YouTube", D("60.00")),
    (dt.date(2022, 1, 6), "Email", D("25.00")),
    (dt.date(2022, 2, 10), "Email", D("40.00")),
]


@pytest.fixture(scope="module")
def facts(spark):
    orders = spark.createDataFrame(
        [(*o, D(o[3] - o[4])) for o in ORDERS],
        "order_id bigint, customer_id bigint, order_ts timestamp_ntz, gross decimal(12,2), discount decimal(12,2), "
        "net decimal(12,2)",
    )
    lines = spark.createDataFrame(
        [(*line, D(line[2] * line[3])) for line in LINES],
        "order_id bigint, product_id bigint, qty int, price decimal(12,2), line_amount decimal(12,2)",
    )
    spend = spark.createDataFrame(SPEND, "day date, channel_name string, spend decimal(12,2)")
    return orders, lines, spend


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_daily_kpis(facts):
    orders, _, _ = facts
    got = {r["day"]: r for r in kpis.kpi_daily(orders).collect()}
    assert set(got) == {dt.date(2022, 1, 5), dt.date(2022, 2, 10), dt.date(2022, 2, 11), dt.date(2023, 2, 1)}
    jan5 = got[dt.date(2022, 1, 5)]
    assert (jan5["orders"], jan5["customers"], jan5["revenue"]) == (3, 2, D("160.00"))
    assert jan5["aov"] == pytest.approx(160 / 3)
    assert got[dt.date(2022, 2, 11)]["revenue"] == D("-5.00")


def test_new_customer_cac_both_modes(facts):
    orders, _, spend = facts
    default = {r["day"]: (r["spend"], r["new_customers"], r["cac"]) for r in kpis.cac_new_customers(orders, spend).collect()}
    assert default[dt.date(2022, 1, 5)] == (D("120.00"), 2, 60.0)
    assert default[dt.date(2022, 1, 6)] == (D("25.00"), 0, None)
    assert default[dt.date(2022, 2, 10)] == (D("40.00"), 0, None)
    assert dt.date(2022, 2, 11) not in default
    legacy = {r["day"]: (r["spend"], r["new_customers"], r["cac"])
              for r in kpis.cac_new_customers(orders, spend, as_written=True).collect()}
    assert legacy[dt.date(2022, 1, 5)] == (D("240.00"), 6, 40.0)
    assert legacy[dt.date(2022, 1, 6)] == (D("25.00"), 0, None)


def test_active_customer_cac_both_modes(facts):
    orders, _, spend = facts
    default = {r["day"]: (r["spend"], r["cac"]) for r in kpis.cac_active_customers(orders, spend).collect()}
    assert default[dt.date(2022, 1, 5)] == (D("120.00"), 60.0)
    assert default[dt.date(2022, 2, 11)] == (D("0.00"), 0.0)
    assert dt.date(2022, 1, 6) not in default
    legacy = {r["day"]: r["cac"] for r in kpis.cac_active_customers(orders, spend, as_written=True).collect()}
    assert legacy[dt.date(2022, 1, 5)] == 120.0


def test_retention_both_modes_and_ltv(facts):
    orders, _, _ = facts
    jan, feb = dt.date(2022, 1, 1), dt.date(2022, 2, 1)
    assert rows(cohorts.retention_matrix(orders), "cohort_month", "m_offset", "active_customers") == [
        (jan, 0, 2), (jan, 1, 1), (jan, 13, 1), (feb, 0, 1)]
    assert rows(cohorts.retention_matrix(orders, as_written=True), "cohort_month", "m_offset", "active_customers") == [
        (jan, 0, 2), (jan, 1, 2), (feb, 0, 1)]
    assert rows(cohorts.ltv_curve(orders), "cohort_month", "m_offset", "cohort_revenue", "cohort_ltv") == [
        (jan, 0, D("160.00"), D("160.00")), (jan, 1, D("35.00"), D("195.00")), (jan, 13, D("60.00"), D("255.00")),
        (feb, 0, D("-5.00"), D("-5.00"))]
    assert rows(cohorts.cohort_ltv(orders), "cohort_month", "total_revenue", "total_customers", "avg_ltv") == [
        (jan, D("255.00"), 2, D("127.50")), (feb, D("-5.00"), 1, D("-5.00"))]
    assert cohorts.cohort_summary(orders).count() == 4
    assert cohorts.cohort_summary(orders, as_written=True).count() == 2 + 2 + 1


def test_avg_ltv_rounds_half_away_from_zero(spark):
    orders = spark.createDataFrame(
        [(1, 1, dt.datetime(2022, 1, 1), D("2.345")), (2, 2, dt.datetime(2022, 1, 2), D("2.345")),
         (3, 3, dt.datetime(2022, 2, 1), D("-2.345")), (4, 4, dt.datetime(2022, 2, 2), D("-2.345"))],
        "order_id bigint, customer_id bigint, order_ts timestamp_ntz, net decimal(12,3)",
    )
    got = {r["cohort_month"]: r["avg_ltv"] for r in cohorts.cohort_ltv(orders).collect()}
    assert got[dt.date(2022, 1, 1)] == D("2.35") and got[dt.date(2022, 2, 1)] == D("-2.35")


def test_order_totals_and_faults(facts, spark):
    orders, lines, _ = facts
    assert rows(quality.check_order_totals(orders, lines), "order_id", "item_sum", "gross") == [
        (102, D("49.99"), D("50.00"))]
    assert quality.check_negative_orders(orders.drop("net")).count() == 0


def test_delivery_rules_on_built_rows(spark):
    """Deliveries with repeated keys, broken rows and unknown references are rejected whole."""
    order_rows = [
        # made-up deliveries: 20220101 sound, 20220102 repeats an order, 20220103 names unknown customer 99
        (1, 1, dt.datetime(2022, 1, 1), D("10.00"), D("0.00"), 20220101, dt.datetime(2022, 1, 1, 5)),
        (2, 2, dt.datetime(2022, 1, 1), D("20.00"), D("1.00"), 20220101, dt.datetime(2022, 1, 1, 6)),
        (1, 1, dt.datetime(2022, 1, 2), D("11.00"), D("0.00"), 20220102, dt.datetime(2022, 1, 2, 5)),
        (1, 1, dt.datetime(2022, 1, 2), D("11.00"), D("0.00"), 20220102, dt.datetime(2022, 1, 2, 5)),
        (2, 99, dt.datetime(2022, 1, 3), D("25.00"), D("0.00"), 20220103, dt.datetime(2022, 1, 3, 5)),
        (2, 2, dt.datetime(2022, 1, 4), D("30.00"), None, 20220104, dt.datetime(2022, 1, 4, 5)),
        (2, 2, dt.datetime(2022, 1, 5), D("30.00"), D("2.00"), 20220105, dt.datetime(2022, 1, 5, 5)),
    ]
    orders = spark.createDataFrame(
        order_rows, "order_id bigint, customer_id bigint, order_ts timestamp_ntz, gross decimal(12,2), "
                    "discount decimal(12,2), batch_id bigint, received_at timestamp_ntz")
    customers = spark.createDataFrame(
        [(1, "a@example.com", "USA", None, dt.datetime(2021, 1, 1)), (2, None, None, None, dt.datetime(2021, 1, 1))],
        "customer_id bigint, email string, country string, signup_ts timestamp_ntz, updated_at timestamp_ntz")
    lines = spark.createDataFrame(
        [(1, 7, 1, D("10.00"), 20220101), (3, 7, 1, D("1.00"), 20220102), (2, 8, 2, D("14.00"), 20220105),
         (2, 8, 0, D("14.00"), 20220106)],
        "order_id bigint, product_id bigint, qty int, price decimal(12,2), batch_id bigint")
    spend = spark.createDataFrame(
        [(dt.date(2022, 1, 1), "Email", D("5.00"), 20220102), (dt.date(2031, 1, 1), "Email", D("5.00"), 20220103)],
        "day date, channel_name string, spend decimal(12,2), batch_id bigint")
    load = load_fact_feeds(orders, lines, spend, customers)
    fate = {(r["feed"], r["batch_id"]): r["status"] for r in load.report().collect()}
    assert fate[("order_feed", 20220101)] == "loaded"
    assert fate[("order_feed", 20220102)] == "rejected"
    assert fate[("order_feed", 20220103)] == "rejected"
    assert fate[("order_feed", 20220104)] == "rejected"
    assert fate[("order_feed", 20220105)] == "loaded"
    assert fate[("order_line_feed", 20220102)] == "rejected"  # order 3 was never loaded
    assert fate[("order_line_feed", 20220106)] == "rejected"  # qty 0
    assert fate[("spend_feed", 20220103)] == "rejected"  # day outside the calendar
    current = rows(load.orders.current, "order_id", "customer_id", "gross", "discount", "net")
    assert current == [(1, 1, D("10.00"), D("0.00"), D("10.00")), (2, 2, D("30.00"), D("2.00"), D("28.00"))]
    assert rows(load.lines.current, "order_id", "product_id", "qty") == [(1, 7, 1), (2, 8, 2)]
    # Applying the same deliveries again on top of the result changes nothing.
    again = load_fact_feeds(orders, lines, spend, customers, state=load.state())
    assert rows(again.orders.current, "order_id", "customer_id", "gross", "discount", "net") == current
