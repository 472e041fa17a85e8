"""Acquisition cohorts, retention and lifetime value.

A customer is acquired by their first order (sign-up dates play no part);
their cohort is the month of that order and ``m_offset`` counts whole months
from the cohort month to an order's month.

Everything starts from one customer-month roll-up of the orders. The cohort
of each customer is then the smallest month in their rows, taken with a
window partitioned by customer instead of a join back to a per-customer
table, so the roll-up is shuffled once by customer and a reseller with a
large share of all orders contributes one row per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiwright.functions.columns import month_of, month_offset

SUM = "decimal(22,2)"


def customer_firsts(orders: DataFrame) -> DataFrame:
    """Each ordering customer's cohort month and first order day."""
    return (
        orders.groupBy("customer_id")
        .agg(F.to_date(F.min("order_ts")).alias("first_day"))
        .select("customer_id", F.trunc("first_day", "month").alias("cohort_month"), "first_day")
    )


def customer_activity(orders: DataFrame) -> DataFrame:
    """Orders and revenue per customer and calendar month of activity."""
    return orders.groupBy("customer_id", month_of("order_ts").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net").cast(SUM).alias("revenue")
    )


def ltv_monthly(orders: DataFrame) -> DataFrame:
    """Legacy monthly spend per customer.

    Its month column is named ``cohort_month`` although it holds the order
    month, not the customer's cohort; the name is kept for compatibility.
    """
    return customer_activity(orders).select(
        F.col("activity_month").alias("cohort_month"), "customer_id", F.col("revenue").alias("total_spend")
    )


def customer_ltv(orders: DataFrame) -> DataFrame:
    """Lifetime value per customer: first and last order day, orders, revenue."""
    return orders.groupBy("customer_id").agg(
        F.to_date(F.min("order_ts")).alias("first_day"),
        F.to_date(F.max("order_ts")).alias("last_day"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("net").cast(SUM).alias("revenue"),
    ).select(
        "customer_id",
        F.trunc("first_day", "month").alias("cohort_month"),
        "first_day",
        "last_day",
        "orders",
        "revenue",
    )


def cohort_activity(orders: DataFrame) -> DataFrame:
    """Customer-month activity with the customer's cohort and month offset."""
    cohort = F.min("activity_month").over(Window.partitionBy("customer_id"))
    return (
        customer_activity(orders)
        .withColumn("cohort_month", cohort)
        .withColumn("m_offset", month_offset("activity_month", "cohort_month"))
    )


def _wrap(offset: Column, as_written: bool) -> Column:
    return (offset % 12).cast("int") if as_written else offset


def retention_matrix(orders: DataFrame, as_written: bool = False, by: DataFrame | None = None,
                     by_column: str = "country") -> DataFrame:
    """Distinct active customers per cohort month and month offset.

    Long format, counts not rates, empty cells absent; offset 0 is the cohort
    size. ``as_written`` reproduces the legacy matrix, which kept only the
    month part of the age: offsets wrap modulo 12 before counting, so months
    1, 13 and 25 share a cell and a customer active in several counts once.
    ``by`` (a customer table) adds its ``by_column`` as an extra key.
    """
    act = cohort_activity(orders)
    keys = ["cohort_month", "m_offset"]
    if by is not None:
        act = act.join(by.select("customer_id", by_column), "customer_id", "left")
        keys = [by_column, *keys]
    act = act.withColumn("m_offset", _wrap(F.col("m_offset"), as_written))
    if as_written:
        # A customer can now fall into one cell several times: count them once.
        act = act.select(*keys, "customer_id").distinct()
    return act.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("active_customers"))


def approx_retention_matrix(orders: DataFrame) -> DataFrame:
    """:func:`retention_matrix` for wherever an estimate would do.

    Activity already has one row per customer and month, so a plain count is
    exact and cheaper than any sketch.
    """
    return (
        cohort_activity(orders)
        .groupBy("cohort_month", "m_offset")
        .agg(F.count(F.lit(1)).cast("bigint").alias("active_customers"))
    )


def _avg_ltv() -> Column:
    return F.round(F.try_divide(F.col("total_revenue"), F.col("total_customers")), 2).cast(SUM).alias("avg_ltv")


def cohort_ltv(orders: DataFrame, by: DataFrame | None = None, by_column: str = "country") -> DataFrame:
    """Lifetime revenue, size and revenue per customer of each cohort.

    ``avg_ltv`` is rounded to cents, halves away from zero. Each customer has
    exactly one offset-0 row, which gives the cohort size without a distinct.
    """
    act = cohort_activity(orders)
    keys = ["cohort_month"]
    if by is not None:
        act = act.join(by.select("customer_id", by_column), "customer_id", "left")
        keys = [by_column, *keys]
    totals = act.groupBy(*keys).agg(
        F.sum("revenue").cast(SUM).alias("total_revenue"),
        F.count_if(F.col("m_offset") == 0).cast("bigint").alias("total_customers"),
    )
    return totals.select(*keys, "total_revenue", "total_customers", _avg_ltv())


def ltv_curve(orders: DataFrame) -> DataFrame:
    """Cohort revenue per month offset and its running total over offsets."""
    cells = cohort_activity(orders).groupBy("cohort_month", "m_offset").agg(
        F.sum("revenue").cast(SUM).alias("cohort_revenue")
    )
    running = Window.partitionBy("cohort_month").orderBy("m_offset").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return cells.withColumn("cohort_ltv", F.sum("cohort_revenue").over(running).cast(SUM))


def cohort_summary(orders: DataFrame, as_written: bool = False) -> DataFrame:
    """Each retention cell with its cohort's lifetime value figures.

    ``as_written`` reproduces the legacy table: cells of the wrapped matrix,
    each repeated once per customer of the cohort (an accidental join on the
    cohort month), generated with ``explode`` rather than a join.

    Cells carry their revenue and first orders, so that a cohort's figures are
    sums over its few cells and the orders are read once.
    """
    keys = ["cohort_month", "m_offset"]
    act = cohort_activity(orders).withColumn("is_first", F.col("m_offset") == 0)
    act = act.withColumn("m_offset", _wrap(F.col("m_offset"), as_written))
    if as_written:
        # A customer can now fall into one cell several times: count them once.
        act = act.groupBy(*keys, "customer_id").agg(F.sum("revenue").alias("revenue"), F.bool_or("is_first").alias("is_first"))
    cells = act.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("active_customers"),
        F.sum("revenue").alias("revenue"),
        F.count_if("is_first").alias("customers"),
    )
    cohort = Window.partitionBy("cohort_month")
    summary = cells.select(
        *keys,
        "active_customers",
        F.sum("revenue").over(cohort).cast(SUM).alias("total_revenue"),
        F.sum("customers").over(cohort).cast("bigint").alias("total_customers"),
    ).withColumn("avg_ltv", _avg_ltv())
    return repeat_rows(summary, "total_customers") if as_written else summary


def repeat_rows(df: DataFrame, times: str, chunk: int = 10_000) -> DataFrame:
    """Repeat each row ``times`` times, spreading large repeats over many tasks.

    Rows are first exploded into chunks of at most ``chunk`` copies and the
    chunks are redistributed, so a row repeated millions of times is written
    by many tasks instead of one.
    """
    n = F.col(times).cast("long")
    # sequence() counts down when its end is below its start: rows repeated 0 times get no chunk.
    chunk_ids = F.when(n > 0, F.sequence(F.lit(0).cast("long"), F.ceil(n / chunk).cast("long") - 1)).otherwise(
        F.array().cast("array<bigint>")
    )
    chunks = df.withColumn("_chunk", F.explode(chunk_ids))
    spread = chunks.repartition("_chunk", *[c for c in df.columns])
    size = F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk)
    copies = spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), size)))
    return copies.drop("_chunk", "_copy")



def repeat_purchase_by_cohort(orders: DataFrame, windows: tuple[int, ...] = (30, 90, 365)) -> DataFrame:
    """How many of each cohort's customers came back, and how fast.

    Per cohort month: customers, customers with orders on at least two
    different days (``repeat_customers``) and their share, and for each
    window ``w`` the customers whose second order day came within ``w`` days
    of their first. Orders are rolled up to one row per customer and day
    before the per-customer window, so a reseller with thousands of orders
    adds one row per active day.
    """
    days = orders.groupBy("customer_id", F.to_date("order_ts").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    first = F.min("day").over(Window.partitionBy("customer_id"))
    per_customer = (
        days.withColumn("first_day", first)
        .groupBy("customer_id", "first_day")
        .agg(F.min(F.when(F.col("day") > F.col("first_day"), F.col("day"))).alias("second_day"))
        .withColumn("gap", F.datediff("second_day", "first_day"))
    )
    aggs = [
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count("second_day").cast("bigint").alias("repeat_customers"),
    ]
    aggs += [F.count_if(F.col("gap") <= w).cast("bigint").alias(f"repeat_within_{w}d") for w in windows]
    out = per_customer.groupBy(F.trunc("first_day", "month").alias("cohort_month")).agg(*aggs)
    return out.withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))
