"""Daily and monthly KPIs and customer acquisition cost.

Inputs are the current order facts (one row per order, ``net = gross -
discount``) and the current spend facts (one row per day and channel).
Revenue always means the sum of ``net``; money stays decimal, and ratios are
the exact decimal sum cast to double and divided once.

Order rows are first rolled up to one row per day and customer. That partial
roll-up is where the volume goes away (a reseller with thousands of orders a
day becomes one row per day), so every later join and distinct count works on
the small rolled-up rows, and the daily results are bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiwright.functions.columns import day_of, month_of, ratio
from kpiwright.functions.tasks import deal

SUM = "decimal(22,2)"


def _sum(c: str) -> Column:
    return F.sum(c).cast(SUM).alias(c)


def daily_customer_rollup(orders: DataFrame, tasks: int = 1) -> DataFrame:
    """One row per order day and customer: orders, revenue, gross, discounts.

    ``tasks`` is the number of tasks that the orders need.
    """
    dated = orders.withColumn("day", day_of("order_ts"))
    return deal(dated, tasks, "day", "customer_id").groupBy("day", "customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("net").alias("revenue"),
        F.sum("gross").alias("gross"),
        F.sum("discount").alias("discounts"),
    )


def _is_first(period: str) -> Column:
    """Whether a roll-up row is of its customer's first ``period``; spares a second pass over the orders."""
    return F.col(period) == F.min(period).over(Window.partitionBy("customer_id"))


def _kpis_from_rollup(rollup: DataFrame, keys: list[str]) -> DataFrame:
    return (
        rollup.groupBy(*keys)
        .agg(
            F.sum("orders").cast("bigint").alias("orders"),
            F.count("customer_id").cast("bigint").alias("customers"),
            _sum("revenue"),
            _sum("gross"),
            _sum("discounts"),
        )
        .withColumn("aov", ratio("revenue", "orders"))
    )


def kpi_daily(orders: DataFrame, tasks: int = 1) -> DataFrame:
    """Per order day: orders, distinct customers, revenue, gross, discounts, aov.

    Days without orders are absent, not zero; negative net counts as it is.
    ``tasks`` is the number of tasks that the orders need.
    """
    return _kpis_from_rollup(daily_customer_rollup(orders, tasks), ["day"]).select(
        "day", "orders", "customers", "revenue", "gross", "discounts", "aov"
    )


def kpi_daily_by(orders: DataFrame, customers: DataFrame, by: str = "country") -> DataFrame:
    """:func:`kpi_daily` split by a customer attribute (NULL is its own group).

    The attribute is joined onto the per-day-per-customer roll-up, not onto
    raw orders, so a customer with a huge share of orders adds one row a day.
    """
    rollup = daily_customer_rollup(orders).join(customers.select("customer_id", by), "customer_id", "left")
    return _kpis_from_rollup(rollup, ["day", by]).select(
        "day", by, "orders", "customers", "revenue", "gross", "discounts", "aov"
    )


def approx_kpi_daily(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """:func:`kpi_daily` in one aggregation, with a HyperLogLog++ customer count.

    Every other column is exact. The sketch merges map-side, so there is no
    second shuffle for the distinct count; ``rsd`` is the relative standard
    deviation of the estimate.
    """
    return (
        orders.groupBy(day_of("order_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers"),
            F.sum("net").cast(SUM).alias("revenue"),
            F.sum("gross").cast(SUM).alias("gross"),
            F.sum("discount").cast(SUM).alias("discounts"),
        )
        .withColumn("aov", ratio("revenue", "orders"))
    )


def daily_spend(spend: DataFrame) -> DataFrame:
    """Spend per day over all channels, with the number of channel rows."""
    return spend.groupBy("day").agg(F.sum("spend").cast(SUM).alias("spend"), F.count(F.lit(1)).alias("spend_rows"))


def first_order_days(orders: DataFrame) -> DataFrame:
    """Each ordering customer's first order day (acquisition day)."""
    return orders.groupBy("customer_id").agg(F.to_date(F.min("order_ts")).alias("first_day"))


def new_customers_daily(orders: DataFrame) -> DataFrame:
    return first_order_days(orders).groupBy(F.col("first_day").alias("day")).agg(
        F.count(F.lit(1)).alias("new_customers")
    )


def cac_new_customers(orders: DataFrame, spend: DataFrame, as_written: bool = False) -> DataFrame:
    """Per spend day: spend / customers whose first order is that day.

    ``cac`` is NULL when nobody was acquired that day; days with orders but no
    spend are absent. ``as_written`` reproduces the legacy figures, which
    joined every spend row to every new customer before summing: on a day with
    ``c`` spend rows totalling ``S`` and ``n > 0`` new customers it reported
    spend ``S*n``, new customers ``c*n`` and CAC ``S/c``. The closed form gives
    the same numbers without materialising the fan-out.
    """
    joined = daily_spend(spend).join(new_customers_daily(orders), "day", "left").withColumn(
        "n", F.coalesce(F.col("new_customers"), F.lit(0)).cast("bigint")
    )
    return joined.select("day", *_new_customer_cac(as_written))


def _new_customer_cac(as_written: bool) -> list[Column]:
    """``spend``, ``new_customers`` and ``cac`` from a day's ``spend``, ``spend_rows`` and ``n``; NULL without spend."""
    n, has_spend = F.col("n"), F.col("spend_rows").isNotNull()
    if not as_written:
        return [F.col("spend"), F.when(has_spend, n).alias("new_customers"), ratio("spend", "n").alias("cac")]
    fanned = n > 0
    return [
        F.when(fanned, F.col("spend") * n).otherwise(F.col("spend")).cast(SUM).alias("spend"),
        F.when(has_spend, F.col("spend_rows") * n).cast("bigint").alias("new_customers"),
        F.when(fanned, ratio("spend", "spend_rows")).alias("cac"),
    ]


def cac_active_customers(orders: DataFrame, spend: DataFrame, as_written: bool = False) -> DataFrame:
    """Per order day: revenue, orders, customers, that day's spend and spend per buyer.

    Spend is 0 on order days without spend; spend-only days are absent.
    ``as_written`` reproduces the legacy CAC, whose divisor was always one, so
    ``cac`` equals the day's spend.
    """
    kpis = kpi_daily(orders)
    return _with_active_cac(kpis, spend, as_written).select(
        "day", "revenue", "orders", "customers", "spend", "cac"
    )


def _with_active_cac(kpis: DataFrame, spend: DataFrame, as_written: bool = False) -> DataFrame:
    with_spend = kpis.join(daily_spend(spend).select("day", "spend"), "day", "left").withColumn(
        "spend", F.coalesce(F.col("spend"), F.lit(0)).cast(SUM)
    )
    cac = F.col("spend").cast("double") if as_written else ratio("spend", "customers")
    return with_spend.withColumn("cac", cac)


def kpi_cac_daily(orders: DataFrame, spend: DataFrame, as_written: bool = False) -> DataFrame:
    """Daily KPIs with new-customer CAC of the same day (NULL without spend)."""
    rollup = daily_customer_rollup(orders).withColumn("is_new", _is_first("day"))
    daily = rollup.groupBy("day").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.count("customer_id").cast("bigint").alias("customers"),
        _sum("revenue"),
        F.count_if("is_new").cast("bigint").alias("n"),
    )
    return daily.join(daily_spend(spend), "day", "left").select(
        "day", "orders", "customers", "revenue", ratio("revenue", "orders").alias("aov"), *_new_customer_cac(as_written)
    )


def daily_summary(orders: DataFrame, spend: DataFrame, as_written: bool = False, tasks: int = 1) -> DataFrame:
    """The dashboard's daily table: KPIs, spend (0 when none) and spend per buyer.

    Daily KPIs are computed once and reused; no column is ever NULL.
    """
    return _with_active_cac(kpi_daily(orders, tasks), spend, as_written).select(
        "day", "orders", "customers", "revenue", "gross", "discounts", "aov", "spend", "cac"
    )


def monthly_kpis(orders: DataFrame, spend: DataFrame) -> DataFrame:
    """Monthly orders, buyers, revenue, aov, spend, new customers and CAC.

    One row per month with at least one order. Spend counts every spend day
    of the month (0 when none); new customers are those whose first order day
    falls in the month; ``cac`` is NULL when there are none.
    """
    month = month_of("order_ts").alias("month")
    per_customer = orders.groupBy(month, "customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net").alias("revenue")
    )
    base = per_customer.withColumn("is_new", _is_first("month")).groupBy("month").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.count("customer_id").cast("bigint").alias("customers"),
        F.sum("revenue").cast(SUM).alias("revenue"),
        F.count_if("is_new").cast("bigint").alias("new_customers"),
    )
    monthly_spend = spend.groupBy(F.trunc("day", "month").alias("month")).agg(F.sum("spend").alias("spend"))
    return (
        base.join(monthly_spend, "month", "left")
        .select(
            "month",
            "orders",
            "customers",
            "revenue",
            ratio("revenue", "orders").alias("aov"),
            F.coalesce(F.col("spend"), F.lit(0)).cast(SUM).alias("spend"),
            "new_customers",
        )
        .withColumn("cac", ratio("spend", "new_customers"))
    )


def new_vs_returning_daily(orders: DataFrame) -> DataFrame:
    """Split each day's buyers and revenue into first-time and returning customers."""
    rollup = daily_customer_rollup(orders.where("customer_id IS NOT NULL")).withColumn("is_new", _is_first("day"))
    is_new = F.col("is_new")
    return rollup.groupBy("day").agg(
        F.count_if(is_new).cast("bigint").alias("new_customers"),
        F.count_if(~is_new).cast("bigint").alias("returning_customers"),
        F.coalesce(F.sum(F.when(is_new, F.col("revenue"))), F.lit(0)).cast(SUM).alias("new_revenue"),
        F.coalesce(F.sum(F.when(~is_new, F.col("revenue"))), F.lit(0)).cast(SUM).alias("returning_revenue"),
    )


def roi_daily(orders: DataFrame, spend: DataFrame) -> DataFrame:
    """Daily return on marketing spend: (revenue - spend) / spend.

    One row per day with orders or spend; a missing side counts as 0, and
    ``roi`` is NULL when spend is 0.
    """
    revenue = orders.groupBy(day_of("order_ts").alias("day")).agg(F.sum("net").alias("revenue"))
    spent = spend.groupBy("day").agg(F.sum("spend").alias("spend"))
    both = revenue.join(spent, "day", "full_outer").select(
        "day",
        F.coalesce(F.col("revenue"), F.lit(0)).cast(SUM).alias("revenue"),
        F.coalesce(F.col("spend"), F.lit(0)).cast(SUM).alias("spend"),
    )
    return both.withColumn("roi", ratio(F.col("revenue") - F.col("spend"), "spend"))


def kpi_trends(summary: DataFrame) -> DataFrame:
    """Trailing seven-day means and week-over-week change of revenue and orders.

    Means cover the summary days in [day - 6, day] (days without orders are
    skipped, not zero). Each day is fanned out to itself and the seven days after
    it and regrouped, so one aggregation on day gives the day's own figures, the
    means and the values of a week ago.
    """
    age = F.col("age")
    fanned = summary.select(F.explode(F.sequence(F.lit(0), F.lit(7))).alias("age"), "day", "revenue", "orders")

    def on(days: int, value: str) -> Column:
        return F.max(F.when(age == days, F.col(value)))

    def mean(value: str) -> Column:
        return ratio(F.sum(F.when(age < 7, F.col(value))), F.count_if(age < 7))

    return (
        fanned.groupBy(F.date_add("day", age).alias("day"))
        .agg(
            on(0, "revenue").alias("revenue"),
            on(0, "orders").alias("orders"),
            mean("revenue").alias("revenue_7d_mean"),
            mean("orders").alias("orders_7d_mean"),
            (on(0, "revenue") - on(7, "revenue")).cast("decimal(23,2)").alias("revenue_change_7d"),
            (on(0, "orders") - on(7, "orders")).cast("bigint").alias("orders_change_7d"),
        )
        .where("orders IS NOT NULL")
    )


def acquisition_payback_monthly(orders: DataFrame, spend: DataFrame, window_days: int = 90) -> DataFrame:
    """How quickly each month's marketing spend comes back from the customers it acquired.

    Per acquisition month (month of customers' first order): spend of that
    month (0 when none), new customers, CAC (spend / new customers), the new
    customers' revenue within ``window_days`` of their first order day
    (first day included) and that revenue relative to spend (NULL without
    spend). Orders are rolled up per customer and day before the
    per-customer window, so a heavy buyer adds one row per active day.
    """
    daily = orders.groupBy("customer_id", day_of("order_ts").alias("day")).agg(F.sum("net").alias("revenue"))
    first = F.min("day").over(Window.partitionBy("customer_id"))
    early = F.when(F.datediff("day", "first_day") <= window_days, F.col("revenue"))
    per_customer = daily.withColumn("first_day", first).groupBy("customer_id", "first_day").agg(
        F.sum(early).alias("early_revenue")
    )
    cohorts = per_customer.groupBy(F.trunc("first_day", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("new_customers"),
        F.coalesce(F.sum("early_revenue"), F.lit(0)).cast(SUM).alias(f"new_customer_revenue_{window_days}d"),
    )
    monthly_spend = spend.groupBy(F.trunc("day", "month").alias("month")).agg(F.sum("spend").alias("spend"))
    out = cohorts.join(monthly_spend, "month", "left").withColumn(
        "spend", F.coalesce(F.col("spend"), F.lit(0)).cast(SUM)
    )
    return out.select(
        "month",
        "spend",
        "new_customers",
        ratio("spend", "new_customers").alias("cac"),
        f"new_customer_revenue_{window_days}d",
        ratio(f"new_customer_revenue_{window_days}d", "spend").alias("payback_ratio"),
    )


def restated_revenue_daily(accepted: DataFrame, delays: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """How much each day's revenue still changes as late and corrected orders arrive.

    ``accepted`` holds the order rows of all accepted deliveries. Each is what was known of
    its order from its own delivery until the order's next one. ``revenue_<k>d`` sums
    what was known of the day's orders ``k`` days later, ``revenue`` what is known now;
    ``change_1d`` relates the two, and is NULL when nothing was known after a day.
    """
    later = F.lead("batch_id").over(Window.partitionBy("order_id").orderBy("batch_id"))
    versions = accepted.select(day_of("order_ts").alias("day"), (F.col("gross") - F.col("discount")).alias("net"), "batch_id", later.alias("until"))

    def known(days: int) -> Column:
        delivery = F.date_format(F.date_add("day", days), "yyyyMMdd").cast("long")
        valid = (F.col("batch_id") <= delivery) & (F.col("until").isNull() | (F.col("until") > delivery))
        return F.coalesce(F.sum(F.when(valid, F.col("net"))), F.lit(0)).cast(SUM).alias(f"revenue_{days}d")

    current = F.col("until").isNull()
    daily = versions.groupBy("day").agg(
        *[known(k) for k in delays], F.sum(F.when(current, F.col("net"))).cast(SUM).alias("revenue"), F.count_if(current).alias("orders")
    )
    soonest = f"revenue_{delays[0]}d"
    return daily.where("orders > 0").drop("orders").withColumn(f"change_{delays[0]}d", ratio(F.col("revenue") - F.col(soonest), soonest))
