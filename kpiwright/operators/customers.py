"""Customers compared with each other: scores, the monthly revenue bridge, and what each will spend.

All of it works on one row per customer and day (or month), so busy buyers weigh no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiwright.functions.columns import day_of, month_of

SUM = "decimal(22,2)"
#: Length of the period that a customer's revenue is predicted for, in days.
HORIZON = 90
#: Days that a customer's recent orders are taken from.
RECENT = 360


def customer_measures(orders: DataFrame) -> DataFrame:
    """Per customer the days since the last order (counted from the latest of all), orders and revenue."""
    daily = orders.groupBy("customer_id").agg(F.max(day_of("order_ts")).alias("last"), F.count("*").alias("orders"), F.sum("net").cast(SUM).alias("revenue"))
    latest = daily.agg(F.max("last").alias("latest"))
    # One row, so this join adds a column and no rows.
    return daily.join(F.broadcast(latest), F.lit(True)).select("customer_id", F.date_diff("latest", "last").alias("recency_days"), "orders", "revenue")


def rfm_scores(measures: DataFrame, ranges: int = 200) -> DataFrame:
    """Score every customer from 1 to 5 by how many do worse on recency, frequency and revenue.

    A score is 1 + floor(5 * worse / all), so equal customers share scores. It depends on
    four borders per measure. These are found by counting: the values are cut into
    ``ranges``, whose totals are few, and within each range the values are
    summed up in order. ``measures`` (from :func:`customer_measures`) is read several times
    and should be stored.
    """
    names = {"recency_score": -F.col("recency_days"), "frequency_score": F.col("orders"), "revenue_score": F.col("revenue")}
    values = measures.select(F.posexplode(F.array(*[v.cast(SUM) for v in names.values()])).alias("measure", "value"))
    counts = values.groupBy("measure", "value").agg(F.count("*").alias("customers"))
    steps = [i / ranges for i in range(1, ranges)]
    cuts = {r.measure: r.cuts for r in values.groupBy("measure").agg(F.percentile_approx("value", steps, 10_000).alias("cuts")).collect()}
    if not cuts:
        return measures.select("*", *[F.lit(1).alias(name) for name in names])
    part = F.size(F.filter(F.element_at(F.array(*[F.lit(cuts[i]) for i in range(len(names))]), F.col("measure") + 1), lambda c: c <= F.col("value")))
    counts = counts.withColumn("part", part)
    totals = sorted(map(tuple, counts.groupBy("measure", "part").agg(F.sum("customers")).collect()))
    before = [(m, p, sum(n for measure, earlier, n in totals if measure == m and earlier < p)) for m, p, _ in totals]
    everyone = sum(n for m, _, n in totals if m == 0)
    earlier = F.sum("customers").over(Window.partitionBy("measure", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1))
    known = measures.sparkSession.createDataFrame(before, "measure int, part int, before long")
    worse = counts.withColumn("earlier", earlier).join(F.broadcast(known), ["measure", "part"]).withColumn("worse", F.col("before") + F.coalesce("earlier", F.lit(0)))
    borders = worse.groupBy("measure").agg(*[F.max(F.when(5 * F.col("worse") < i * everyone, F.col("value"))) for i in range(1, 5)])
    limits = {r.measure: r[1:] for r in borders.collect()}
    return measures.select("*", *[sum(((v > F.lit(b)).cast("int") for b in limits[i]), F.lit(1)).alias(name) for i, (name, v) in enumerate(names.items())])


def revenue_bridge_monthly(orders: DataFrame) -> DataFrame:
    """Explain each month's change in revenue by new, returning, growing, shrinking and lost customers.

    One row per calendar month from the first to the last with orders. Revenue of the month
    before plus the five parts is the month's revenue.
    """
    active = orders.groupBy("customer_id", month_of("order_ts").alias("month")).agg(F.sum("net").alias("now"))
    active = active.withColumn("new", F.col("month") == F.min("month").over(Window.partitionBy("customer_id")))
    earlier = active.select("customer_id", F.add_months("month", 1).alias("month"), F.col("now").alias("before"))
    both = active.unionByName(earlier, allowMissingColumns=True).groupBy("customer_id", "month")
    change = both.agg(F.max("now").alias("now"), F.max("before").alias("before"), F.bool_or("new").alias("new"))
    here, was = F.col("now").isNotNull(), F.col("before").isNotNull()
    rise = F.col("now") - F.col("before")

    def money(value: Column, when: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(when, value)), F.lit(0)).cast(SUM).alias(name)

    monthly = change.groupBy("month").agg(
        money(F.col("before"), was, "revenue_before"),
        money(F.col("now"), here & F.col("new"), "new_revenue"),
        money(F.col("now"), here & ~was & ~F.col("new"), "reactivated_revenue"),
        money(rise, here & was & (rise > 0), "expansion"),
        money(rise, here & was & (rise < 0), "contraction"),
        money(-F.col("before"), was & ~here, "lost_revenue"),
        money(F.col("now"), here, "revenue"),
        F.count_if(here & F.col("new")).alias("new_customers"),
        F.count_if(here & ~was & ~F.col("new")).alias("reactivated_customers"),
        F.count_if(here & was).alias("retained_customers"),
        F.count_if(was & ~here).alias("lost_customers"),
    )
    months = active.agg(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month")).alias("months")).select(F.explode("months").alias("month"))
    return months.join(monthly, "month", "left").na.fill(0)


def revenue_forecast(daily: DataFrame, as_of: Column) -> DataFrame:
    """``customer_id`` and ``expected``, the revenue in the ``HORIZON`` days after ``as_of``, from orders up to then.

    ``daily`` has customer, day, orders and revenue. Customers are grouped by how many
    orders they placed in the last ``RECENT`` days and how long ago the last one was. What a group spent in
    the latest full period, relative to what it had spent before that, is what its members are expected to
    spend again relative to their own past. Small groups lean on the average of all.
    """
    known = daily.where(F.col("day") <= as_of)
    then, past = _history(known, F.date_sub(as_of, HORIZON)), _history(known, as_of)
    later = known.where(F.col("day") > F.date_sub(as_of, HORIZON)).groupBy("customer_id").agg(F.sum("revenue").alias("later"))
    groups = then.join(later, "customer_id", "left").groupBy("orders_group", "age_group").agg(
        F.sum(F.coalesce("later", F.lit(0))).cast("double").alias("later"), F.sum("base").alias("base"), F.count("*").alias("members")
    )
    total = groups.agg(F.sum("later").alias("all_later"), F.sum("base").alias("all_base"), F.sum("members").alias("all_members"))
    overall = F.coalesce(F.try_divide("all_later", "all_base"), F.lit(HORIZON / RECENT))
    weight = 20 * F.col("all_base") / F.col("all_members")
    # Groups are few, whatever the number of customers.
    rates = groups.join(F.broadcast(total), F.lit(True)).select(
        "orders_group", "age_group", ((F.col("later") + weight * overall) / (F.col("base") + weight)).alias("rate")
    )
    return (
        past.join(F.broadcast(rates), ["orders_group", "age_group"], "left")
        .join(F.broadcast(total.select(overall.alias("overall"))), F.lit(True))
        .select("customer_id", (F.col("base") * F.coalesce("rate", "overall")).alias("expected"))
    )


def _history(daily: DataFrame, as_of: Column) -> DataFrame:
    """Per customer with an order by ``as_of``: recent spending, and the group by recent orders and by days since the last.

    Spending counts orders at the customer's usual value, which leans on that of all customers until
    there are many orders to judge by, and one order more than there was, so that it is never nothing.
    """
    recent = F.col("day") > F.date_sub(as_of, RECENT)
    per_customer = daily.where(F.col("day") <= as_of).groupBy("customer_id").agg(
        F.coalesce(F.sum(F.when(recent, F.col("orders"))), F.lit(0)).alias("recent_orders"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.date_diff(as_of, F.max("day")).alias("age"),
    )
    usual = per_customer.agg((F.sum("revenue") / F.sum("orders")).alias("usual"))
    value = (F.col("revenue") + 20 * F.col("usual")) / (F.col("orders") + 20)
    return per_customer.join(F.broadcast(usual), F.lit(True)).select(
        "customer_id",
        ((F.col("recent_orders") + 1) * F.greatest(value, F.lit(0))).alias("base"),
        F.floor(F.log2(F.col("recent_orders") + 1)).alias("orders_group"),
        F.floor(F.log2(1 + F.col("age") / 15)).alias("age_group"),
    )


def customer_revenue_forecast(daily: DataFrame) -> DataFrame:
    """What each customer is expected to spend in the next 90 days, and how well that worked for the last 90.

    ``daily`` has customer, day, orders and revenue, and should be stored, as it is read
    several times. ``holdout_expected`` comes from the same model with orders up to 90 days
    before the last; it is NULL for customers without one. ``holdout_actual`` is what they
    then spent.
    """
    last = daily.agg(F.max("day")).first()[0]
    end = F.lit(last).cast("date")
    cutoff = F.date_sub(end, HORIZON)
    actual = daily.groupBy("customer_id").agg(F.coalesce(F.sum(F.when(F.col("day") > cutoff, F.col("revenue"))), F.lit(0)).cast(SUM).alias("holdout_actual"))
    return (
        revenue_forecast(daily, end)
        .withColumnRenamed("expected", "expected_revenue")
        .join(revenue_forecast(daily, cutoff).withColumnRenamed("expected", "holdout_expected"), "customer_id", "left")
        .join(actual, "customer_id")
    )
