"""Reports over the warehouse, each a function of (spark, feeds folder).

Every function reads the raw feeds under ``root``, derives the current facts
and returns a lazy DataFrame; nothing is collected to the driver. Given
``store_root`` (where a load job published the facts), reports that need the
current facts read them from there instead of re-applying the deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwright.functions.tasks import tasks_for
from kpiwright.operators import cohorts, conform, customers, insights, kpis, quality, sales, visits
from kpiwright.operators.deliveries import LINE_FEED, ORDER_FEED, SPEND_FEED, accepted_rows, order_delivery_status, rejected_rows
from kpiwright.plans.model import Warehouse
from kpiwright.session import stored

# ------------------------------------------------------------------ dimensions


def customer_dimension(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return Warehouse(spark, root, store_root).customers


def channel_dimension(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return Warehouse(spark, root, store_root).channels


def product_dimension(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return Warehouse(spark, root, store_root).products


def customers_inserted_after(spark: SparkSession, root: str, split: str = "2023-01-01") -> DataFrame:
    """Dimension of customers exported before ``split``, then the later batch inserted.

    Existing customers keep their row even if the batch has newer versions.
    """
    feed = Warehouse(spark, root).feeds.customers
    cut = F.lit(split).cast("timestamp_ntz")
    target = conform.dim_customer(feed.where(F.col("updated_at") < cut))
    return conform.insert_missing_customers(target, feed.where(F.col("updated_at") >= cut))


def customers_with_backfilled_hash(spark: SparkSession, root: str, salt: str = "dw-salt") -> DataFrame:
    return conform.backfill_email_hash(Warehouse(spark, root).customers, salt)


# ----------------------------------------------------------------------- facts


def current_orders(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return Warehouse(spark, root, store_root).orders


def current_order_lines(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return Warehouse(spark, root, store_root).lines


def current_spend(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Current spend with the channel id of each name."""
    w = Warehouse(spark, root, store_root)
    return w.spend.join(w.channels, "channel_name").select("day", "channel_id", "channel_name", "spend")


def delivery_report(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Fate of every delivery of the three fact feeds: rows and loaded/rejected."""
    return Warehouse(spark, root, store_root).load.report()


def rejected_delivery_rows(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Every raw row of a rejected delivery with the rules it breaks."""
    w = Warehouse(spark, root, store_root)
    load, f = w.load, w.feeds
    parts = [
        rejected_rows(ORDER_FEED, f.orders, load.orders.status, customers=f.customers),
        rejected_rows(LINE_FEED, f.lines, load.lines.status, order_loads=load.orders.current),
        rejected_rows(SPEND_FEED, f.spend, load.spend.status),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ------------------------------------------------------------------------ KPIs


def kpi_daily(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    w = Warehouse(spark, root, store_root)
    return kpis.kpi_daily(w.orders, tasks_for(w.feeds.orders))


def kpi_daily_by_country(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    w = Warehouse(spark, root, store_root)
    return kpis.kpi_daily_by(w.orders, w.customers, "country")


def approx_kpi_daily(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return kpis.approx_kpi_daily(Warehouse(spark, root, store_root).orders)


def cac_new_customers(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    w = Warehouse(spark, root, store_root)
    return kpis.cac_new_customers(w.orders, w.spend)


def cac_new_customers_as_written(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    w = Warehouse(spark, root, store_root)
    return kpis.cac_new_customers(w.orders, w.spend, as_written=True)


def cac_active_customers(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    w = Warehouse(spark, root, store_root)
    return kpis.cac_active_customers(w.orders, w.spend)


def cac_active_customers_as_written(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    w = Warehouse(spark, root, store_root)
    return kpis.cac_active_customers(w.orders, w.spend, as_written=True)


def kpi_cac_daily(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    w = Warehouse(spark, root, store_root)
    return kpis.kpi_cac_daily(w.orders, w.spend)


def daily_summary(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    w = Warehouse(spark, root, store_root)
    return kpis.daily_summary(w.orders, w.spend, tasks=tasks_for(w.feeds.orders))


def monthly_kpis(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    w = Warehouse(spark, root, store_root)
    return kpis.monthly_kpis(w.orders, w.spend)


def new_vs_returning_daily(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return kpis.new_vs_returning_daily(Warehouse(spark, root, store_root).orders)


def acquisition_payback_monthly(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    w = Warehouse(spark, root, store_root)
    return kpis.acquisition_payback_monthly(w.orders, w.spend)


def roi_daily(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    w = Warehouse(spark, root, store_root)
    return kpis.roi_daily(w.orders, w.spend)


def kpi_trends(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return kpis.kpi_trends(daily_summary(spark, root, store_root))


# --------------------------------------------------------------------- cohorts


def customer_firsts(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return cohorts.customer_firsts(Warehouse(spark, root, store_root).orders)


def customer_activity(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return cohorts.customer_activity(Warehouse(spark, root, store_root).orders)


def ltv_monthly(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return cohorts.ltv_monthly(Warehouse(spark, root, store_root).orders)


def customer_ltv(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return cohorts.customer_ltv(Warehouse(spark, root, store_root).orders)


def retention_matrix(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return cohorts.retention_matrix(Warehouse(spark, root, store_root).orders)


def retention_matrix_as_written(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return cohorts.retention_matrix(Warehouse(spark, root, store_root).orders, as_written=True)


def retention_by_country(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    w = Warehouse(spark, root, store_root)
    return cohorts.retention_matrix(w.orders, by=w.customers, by_column="country")


def approx_retention_matrix(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return cohorts.approx_retention_matrix(Warehouse(spark, root, store_root).orders)


def cohort_ltv(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return cohorts.cohort_ltv(Warehouse(spark, root, store_root).orders)


def cohort_ltv_by_country(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    w = Warehouse(spark, root, store_root)
    return cohorts.cohort_ltv(w.orders, by=w.customers, by_column="country")


def ltv_curve(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return cohorts.ltv_curve(Warehouse(spark, root, store_root).orders)


def repeat_purchase_by_cohort(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return cohorts.repeat_purchase_by_cohort(Warehouse(spark, root, store_root).orders)


def cohort_summary(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return cohorts.cohort_summary(Warehouse(spark, root, store_root).orders)


def cohort_summary_as_written(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return cohorts.cohort_summary(Warehouse(spark, root, store_root).orders, as_written=True)


# ----------------------------------------------------------------------- sales


def category_revenue_daily(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    w = Warehouse(spark, root, store_root)
    return sales.category_revenue_daily(w.lines, w.orders, w.feeds.products)


def product_monthly_sales(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    w = Warehouse(spark, root, store_root)
    return sales.product_monthly_sales(w.lines, w.orders)


def top_products_monthly(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return sales.top_products_monthly(product_monthly_sales(spark, root, store_root))


def order_value_quantiles_monthly(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return insights.order_value_quantiles_monthly(Warehouse(spark, root, store_root).orders)


# --------------------------------------------------------------------- quality


def check_order_totals(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    w = Warehouse(spark, root, store_root)
    return quality.check_order_totals(w.orders, w.lines)


def check_orphan_orders(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    f = Warehouse(spark, root, store_root).feeds
    return quality.check_orphan_orders(f.orders, f.customers)


def check_orphan_lines(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    f = Warehouse(spark, root, store_root).feeds
    return quality.check_orphan_lines(f.lines, f.products)


def check_negative_orders(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return quality.check_negative_orders(Warehouse(spark, root, store_root).feeds.orders)


def check_negative_spend(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return quality.check_negative_spend(Warehouse(spark, root, store_root).feeds.spend)


def check_row_rules(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    f = Warehouse(spark, root, store_root).feeds
    return quality.check_row_rules(f.orders, f.lines, f.spend)


def check_unique_keys(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    f = Warehouse(spark, root, store_root).feeds
    return quality.check_unique_keys(f.orders, f.lines, f.spend)


def check_foreign_keys(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    w = Warehouse(spark, root, store_root)
    f = w.feeds
    return quality.check_foreign_keys(f.orders, f.lines, f.spend, f.customers, f.products, w.channels)


def quality_findings(w: Warehouse) -> dict[str, DataFrame]:
    """The violating rows of every check, by check name."""
    f = w.feeds
    return {
        "order_totals": quality.check_order_totals(w.orders, w.lines),
        "orphan_orders": quality.check_orphan_orders(f.orders, f.customers),
        "orphan_lines": quality.check_orphan_lines(f.lines, f.products),
        "negative_orders": quality.check_negative_orders(f.orders),
        "negative_spend": quality.check_negative_spend(f.spend),
        "row_rules": quality.check_row_rules(f.orders, f.lines, f.spend),
        "unique_keys": quality.check_unique_keys(f.orders, f.lines, f.spend),
        "foreign_keys": quality.check_foreign_keys(f.orders, f.lines, f.spend, f.customers, f.products, w.channels),
    }


def quality_report(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return quality.quality_report(quality_findings(Warehouse(spark, root, store_root)))


# -------------------------------------------------------------------- insights


def conversion_daily(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return insights.conversion_daily(Warehouse(spark, root, store_root).feeds.events)


def channel_comparison(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return insights.channel_comparison(Warehouse(spark, root, store_root).spend)


def late_arrivals_daily(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return insights.late_arrivals_daily(Warehouse(spark, root, store_root).feeds.orders)



# --------------------------------------------------------------- visits, customers


def channel_returns_monthly(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    w = Warehouse(spark, root, store_root)
    return visits.channel_returns_monthly(w.orders, w.spend, w.feeds.visits)


def shop_conversion_daily(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    w = Warehouse(spark, root, store_root)
    return visits.shop_conversion_daily(w.orders, w.feeds.visits)


def customer_rfm_scores(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    measures = customers.customer_measures(Warehouse(spark, root, store_root).orders)
    return customers.rfm_scores(stored(measures, "customer_measures"))


def customer_revenue_forecast(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    daily = kpis.daily_customer_rollup(Warehouse(spark, root, store_root).orders).select("customer_id", "day", "orders", "revenue")
    return customers.customer_revenue_forecast(stored(daily, "customer_days"))


def revenue_bridge_monthly(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return customers.revenue_bridge_monthly(Warehouse(spark, root, store_root).orders)


def kpi_cube_monthly(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    w = Warehouse(spark, root, store_root)
    return sales.kpi_cube_monthly(w.lines, w.orders, w.customers, w.feeds.products, tasks_for(w.feeds.lines))


def products_bought_together(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    w = Warehouse(spark, root, store_root)
    return sales.products_bought_together(w.lines, tasks=tasks_for(w.feeds.lines))


def restated_revenue_daily(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of each day as it was known 1, 7 and 30 days later, from the history of deliveries."""
    f = Warehouse(spark, root).feeds
    return kpis.restated_revenue_daily(accepted_rows(f.orders, order_delivery_status(f.orders, f.customers)))


def delivery_fate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Rows received, loaded and quarantined per feed and delivery; the day is NULL if the number is no date."""
    received, loaded = F.col("rows"), F.col("status") == "loaded"
    return delivery_report(spark, root).select(
        "feed",
        "batch_id",
        F.try_to_date(F.col("batch_id").cast("string"), "yyyyMMdd").alias("delivery_day"),
        received.alias("rows_received"),
        F.when(loaded, received).otherwise(0).alias("rows_loaded"),
        F.when(loaded, 0).otherwise(received).alias("rows_quarantined"),
    )
