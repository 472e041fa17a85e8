"""The warehouse model: current facts and dimensions derived from the raw feeds.

A :class:`Warehouse` is a set of lazy DataFrames. Nothing runs until a report
built from it is written or collected, so each report is one Catalyst plan
from the feed scans to its result.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kpiwright.operators import conform
from kpiwright.operators.deliveries import FactLoad, current_lines, current_orders, current_spend, load_fact_feeds
from kpiwright.sources.feeds import Feeds


class Warehouse:
    """Star schema over the feeds found under ``root``.

    With ``store_root`` (a store that a load job has published facts to), the
    facts are read from there instead of being rebuilt from the deliveries:
    the production pattern is one load per delivery day and any number of
    reports over the published facts. ``upto`` leaves out later deliveries.
    """

    def __init__(self, spark: SparkSession, root: str, store_root: str | None = None, upto: int | None = None):
        self.spark = spark
        self.feeds = Feeds(spark, root, upto)
        self.store_root = store_root

    @cached_property
    def load(self) -> FactLoad:
        """All deliveries applied, all-or-nothing each, in delivery order."""
        f = self.feeds
        return load_fact_feeds(f.orders, f.lines, f.spend, f.customers)

    def _stored(self, name: str) -> DataFrame | None:
        if not self.store_root:
            return None
        from kpiwright.sources.store import TableStore

        return TableStore(self.spark, self.store_root).read(name)

    @property
    def orders(self) -> DataFrame:
        """Current order facts: one row per order, net = gross - discount."""
        stored = self._stored("fact_orders")
        return current_orders(stored if stored is not None else self.load.orders.current)

    @property
    def lines(self) -> DataFrame:
        """Current order-line facts: one row per (order_id, product_id)."""
        stored = self._stored("fact_order_items")
        return current_lines(stored if stored is not None else self.load.lines.current)

    @property
    def spend(self) -> DataFrame:
        """Current spend facts: one row per (day, channel_name)."""
        stored = self._stored("fact_marketing_spend")
        return current_spend(stored if stored is not None else self.load.spend.current)

    @property
    def customers(self) -> DataFrame:
        """Customer dimension (latest version of each customer, email hashed)."""
        return conform.dim_customer(self.feeds.customers)

    @property
    def channels(self) -> DataFrame:
        return conform.channel_dimension(self.feeds.spend)

    @property
    def products(self) -> DataFrame:
        return conform.dim_product_from_lines(self.feeds.lines)

    def calendar(self, start: str | None = None, end: str | None = None) -> DataFrame:
        kwargs = {k: v for k, v in (("start", start), ("end", end)) if v}
        return conform.dim_date(self.spark, **kwargs)


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Expose the star schema and the main derived relations to SQL as temp views.

    Afterwards ``spark.sql("SELECT * FROM kpi_daily")`` and the like work; the
    views are lazy, so nothing is computed until a query reads them.
    """
    from kpiwright.operators import cohorts, kpis

    w = Warehouse(spark, root)
    views = {
        "dim_date": w.calendar(),
        "dim_customer": w.customers,
        "dim_channel": w.channels,
        "dim_product": w.products,
        "fact_orders": w.orders,
        "fact_order_items": w.lines,
        "fact_marketing_spend": w.spend,
        "kpi_daily": kpis.kpi_daily(w.orders),
        "cac_daily": kpis.cac_new_customers(w.orders, w.spend),
        "kpi_cac_daily": kpis.kpi_cac_daily(w.orders, w.spend),
        "daily_summary": kpis.daily_summary(w.orders, w.spend),
        "customer_firsts": cohorts.customer_firsts(w.orders),
        "customer_activity": cohorts.customer_activity(w.orders),
        "retention_matrix": cohorts.retention_matrix(w.orders),
        "ltv_cohort": cohorts.ltv_curve(w.orders),
        "cohort_summary": cohorts.cohort_summary(w.orders),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
