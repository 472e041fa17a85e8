"""The scheduled daily job: take in new deliveries, then bring every stored report up to date."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwright.functions.tasks import tasks_for
from kpiwright.operators import cohorts, kpis
from kpiwright.operators.deliveries import LINE_FEED, ORDER_FEED, SPEND_FEED
from kpiwright.plans.forecasts import write_revenue_forecast
from kpiwright.plans.jobs import load_and_publish, write_channel_dimension, write_quality_report
from kpiwright.plans.model import Warehouse
from kpiwright.sources.store import TableStore

FACTS = ("fact_orders", "fact_order_items", "fact_marketing_spend")
REPORTS = ("daily_summary", "cohort_summary", "quality_report", "forecast_daily")
REFRESH_REPORT = "table_name string, rows_before bigint, rows_after bigint, error string"
log = logging.getLogger(__name__)


def take_in_new_deliveries(store: TableStore, w: Warehouse) -> bool:
    """Merge the deliveries that the store's log does not list yet; False if there are none.

    A run that stopped half-way left its deliveries out of the log, so the next one takes them in again,
    which changes nothing that was done.
    """
    feeds = {ORDER_FEED: w.feeds.orders, LINE_FEED: w.feeds.lines, SPEND_FEED: w.feeds.spend}
    if store.exists("delivery_log"):
        # One row per delivery and feed.
        done = F.broadcast(store.read("delivery_log").select("feed", "batch_id"))
        feeds = {name: rows.join(done.where(F.col("feed") == name), "batch_id", "left_anti").select(*rows.columns) for name, rows in feeds.items()}
    if all(rows.isEmpty() for rows in feeds.values()):
        return False
    write_channel_dimension(store, w.feeds.spend)
    load_and_publish(store, *feeds.values(), w.feeds.customers, store.read("dim_channel"), merge=True)
    return True


def nightly_refresh(spark: SparkSession, root: str, store_root: str, upto: int | None = None) -> DataFrame:
    """Take in all new deliveries (those numbered ``upto`` or less), then rewrite the stored reports from the facts.

    One row per table with its rows before and after. If a report fails, its old table
    stays, ``error`` says why and the others go on; the next run tries again. A failed load
    raises, since every report would show old facts. Each table switches to its new version only once that is
    complete, so a run can stop anywhere and be repeated.
    """
    store = TableStore(spark, store_root)
    before = {name: store.rows(name) for name in (*FACTS, *REPORTS)}
    take_in_new_deliveries(store, Warehouse(spark, root, upto=upto))
    w = Warehouse(spark, root, store_root, upto)
    updates = {
        "daily_summary": lambda: store.replace("daily_summary", kpis.daily_summary(w.orders, w.spend, tasks=tasks_for(w.orders)), unique_key=["day"]),
        "cohort_summary": lambda: store.replace("cohort_summary", cohorts.cohort_summary(w.orders), unique_key=["cohort_month", "m_offset"]),
        "quality_report": lambda: write_quality_report(store, w),
        "forecast_daily": lambda: write_revenue_forecast(w.orders, store),
    }
    errors: dict[str, str] = {}
    for name in REPORTS:
        try:
            updates[name]()
        except Exception as exc:  # the other reports must not wait for this one
            log.exception("%s keeps its old version", name)
            errors[name] = f"{type(exc).__name__}: {exc}"
    return spark.createDataFrame([(name, rows, store.rows(name), errors.get(name)) for name, rows in before.items()], REFRESH_REPORT)
