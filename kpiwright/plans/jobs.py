"""Jobs that write the warehouse: loads, upserts, refreshes, erasure, clustering.

Every job writes through a :class:`~kpiwright.sources.store.TableStore`, so a
table is replaced by writing a new version and switching to it only when it
is complete; a job stopped half-way leaves the previous tables readable, and
running it again is safe. Each job returns a small DataFrame describing what
it did (or the table it wrote, read back from the store).

Jobs take the feeds folder and a store folder. When the store folder is not
given, a fresh folder under the session's shared directory is used (see
:func:`kpiwright.session.run_dir`).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from kpiwright.functions.columns import month_of
from kpiwright.functions.tasks import deal, tasks_for
from kpiwright.operators import cohorts, conform, kpis, quality
from kpiwright.operators.deliveries import (
    LINE_FEED,
    ORDER_FEED,
    SPEND_FEED,
    accepted_rows,
    apply_lines,
    apply_orders,
    apply_spend,
    delivery_report,
    line_delivery_status,
    order_delivery_status,
    rejected_rows,
    spend_delivery_status,
)
from kpiwright.plans import reports
from kpiwright.plans.model import Warehouse
from kpiwright.session import run_dir
from kpiwright.sources.feeds import Feeds, read_feed
from kpiwright.sources.generate import SAMPLE_FEEDS, generate_like, write_feeds
from kpiwright.sources.store import Staged, TableStore

ORDER_COLUMNS = ["order_id", "customer_id", "order_ts", "gross", "discount", "net"]
LINE_COLUMNS = ["order_id", "product_id", "qty", "price", "line_amount"]
SPEND_COLUMNS = ["day", "channel_id", "spend"]

LOAD_REPORT_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("rows", LongType()),
        StructField("status", StringType()),
        StructField("error", StringType()),
    ]
)
ERASE_REPORT_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("rows_before", LongType()),
        StructField("rows_deleted", LongType()),
        StructField("rows_after", LongType()),
    ]
)


def _store(spark: SparkSession, store_root: str | None, job: str) -> TableStore:
    return TableStore(spark, store_root or run_dir(spark, job))


# -------------------------------------------------------------------- dimensions


def write_channel_dimension(store: TableStore, spend_feed: DataFrame) -> int:
    """Write dim_channel, keeping the ids of an existing dimension."""
    existing = store.read("dim_channel") if store.exists("dim_channel") else None
    return store.replace("dim_channel", conform.channel_dimension(spend_feed, existing), unique_key=["channel_name"])


def load_dimensions(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Write dim_customer (emails hashed, raw emails never stored) and dim_channel."""
    store = _store(spark, store_root, "load_dimensions")
    feeds = Feeds(spark, root)
    store.replace("dim_customer", conform.dim_customer(feeds.customers), unique_key=["customer_id"])
    write_channel_dimension(store, feeds.spend)
    return store.read("dim_customer")


def channel_dimension(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Write dim_channel (extending any existing one) and return it."""
    store = _store(spark, store_root, "channel_dimension")
    write_channel_dimension(store, Feeds(spark, root).spend)
    return store.read("dim_channel")


def load_products(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Write dim_product inferred from the products sold on order lines."""
    store = _store(spark, store_root, "load_products")
    store.replace("dim_product", conform.dim_product_from_lines(Feeds(spark, root).lines), unique_key=["product_id"])
    return store.read("dim_product")


def backfill_email_hash(spark: SparkSession, root: str, store_root: str | None = None,
                        salt: str = "dw-salt") -> DataFrame:
    """Rewrite dim_customer with placeholder digests for missing email hashes."""
    store = _store(spark, store_root, "backfill_email_hash")
    if not store.exists("dim_customer"):
        store.replace("dim_customer", conform.dim_customer(Feeds(spark, root).customers), unique_key=["customer_id"])
    store.replace("dim_customer", conform.backfill_email_hash(store.read("dim_customer"), salt),
                  unique_key=["customer_id"])
    return store.read("dim_customer")


# ------------------------------------------------------------------------- facts


@dataclass(frozen=True)
class StagedLoad:
    """Fact tables and delivery verdicts written but not yet published."""

    staged: list[Staged]
    order_status: DataFrame
    line_status: DataFrame
    spend_status: DataFrame
    orders: DataFrame

    def report(self) -> DataFrame:
        return delivery_report(self.order_status, self.line_status, self.spend_status)


def delivery_bucket() -> Column:
    """The bucket of quarantined rows: the month of their delivery, whose number is yyyymmdd."""
    return F.expr("batch_id div 100")


def order_bucket(spark: SparkSession) -> Column:
    """The bucket of an order and its lines: a range of order ids.

    Shops number their orders as they come in, so one day's deliveries touch few
    buckets. The session setting ``kpiwright.orders.per.bucket`` sets the size; keep
    it for as long as a store is in use.
    """
    return F.expr(f"order_id div {int(spark.conf.get('kpiwright.orders.per.bucket', '1000000'))}")


def _buckets_of(rows: DataFrame) -> list[int]:
    """The buckets that ``rows`` of orders or lines fall into; few, as each holds many orders."""
    return [r[0] for r in rows.select(order_bucket(rows.sparkSession)).distinct().collect()]


def stored_orders(store: TableStore, rows: DataFrame) -> DataFrame | None:
    """The stored orders in the buckets of ``rows``, or None before the first load."""
    return store.read("fact_orders", _buckets_of(rows)) if store.exists("fact_orders") else None


def stage_fact_load(store: TableStore, orders: DataFrame, lines: DataFrame, spend: DataFrame,
                    customers: DataFrame, channels: DataFrame, merge: bool = False,
                    feeds: tuple[str, ...] = (ORDER_FEED, LINE_FEED, SPEND_FEED)) -> StagedLoad:
    """Apply deliveries step by step, writing each step once and reading it back.

    Order verdicts, then orders, then line verdicts (which need the loaded
    orders), then lines, then spend. Each written step cuts the lineage, so
    no verdict is recomputed for later steps; nothing is published until
    :meth:`TableStore.commit` is called on ``staged``. Feeds not listed in
    ``feeds`` are left as they are (their verdicts are empty).

    With ``merge``, the deliveries are applied to the stored facts, of which only
    the buckets with a delivered order are read and written.
    """
    spark = store.spark
    staged: list[Staged] = []
    bucket = order_bucket(spark)

    def stage(name: str, df: DataFrame) -> DataFrame:
        st = store.stage(name, df)
        staged.append(st)
        return spark.read.parquet(st.path)

    def stage_facts(name: str, deliveries: DataFrame, status: DataFrame, apply) -> Staged:
        touched = state = None
        if merge and store.exists(name):
            touched = _buckets_of(accepted_rows(deliveries, status))
            state = store.read(name, touched)
        staged.append(store.stage_buckets(name, apply(deliveries, status, state), bucket, touched))
        return staged[-1]

    def no_verdicts() -> DataFrame:
        return spark.createDataFrame([], "batch_id bigint, rows bigint, rejected boolean")

    order_status = stage("order_deliveries", order_delivery_status(orders, customers))
    fact_orders = stage_facts("fact_orders", orders, order_status, apply_orders)
    line_status = spend_status = no_verdicts()
    order_loads = store.read_staged(fact_orders, _buckets_of(lines) if merge else None)
    if LINE_FEED in feeds:
        line_status = stage("line_deliveries", line_delivery_status(lines, order_loads, tasks_for(lines, order_loads)))
        stage_facts("fact_order_items", lines, line_status, apply_lines)
    if SPEND_FEED in feeds:
        spend_status = stage("spend_deliveries", spend_delivery_status(spend))
        stored = merge and store.exists("fact_marketing_spend")
        state = store.read("fact_marketing_spend").select("day", "channel_name", "spend", "batch_id") if stored else None
        with_ids = apply_spend(spend, spend_status, state).join(channels.select("channel_id", "channel_name"),
                                                                "channel_name", "left")
        stage("fact_marketing_spend", with_ids.select("day", "channel_id", "spend", "channel_name", "batch_id"))
    return StagedLoad(staged, order_status, line_status, spend_status, order_loads)


def write_quarantine(store: TableStore, load: StagedLoad, orders: DataFrame, lines: DataFrame, spend: DataFrame,
                     customers: DataFrame) -> int:
    """Keep every raw row of each rejected delivery, one copy per delivery across runs."""
    rows = (
        rejected_rows(ORDER_FEED, orders, load.order_status, customers=customers)
        .unionByName(rejected_rows(LINE_FEED, lines, load.line_status, order_loads=load.orders, tasks=tasks_for(lines, load.orders)))
        .unionByName(rejected_rows(SPEND_FEED, spend, load.spend_status))
    )
    return store.append_replacing("quarantine", rows, ["feed", "batch_id"], load.report(), delivery_bucket())


def load_and_publish(store: TableStore, orders: DataFrame, lines: DataFrame, spend: DataFrame,
                     customers: DataFrame, channels: DataFrame, merge: bool = False,
                     feeds: tuple[str, ...] = (ORDER_FEED, LINE_FEED, SPEND_FEED)) -> StagedLoad:
    """Stage the facts, publish them together, then quarantine rejects and log the deliveries.

    The log comes last, so a delivery that it lists is done with.
    """
    load = stage_fact_load(store, orders, lines, spend, customers, channels, merge, feeds)
    store.commit(*load.staged)
    write_quarantine(store, load, orders, lines, spend, customers)
    store.append_replacing("delivery_log", load.report(), ["feed", "batch_id"])
    return load


def _channels(store: TableStore, spend_feed: DataFrame) -> DataFrame:
    write_channel_dimension(store, spend_feed)
    return store.read("dim_channel")


def _load_all(store: TableStore, feeds: Feeds) -> StagedLoad:
    channels = _channels(store, feeds.spend)
    return load_and_publish(store, feeds.orders, feeds.lines, feeds.spend, feeds.customers, channels)


def load_facts(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Empty and reload the three facts from all deliveries; report each delivery's fate."""
    store = _store(spark, store_root, "load_facts")
    load = _load_all(store, Feeds(spark, root))
    return load.report()


def upsert_fact_batches(spark: SparkSession, root: str, store_root: str | None = None,
                        cutoff: int = 20230630) -> DataFrame:
    """Load deliveries up to ``cutoff``, then merge the later ones into the stored facts.

    The merge applies the newer deliveries to the stored facts by the same
    all-or-nothing rules, last delivery winning per key. It writes the buckets of
    delivered orders only; the result equals a full reload.
    """
    store = _store(spark, store_root, "upsert_fact_batches")
    feeds = Feeds(spark, root)
    channels = _channels(store, feeds.spend)
    upto = F.col("batch_id") <= cutoff
    if not store.exists("fact_orders"):
        load_and_publish(store, feeds.orders.where(upto), feeds.lines.where(upto), feeds.spend.where(upto),
                         feeds.customers, channels)
    load_and_publish(store, feeds.orders.where(~upto), feeds.lines.where(~upto), feeds.spend.where(~upto),
                     feeds.customers, channels, merge=True)
    return store.read("fact_orders").select(*ORDER_COLUMNS)


def erase_customer_orders(spark: SparkSession, root: str, store_root: str | None = None,
                          customer_ids: tuple[int, ...] = (17,)) -> DataFrame:
    """Delete all orders of the given customers, with their lines, and report counts.

    Loads the facts first when the store has none. Only the buckets that hold
    an order of theirs are written anew. A second run deletes nothing; spend is
    untouched.
    """
    store = _store(spark, store_root, "erase_customer_orders")
    if not store.exists("fact_orders"):
        _load_all(store, Feeds(spark, root))
    ids = F.broadcast(spark.createDataFrame([(int(i),) for i in customer_ids], "customer_id bigint"))
    before = {name: store.rows(name) for name in ("fact_orders", "fact_order_items")}
    touched = _buckets_of(store.read("fact_orders").join(ids, "customer_id", "left_semi"))
    orders, lines = store.read("fact_orders", touched), store.read("fact_order_items", touched)
    doomed = orders.join(ids, "customer_id", "left_semi").select("order_id")
    bucket = order_bucket(spark)
    staged = [
        store.stage_buckets("fact_orders", orders.join(ids, "customer_id", "left_anti"), bucket, touched),
        store.stage_buckets("fact_order_items", lines.join(doomed, "order_id", "left_anti"), bucket, touched),
    ]
    store.commit(*staged)
    rows = [(st.name, before[st.name], before[st.name] - st.rows, st.rows) for st in staged]
    return spark.createDataFrame(rows, ERASE_REPORT_SCHEMA)


def write_clustered_facts(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Store the facts laid out for fast access, in place of database indexes.

    Orders: one folder per order month, range-partitioned and sorted by
    customer and time within it, so a month filter prunes folders and a
    customer filter skips row groups by min/max statistics. Lines: ranged and
    sorted by product (with order id as a tie-breaker, so a best-selling
    product spreads over several files). Spend: sorted by day and channel.
    """
    store = _store(spark, store_root, "write_clustered_facts")
    f = Feeds(spark, root)
    load = stage_fact_load(store, f.orders, f.lines, f.spend, f.customers, _channels(store, f.spend))
    written = {st.name: store.read_staged(st) for st in load.staged}
    orders, lines = written["fact_orders"].withColumn("order_month", month_of("order_ts")), written["fact_order_items"]
    orders = deal(orders, tasks_for(orders), "order_month", "customer_id", "order_ts", ranges=True).sortWithinPartitions(
        "order_month", "customer_id", "order_ts"
    )
    lines = deal(lines, tasks_for(lines), "product_id", "order_id", ranges=True).sortWithinPartitions("product_id", "order_id")
    spend = written["fact_marketing_spend"].repartitionByRange("day", "channel_id").sortWithinPartitions(
        "day", "channel_id"
    )
    staged = [
        store.stage("fact_orders", orders, partition_by=["order_month"]),
        store.stage("fact_order_items", lines),
        store.stage("fact_marketing_spend", spend),
    ]
    # Only the clustered copies are published; the staged load stays unpublished.
    store.commit(*staged)
    return store.read("fact_orders").select(*ORDER_COLUMNS)


def load_warehouse(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Build the whole star schema from the raw feeds; report rows and status per table.

    Dimensions are written before facts. A failure in one table is reported
    and does not stop the others; a rejected delivery is not a failure.
    Running it again leaves identical tables (channel ids are kept).
    """
    store = _store(spark, store_root, "load_warehouse")
    w = Warehouse(spark, root)
    report: list[tuple[str, int, str, str | None]] = []

    def attempt(names: list[str], action) -> None:
        try:
            action()
            report.extend((n, store.rows(n), "ok", None) for n in names)
        except Exception as exc:  # one table's failure must not stop the others
            message = f"{type(exc).__name__}: {exc}"
            report.extend((n, store.rows(n), "failed", message) for n in names)

    attempt(["dim_date"], lambda: store.replace("dim_date", w.calendar()))
    attempt(["dim_customer"], lambda: store.replace("dim_customer", w.customers))
    attempt(["dim_channel"], lambda: write_channel_dimension(store, w.feeds.spend))
    attempt(["dim_product"], lambda: store.replace("dim_product", w.products))

    def facts() -> None:
        f = w.feeds
        channels = store.read("dim_channel") if store.exists("dim_channel") else w.channels
        load_and_publish(store, f.orders, f.lines, f.spend, f.customers, channels)

    attempt(["fact_orders", "fact_order_items", "fact_marketing_spend"], facts)
    return spark.createDataFrame(report, LOAD_REPORT_SCHEMA)


def rejected_delivery_rows(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Write the quarantine of rejected deliveries (with the verdicts) and return it.

    Only the delivery verdicts are written besides the quarantine; the facts
    themselves are not needed for it.
    """
    store = _store(spark, store_root, "rejected_delivery_rows")
    f = Feeds(spark, root)
    staged = []

    def stage(name: str, df: DataFrame) -> DataFrame:
        st = store.stage(name, df)
        staged.append(st)
        return spark.read.parquet(st.path)

    order_status = stage("order_deliveries", order_delivery_status(f.orders, f.customers))
    order_loads = apply_orders(f.orders, order_status)
    line_status = stage("line_deliveries", line_delivery_status(f.lines, order_loads))
    spend_status = stage("spend_deliveries", spend_delivery_status(f.spend))
    store.commit(*staged)
    rows = (
        rejected_rows(ORDER_FEED, f.orders, order_status, customers=f.customers)
        .unionByName(rejected_rows(LINE_FEED, f.lines, line_status, order_loads=order_loads))
        .unionByName(rejected_rows(SPEND_FEED, f.spend, spend_status))
    )
    processed = [s.select(F.lit(feed).alias("feed"), "batch_id") for feed, s in
                 ((ORDER_FEED, order_status), (LINE_FEED, line_status), (SPEND_FEED, spend_status))]
    store.append_replacing("quarantine", rows, ["feed", "batch_id"], reduce(DataFrame.unionByName, processed),
                           delivery_bucket())
    return store.read("quarantine")


# --------------------------------------------------------------------- summaries


def _refresh(spark: SparkSession, store_root: str | None, job: str, name: str, df: DataFrame,
             key: list[str]) -> DataFrame:
    store = _store(spark, store_root, job)
    store.replace(name, df, unique_key=key)
    return store.read(name)


def refresh_kpi_cac_summary(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Recompute and store kpi_cac_summary (daily KPIs with new-customer CAC)."""
    w = Warehouse(spark, root)
    return _refresh(spark, store_root, "refresh_kpi_cac_summary", "kpi_cac_summary",
                    kpis.kpi_cac_daily(w.orders, w.spend), ["day"])


def refresh_daily_summary(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Recompute and store daily_summary, the dashboard's and forecasts' daily table."""
    w = Warehouse(spark, root)
    return _refresh(spark, store_root, "refresh_daily_summary", "daily_summary",
                    kpis.daily_summary(w.orders, w.spend, tasks=tasks_for(w.feeds.orders)), ["day"])


def refresh_cohort_summary(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Recompute and store cohort_summary (retention cells with cohort LTV)."""
    w = Warehouse(spark, root)
    return _refresh(spark, store_root, "refresh_cohort_summary", "cohort_summary",
                    cohorts.cohort_summary(w.orders), ["cohort_month", "m_offset"])


# ----------------------------------------------------------------------- quality


def quality_report(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Run every check, keep its violating rows and write the report table.

    Each check's findings are written once; the report counts the written
    rows, so no check is computed twice.
    """
    return write_quality_report(_store(spark, store_root, "quality_report"), Warehouse(spark, root))


def write_quality_report(store: TableStore, w: Warehouse) -> DataFrame:
    """Store each check's violating rows of ``w``, then the report."""
    findings = reports.quality_findings(w)
    rows = [(name, store.replace(f"dq_{name}", findings[name])) for name in quality.QUALITY_CHECKS]
    report = store.spark.createDataFrame(rows, "check_name string, violations bigint")
    store.replace("quality_report", report, unique_key=["check_name"])
    return store.read("quality_report")


# -------------------------------------------------------------------- generation


def generate_sample_feeds(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write five synthetic feeds sized like those under ``root``; report each feed's rows and folder.

    The folder can be loaded like real deliveries, for example by :func:`load_warehouse`.
    """
    out_root = out_root or run_dir(spark, "sample_feeds")
    write_feeds(generate_like(spark, root), out_root)
    rows = [(name, read_feed(spark, out_root, name).count(), out_root) for name in SAMPLE_FEEDS]
    return spark.createDataFrame(rows, "feed string, rows bigint, folder string")
