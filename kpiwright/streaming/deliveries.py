"""Incremental loading with Structured Streaming.

The fact feeds are read as file streams (new delivery files are picked up as
they land) and unioned into one stream, so a micro-batch holds whatever
orders, lines and spend arrived together. That can be a part of a delivery, so
the rows first go to a waiting room, a stored table. A delivery leaves it once
every feed has gone on to a later one, or at the end of the run. It is then
applied whole, by the same all-or-nothing rules as the batch load
(:mod:`kpiwright.operators.deliveries`): accepted rows replace their key when
they come from a later delivery, so applying a delivery again after a restart
changes nothing and the stream ends equal to a full reload.

Summaries are refreshed incrementally: only the days a micro-batch touches
(the day of every accepted order, the previous day of an order that moved,
and every spend day) are recomputed from the facts and swapped into the
stored table. The touched days are written down before the facts change and
crossed off after the daily tables have followed, so a restart in between
still knows the old day of an order that moved. No row is dropped for
arriving late, so no watermark is needed.
Stream progress lives in a checkpoint folder under the store, so a restart
resumes at the first file not yet committed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwright.functions.columns import day_of
from kpiwright.functions.tasks import tasks_for
from kpiwright.operators import kpis
from kpiwright.operators.deliveries import (
    FACT_FEEDS,
    LINE_FEED,
    ORDER_FEED,
    SPEND_FEED,
    broken_rules,
    record_key,
)
from kpiwright.schemas import FEEDS
from kpiwright.sources.feeds import feed_path, read_feed
from kpiwright.sources.store import TableStore

FEED_COLUMN = "_feed"
# Days that the facts may have changed on and the daily tables do not show yet.
OPEN_DAYS = "open_days"
# Rows of deliveries that may not be complete yet, with the micro-batch that brought them.
WAITING = "waiting_deliveries"
ARRIVED = "_arrived"


def delivery_stream(spark: SparkSession, root: str, feeds: Sequence[str] = FACT_FEEDS,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """One streaming DataFrame over the delivery files of ``feeds``, tagged by feed name."""
    streams = []
    for name in feeds:
        reader = spark.readStream.schema(FEEDS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # A glob lets the source watch a single file as well as a folder of files.
        streams.append(reader.parquet(feed_path(root, name) + "*").withColumn(FEED_COLUMN, F.lit(name)))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out


def _feed_rows(batch: DataFrame, feed: str) -> DataFrame:
    return batch.where(F.col(FEED_COLUMN) == feed).select(*[f.name for f in FEEDS[feed].fields])


def _touched_days(stored: DataFrame | None, new_orders: DataFrame, spend: DataFrame) -> DataFrame:
    """Days whose figures some deliveries can change (bounded by the calendar).

    Rows of deliveries that are then rejected count too: their days are
    recomputed to the same figures.
    """
    days = new_orders.select(day_of("order_ts").alias("day")).unionByName(spend.select("day"))
    if stored is not None:
        moved = stored.join(new_orders.select("order_id"), "order_id", "left_semi")
        days = days.unionByName(moved.select(day_of("order_ts").alias("day")))
    return days.where(F.col("day").isNotNull()).distinct()


def _swap_days(store: TableStore, name: str, recomputed: DataFrame, touched: DataFrame) -> None:
    """Replace the rows of the touched days in a daily table (others are kept)."""
    touched = F.broadcast(touched)
    if store.exists(name):
        kept = store.read(name).join(touched, "day", "left_anti")
        recomputed = kept.unionByName(recomputed)
    store.replace(name, recomputed, unique_key=["day"])


class DeliveryApplier:
    """The micro-batch function: collect rows, apply complete deliveries, refresh daily tables."""

    def __init__(self, spark: SparkSession, root: str, store: TableStore, feeds: Sequence[str],
                 daily_tables: Sequence[str]):
        self.spark = spark
        self.root = root
        self.store = store
        self.feeds = tuple(feeds)
        self.daily_tables = tuple(daily_tables)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        """Apply what earlier micro-batches completed, then let the new rows wait.

        A repeated micro-batch finds the room as it was or as it left it, and its own rows are replaced.
        """
        batch = batch.withColumn(ARRIVED, F.lit(epoch_id).cast("long"))
        if self.store.exists(WAITING):
            waiting = self.store.read(WAITING).where(F.col(ARRIVED) < epoch_id)
            latest = waiting.groupBy(FEED_COLUMN).agg(F.max("batch_id").alias("latest")).collect()
            if len(latest) == len(self.feeds):
                complete = F.col("batch_id") < min(r["latest"] for r in latest)
                self.apply(waiting.where(complete))
                waiting = waiting.where(~complete)
            batch = waiting.unionByName(batch)
        self.store.replace(WAITING, batch)

    def finish(self) -> None:
        """Apply all deliveries that still wait."""
        if self.store.exists(WAITING):
            waiting = self.store.read(WAITING)
            self.apply(waiting)
            self.store.replace(WAITING, waiting.limit(0))

    def apply(self, batch: DataFrame) -> None:
        from kpiwright.plans.jobs import load_and_publish, stored_orders, write_channel_dimension

        if batch.isEmpty():
            return
        spark, store = self.spark, self.store
        customers = read_feed(spark, self.root, "customer_feed")
        rows = {
            n: (_feed_rows(batch, n) if n in self.feeds else spark.createDataFrame([], FEEDS[n])) for n in FACT_FEEDS
        }
        if SPEND_FEED in self.feeds:
            write_channel_dimension(store, rows[SPEND_FEED])
            channels = store.read("dim_channel")
        else:
            channels = spark.createDataFrame([], "channel_id bigint, channel_name string")
        touched = _touched_days(stored_orders(store, rows[ORDER_FEED]), rows[ORDER_FEED], rows[SPEND_FEED])
        if store.exists(OPEN_DAYS):
            touched = touched.unionByName(store.read(OPEN_DAYS)).distinct()
        store.replace(OPEN_DAYS, touched)
        touched = store.read(OPEN_DAYS)
        load_and_publish(store, rows[ORDER_FEED], rows[LINE_FEED], rows[SPEND_FEED], customers, channels, merge=True,
                         feeds=self.feeds)
        orders = store.read("fact_orders")
        tasks = tasks_for(orders)
        orders = orders.join(F.broadcast(touched), day_of("order_ts") == touched["day"], "left_semi")
        if store.exists("fact_marketing_spend"):
            spend = store.read("fact_marketing_spend").select("day", "channel_name", "spend")
        else:
            spend = spark.createDataFrame([], "day date, channel_name string, spend decimal(12,2)")
        spend = spend.join(F.broadcast(touched), "day", "left_semi")
        if "kpi_daily" in self.daily_tables:
            _swap_days(store, "kpi_daily", kpis.kpi_daily(orders, tasks), touched)
        if "daily_summary" in self.daily_tables:
            _swap_days(store, "daily_summary", kpis.daily_summary(orders, spend, tasks=tasks), touched)
        store.replace(OPEN_DAYS, touched.limit(0))


def run_stream(spark: SparkSession, root: str, store_root: str, feeds: Sequence[str],
               daily_tables: Sequence[str] = (), max_files_per_trigger: int | None = None,
               finish: bool = True) -> TableStore:
    """Apply every available delivery file, then stop (``availableNow`` trigger).

    Run it again later (or on a schedule) to pick up new files; the
    checkpoint makes each file count exactly once. Pass ``finish=False`` if
    further files of the last deliveries may come: these then wait for the next run.
    """
    store = TableStore(spark, store_root)
    applier = DeliveryApplier(spark, root, store, feeds, daily_tables)
    query = (
        delivery_stream(spark, root, feeds, max_files_per_trigger)
        .writeStream.foreachBatch(applier)
        .option("checkpointLocation", f"{store.root}/_checkpoints/{'-'.join(sorted(feeds))}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if finish:
        applier.finish()
    return store


def _violations(batch: DataFrame, feed: str) -> DataFrame:
    rows = _feed_rows(batch, feed)
    return rows.select(
        F.lit(feed).alias("feed"), "batch_id", record_key(feed).alias("record_key"),
        F.explode(broken_rules(feed)).alias("rule"),
    )


def run_quality_stream(spark: SparkSession, root: str, store_root: str) -> TableStore:
    """Append the rule violations of arriving fact rows to a quarantine folder.

    Each micro-batch writes its violations to a folder named by its epoch,
    replacing that folder if the epoch is replayed after a restart, so every
    row is counted once.
    """
    store = TableStore(spark, store_root)
    target = f"{store.root}/rule_violations"

    def write(batch: DataFrame, epoch_id: int) -> None:
        out = None
        for feed in FACT_FEEDS:
            v = _violations(batch, feed)
            out = v if out is None else out.unionByName(v)
        out.write.mode("overwrite").parquet(f"{target}/epoch={epoch_id:012d}")

    query = (
        delivery_stream(spark, root, FACT_FEEDS)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{store.root}/_checkpoints/quality")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store


def violation_counts(spark: SparkSession, store_root: str) -> DataFrame:
    """Violations so far per feed and rule, from the quarantined rows."""
    rows = spark.read.parquet(f"{store_root.rstrip('/')}/rule_violations")
    return rows.groupBy("feed", "rule").agg(F.count(F.lit(1)).cast("bigint").alias("violations"))

