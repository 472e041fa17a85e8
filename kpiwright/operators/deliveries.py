"""Applying feed deliveries to the fact tables, all-or-nothing per delivery.

Feeds arrive as daily deliveries (``batch_id`` = delivery day as yyyymmdd).
A delivery is applied whole or not at all: one broken row rejects it, and its
sound rows come again in a later delivery. Accepted rows insert or replace
their key, so the latest accepted delivery holds a key's current state.

Deliveries apply in ascending ``batch_id``; within one ``batch_id`` orders go
first, then lines, then spend. Whether an order or spend delivery is accepted
depends only on the delivery itself (and on the customer feed), and a line
delivery only on which orders were loaded by then. So the sequential load is
computed set-wise: rules are aggregated to one verdict per delivery, the small
verdict table is broadcast back onto the rows, and each key keeps its row of
the largest accepted ``batch_id`` (``max_by``, which aggregates map-side).

The same functions merge new deliveries into existing facts, which is how the
incremental upsert and the streaming jobs stay equal to a full reload.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiwright.functions.columns import money, outside_calendar, text_or_empty
from kpiwright.functions.tasks import deal, tasks_for

ORDER_FEED = "order_feed"
LINE_FEED = "order_line_feed"
SPEND_FEED = "spend_feed"
FACT_FEEDS = (ORDER_FEED, LINE_FEED, SPEND_FEED)

FEED_KEYS = {
    ORDER_FEED: ("order_id",),
    LINE_FEED: ("order_id", "product_id"),
    SPEND_FEED: ("day", "channel_name"),
}


def row_rules(feed: str) -> list[tuple[str, Column]]:
    """Not-null and range rules of the warehouse, as (rule name, broken?) pairs."""
    c = F.col
    if feed == ORDER_FEED:
        return [
            ("customer_id_null", c("customer_id").isNull()),
            ("order_ts_null", c("order_ts").isNull()),
            ("gross_null", c("gross").isNull()),
            ("discount_null", c("discount").isNull()),
            ("gross_negative", c("gross") < 0),
            ("discount_negative", c("discount") < 0),
        ]
    if feed == LINE_FEED:
        return [
            ("product_id_null", c("product_id").isNull()),
            ("price_null", c("price").isNull()),
            ("qty_not_positive", c("qty") <= 0),
            ("price_negative", c("price") < 0),
        ]
    if feed == SPEND_FEED:
        return [
            ("spend_null", c("spend").isNull()),
            ("spend_negative", c("spend") < 0),
            ("day_out_of_calendar", outside_calendar("day")),
        ]
    raise ValueError(f"unknown fact feed {feed!r}")


def broken_rules(feed: str) -> Column:
    """Array of the names of the rules a row breaks (empty when sound)."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in row_rules(feed)]))


def breaks_any_rule(feed: str) -> Column:
    """True when a row breaks at least one rule (a NULL comparison counts as sound)."""
    broken = F.lit(False)
    for _, cond in row_rules(feed):
        broken = broken | F.coalesce(cond, F.lit(False))
    return broken


def record_key(feed: str) -> Column:
    """Printable key of a raw row; NULL parts are written as empty text."""
    if feed == ORDER_FEED:
        return text_or_empty("order_id")
    if feed == LINE_FEED:
        return F.concat(text_or_empty("order_id"), F.lit("|"), text_or_empty("product_id"))
    if feed == SPEND_FEED:
        return F.concat(
            F.coalesce(F.date_format("day", "yyyy-MM-dd"), F.lit("")), F.lit("|"), text_or_empty("channel_name")
        )
    raise ValueError(f"unknown fact feed {feed!r}")


def key_has_null(feed: str) -> Column:
    has_null = F.lit(False)
    for k in FEED_KEYS[feed]:
        has_null = has_null | F.col(k).isNull()
    return has_null


def _latest(c: str) -> Column:
    """Value of ``c`` in the row of the largest batch_id (the latest delivery)."""
    return F.max_by(c, "batch_id").alias(c)


def _verdict(per_batch: DataFrame, *flags: str) -> DataFrame:
    rejected = F.lit(False)
    for flag in flags:
        rejected = rejected | F.coalesce(F.col(flag), F.lit(False))
    return per_batch.withColumn("rejected", rejected)


def _accepted_batches(status: DataFrame) -> DataFrame:
    # One row per delivery (a delivery per day), so the table is bounded by the
    # calendar, not by data volume: safe to broadcast onto the feed rows.
    return F.broadcast(status.where(~F.col("rejected")).select("batch_id"))


def accepted_rows(deliveries: DataFrame, status: DataFrame) -> DataFrame:
    """The rows of deliveries that ``status`` does not reject."""
    return deliveries.join(_accepted_batches(status), "batch_id", "left_semi")


# --------------------------------------------------------------------- orders


@dataclass(frozen=True)
class OrderMerge:
    """Outcome of applying order deliveries.

    ``status``: one row per delivery (batch_id, rows, duplicate_key, bad_rows,
    unknown_customer, rejected). ``current``: one row per order with its
    latest accepted values, ``batch_id`` of that row and ``first_batch``, the
    first accepted delivery that carried the order.
    """

    status: DataFrame
    current: DataFrame


def order_delivery_status(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Verdict per order delivery: repeats, broken rows, unknown customers."""
    tasks = tasks_for(orders)
    flagged = orders.select("batch_id", "order_id", breaks_any_rule(ORDER_FEED).alias("bad"))
    per_key = deal(flagged, tasks, "batch_id", "order_id").groupBy("batch_id", "order_id").agg(F.count(F.lit(1)).alias("n"), F.bool_or("bad").alias("bad"))
    per_batch = per_key.groupBy("batch_id").agg(
        F.sum("n").alias("rows"),
        F.bool_or(F.col("n") > 1).alias("duplicate_key"),
        F.bool_or("bad").alias("bad_rows"),
    )
    # Distinct (delivery, customer) pairs first: a reseller account with a
    # large share of all orders shrinks to one row per delivery before the join.
    known = deal(customers.select("customer_id"), tasks, "customer_id").distinct()
    buyers = orders.where(F.col("customer_id").isNotNull()).select("batch_id", "customer_id")
    unknown = (
        deal(buyers, tasks, "batch_id", "customer_id")
        .distinct()
        .join(known, "customer_id", "left_anti")
        .select("batch_id")
        .distinct()
        .withColumn("unknown_customer", F.lit(True))
    )
    return _verdict(per_batch.join(unknown, "batch_id", "left"), "duplicate_key", "bad_rows", "unknown_customer")


ORDER_STATE_COLUMNS = ("order_id", "customer_id", "order_ts", "gross", "discount", "net", "batch_id", "first_batch")


def _latest_orders(rows: DataFrame) -> DataFrame:
    """Keep each order's row of the largest batch_id (one aggregation on order_id)."""
    return (
        rows.groupBy("order_id")
        .agg(
            _latest("customer_id"),
            _latest("order_ts"),
            _latest("gross"),
            _latest("discount"),
            F.max("batch_id").alias("batch_id"),
            F.min("first_batch").alias("first_batch"),
        )
        .withColumn("net", money(F.col("gross") - F.col("discount")))
        .select(*ORDER_STATE_COLUMNS)
    )


def apply_orders(deliveries: DataFrame, status: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Current orders after applying the accepted deliveries of ``status`` (on top of ``state``)."""
    accepted = accepted_rows(deliveries, status).select(
        "order_id",
        "customer_id",
        "order_ts",
        "gross",
        "discount",
        "batch_id",
        F.col("batch_id").alias("first_batch"),
    )
    if state is not None:
        accepted = accepted.unionByName(state.select(*[c for c in ORDER_STATE_COLUMNS if c != "net"]))
    return _latest_orders(deal(accepted, tasks_for(deliveries, state), "order_id"))


def merge_orders(deliveries: DataFrame, customers: DataFrame, state: DataFrame | None = None) -> OrderMerge:
    """Apply order deliveries (optionally on top of existing order facts)."""
    status = order_delivery_status(deliveries, customers)
    return OrderMerge(status=status, current=apply_orders(deliveries, status, state))


# ---------------------------------------------------------------------- lines


@dataclass(frozen=True)
class LineMerge:
    status: DataFrame
    current: DataFrame


LINE_STATE_COLUMNS = ("order_id", "product_id", "qty", "price", "line_amount", "batch_id")


def line_delivery_status(lines: DataFrame, order_loads: DataFrame, tasks: int | None = None) -> DataFrame:
    """Verdict per line delivery.

    ``order_loads`` has one row per loaded order with ``first_batch``, the
    delivery that first loaded it; a line may only name an order loaded in
    its own delivery day or earlier. ``tasks`` is the number of tasks that both
    need, by default that of the lines: few lines can meet many loaded orders.
    """
    # One shuffle by order_id serves all three steps below: both groupings
    # contain order_id and the join is on it, so no further exchange of line
    # rows is needed (line keys are nearly unique, so there is little to gain
    # from combining them map-side first).
    flagged = lines.select("batch_id", "order_id", "product_id", breaks_any_rule(LINE_FEED).alias("bad"))
    per_key = deal(flagged.repartition("order_id"), tasks or tasks_for(lines), "order_id").groupBy("batch_id", "order_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.bool_or("bad").alias("bad")
    )
    per_order = per_key.groupBy("batch_id", "order_id").agg(
        F.sum("n").alias("n"),
        F.bool_or(F.col("n") > 1).alias("duplicate_key"),
        F.bool_or("bad").alias("bad"),
    )
    resolved = per_order.join(order_loads.select("order_id", "first_batch"), "order_id", "left").withColumn(
        "unknown_order", F.col("first_batch").isNull() | (F.col("first_batch") > F.col("batch_id"))
    )
    per_batch = resolved.groupBy("batch_id").agg(
        F.sum("n").alias("rows"),
        F.bool_or("duplicate_key").alias("duplicate_key"),
        F.bool_or("bad").alias("bad_rows"),
        F.bool_or("unknown_order").alias("unknown_order"),
    )
    return _verdict(per_batch, "duplicate_key", "bad_rows", "unknown_order")


def apply_lines(deliveries: DataFrame, status: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Current lines after applying the accepted deliveries; each replaces its (order_id, product_id)."""
    accepted = accepted_rows(deliveries, status).select(
        "order_id", "product_id", "qty", "price", "batch_id"
    )
    if state is not None:
        accepted = accepted.unionByName(state.select("order_id", "product_id", "qty", "price", "batch_id"))
    return (
        deal(accepted, tasks_for(deliveries, state), "order_id")
        .groupBy("order_id", "product_id")
        .agg(_latest("qty"), _latest("price"), F.max("batch_id").alias("batch_id"))
        .withColumn("line_amount", money(F.col("qty") * F.col("price")))
        .select(*LINE_STATE_COLUMNS)
    )


def merge_lines(deliveries: DataFrame, order_loads: DataFrame, state: DataFrame | None = None) -> LineMerge:
    """Apply line deliveries; each accepted row inserts or replaces (order_id, product_id)."""
    status = line_delivery_status(deliveries, order_loads)
    return LineMerge(status=status, current=apply_lines(deliveries, status, state))


# ---------------------------------------------------------------------- spend


@dataclass(frozen=True)
class SpendMerge:
    status: DataFrame
    current: DataFrame


SPEND_STATE_COLUMNS = ("day", "channel_name", "spend", "batch_id")


def spend_delivery_status(spend: DataFrame) -> DataFrame:
    flagged = spend.select("batch_id", "day", "channel_name", breaks_any_rule(SPEND_FEED).alias("bad"))
    per_key = flagged.groupBy("batch_id", "day", "channel_name").agg(
        F.count(F.lit(1)).alias("n"), F.bool_or("bad").alias("bad")
    )
    per_batch = per_key.groupBy("batch_id").agg(
        F.sum("n").alias("rows"),
        F.bool_or(F.col("n") > 1).alias("duplicate_key"),
        F.bool_or("bad").alias("bad_rows"),
    )
    return _verdict(per_batch, "duplicate_key", "bad_rows")


def apply_spend(deliveries: DataFrame, status: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Current spend after applying the accepted deliveries; each replaces its (day, channel_name)."""
    accepted = accepted_rows(deliveries, status).select(*SPEND_STATE_COLUMNS)
    if state is not None:
        accepted = accepted.unionByName(state.select(*SPEND_STATE_COLUMNS))
    current = accepted.groupBy("day", "channel_name").agg(_latest("spend"), F.max("batch_id").alias("batch_id"))
    return current.select(*SPEND_STATE_COLUMNS)


def merge_spend(deliveries: DataFrame, state: DataFrame | None = None) -> SpendMerge:
    """Apply spend deliveries; each accepted row inserts or replaces (day, channel_name)."""
    status = spend_delivery_status(deliveries)
    return SpendMerge(status=status, current=apply_spend(deliveries, status, state))


# ------------------------------------------------------------------- together


@dataclass(frozen=True)
class FactState:
    """Fact tables with their load metadata, as kept between loads.

    Orders carry ``batch_id`` (delivery of the current values) and
    ``first_batch`` (first delivery that loaded the order); lines and spend
    carry ``batch_id``.
    """

    orders: DataFrame
    lines: DataFrame
    spend: DataFrame


@dataclass(frozen=True)
class FactLoad:
    """The three fact tables after applying deliveries, with per-delivery verdicts."""

    orders: OrderMerge
    lines: LineMerge
    spend: SpendMerge

    def state(self) -> FactState:
        return FactState(self.orders.current, self.lines.current, self.spend.current)

    def report(self) -> DataFrame:
        """One row per feed and delivery: input rows and 'loaded' or 'rejected'."""
        return delivery_report(self.orders.status, self.lines.status, self.spend.status)


def delivery_report(order_status: DataFrame, line_status: DataFrame, spend_status: DataFrame) -> DataFrame:
    """One row per feed and delivery: input rows and 'loaded' or 'rejected'."""
    parts = []
    for feed, status in ((ORDER_FEED, order_status), (LINE_FEED, line_status), (SPEND_FEED, spend_status)):
        parts.append(
            status.select(
                F.lit(feed).alias("feed"),
                F.col("batch_id").cast("bigint").alias("batch_id"),
                F.col("rows").cast("bigint").alias("rows"),
                F.when(F.col("rejected"), "rejected").otherwise("loaded").alias("status"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def load_fact_feeds(
    orders: DataFrame,
    lines: DataFrame,
    spend: DataFrame,
    customers: DataFrame,
    state: FactState | None = None,
) -> FactLoad:
    """Apply order, line and spend deliveries in delivery order, all-or-nothing each.

    With ``state`` (facts from earlier deliveries) the new deliveries are merged
    into it; the result equals a full reload of all deliveries, and applying a
    delivery a second time changes nothing.
    """
    om = merge_orders(orders, customers, state.orders if state else None)
    lm = merge_lines(lines, om.current, state.lines if state else None)
    sm = merge_spend(spend, state.spend if state else None)
    return FactLoad(orders=om, lines=lm, spend=sm)


def current_orders(orders_state: DataFrame) -> DataFrame:
    """Order facts as stored: one row per order, net = gross - discount."""
    return orders_state.select("order_id", "customer_id", "order_ts", "gross", "discount", "net")


def current_lines(lines_state: DataFrame) -> DataFrame:
    return lines_state.select("order_id", "product_id", "qty", "price", "line_amount")


def current_spend(spend_state: DataFrame) -> DataFrame:
    return spend_state.select("day", "channel_name", "spend")


def rejected_rows(feed: str, rows: DataFrame, status: DataFrame, order_loads: DataFrame | None = None,
                  customers: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """Quarantine: every raw row of a rejected delivery with the rules it breaks.

    ``row_rules`` lists the row's own rule names, ``duplicate_key`` when its key
    repeats within the delivery, and ``unknown_customer`` / ``unknown_order``
    for unresolved references, sorted and comma-separated; empty text when the
    row is sound and fails only with its delivery. ``tasks`` is the number of tasks
    that the rows and the loaded orders need, by default that of the rows.
    """
    rejected = F.broadcast(status.where(F.col("rejected")).select("batch_id"))
    raw = rows.join(rejected, "batch_id", "left_semi")
    keys = list(FEED_KEYS[feed])
    # Dealt by order, rows stay where they are for the count of copies and for the join with the loaded orders.
    copies = F.count(F.lit(1)).over(Window.partitionBy("batch_id", *keys))
    raw = deal(raw, tasks or tasks_for(rows), keys[0]).withColumn("_copies", copies)
    extra = [F.when((F.col("_copies") > 1) & ~key_has_null(feed), F.lit("duplicate_key"))]
    if feed == ORDER_FEED:
        # Distinct ids first: one busy buyer is one row here, and few ids are unknown.
        named = raw.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
        unknown = named.join(customers.select("customer_id"), "customer_id", "left_anti").withColumn("_unknown", F.lit(True))
        raw = raw.join(unknown, "customer_id", "left")
        extra.append(F.when(F.col("_unknown"), F.lit("unknown_customer")))
    elif feed == LINE_FEED:
        loads = order_loads.select("order_id", F.col("first_batch").alias("_first_batch"))
        raw = raw.join(loads, "order_id", "left")
        extra.append(
            F.when(
                F.col("_first_batch").isNull() | (F.col("_first_batch") > F.col("batch_id")), F.lit("unknown_order")
            )
        )
    rules = F.array_sort(F.concat(broken_rules(feed), F.array_compact(F.array(*extra))))
    return raw.select(
        F.lit(feed).alias("feed"),
        F.col("batch_id").cast("bigint").alias("batch_id"),
        record_key(feed).alias("record_key"),
        F.array_join(rules, ",").alias("row_rules"),
    )
