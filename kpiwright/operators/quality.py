"""Data-quality checks over the raw feeds and the loaded facts.

Each check returns the violating rows, so an empty result means the check
passed. Checks on raw feeds keep repeated raw rows (each occurrence is a
finding); checks on loaded facts report once per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwright.functions.columns import outside_calendar
from kpiwright.functions.tasks import deal, tasks_for
from kpiwright.operators.deliveries import (
    FEED_KEYS,
    LINE_FEED,
    ORDER_FEED,
    SPEND_FEED,
    broken_rules,
    record_key,
)

SUM = "decimal(22,2)"


def check_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Loaded orders whose line amounts do not add up to their gross, exactly.

    Lines are summed per order before the join; orders without lines are not
    reported.
    """
    sums = lines.groupBy("order_id").agg(F.sum("line_amount").cast(SUM).alias("item_sum"))
    return (
        sums.join(orders.select("order_id", "gross"), "order_id")
        .where(F.col("item_sum") != F.col("gross"))
        .select("order_id", "item_sum", "gross")
    )


def unresolved(child: DataFrame, key: str, parent_keys: DataFrame, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL ``key`` has no match among ``parent_keys``.

    The distinct child keys are resolved first and only the unknown ones are
    semi-joined back. A task holds only its unknown keys for that, and the
    child rows pass by unsorted: those of a hot key (a reseller, a best-seller)
    meet in one task and would fill it. With very many parents, the keys are dealt
    over more tasks first.
    """
    parent_key = parent_key or key
    tasks = tasks_for(parent_keys)
    parents = deal(parent_keys.select(F.col(parent_key).alias(key)), tasks, key).distinct()
    named = deal(child.where(F.col(key).isNotNull()).select(key), tasks, key).distinct()
    unknown = named.join(parents, key, "left_anti")
    return child.join(unknown.hint("shuffle_hash"), key, "left_semi")


def check_orphan_orders(order_feed: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """Raw order rows naming a customer the customer feed does not know."""
    return unresolved(order_feed, "customer_id", customer_feed).select(*order_feed.columns)


def check_orphan_lines(line_feed: DataFrame, product_feed: DataFrame) -> DataFrame:
    """Raw order lines whose product is missing from the product catalog."""
    catalog = product_feed.select("product_id")
    return (
        line_feed.where(F.col("product_id").isNotNull())
        .join(catalog, "product_id", "left_anti")
        .select(*line_feed.columns)
    )


def check_negative_orders(order_feed: DataFrame) -> DataFrame:
    """Raw order rows with a negative gross or discount (NULL is not negative)."""
    return order_feed.where((F.col("gross") < 0) | (F.col("discount") < 0))


def check_negative_spend(spend_feed: DataFrame) -> DataFrame:
    """Raw spend rows with negative spend (NULL is not negative)."""
    return spend_feed.where(F.col("spend") < 0)


def _row_rule_findings(feed: str, rows: DataFrame) -> DataFrame:
    return rows.select(
        F.lit(feed).alias("feed"),
        "batch_id",
        record_key(feed).alias("record_key"),
        F.explode(broken_rules(feed)).alias("rule"),
    )


def check_row_rules(order_feed: DataFrame, line_feed: DataFrame, spend_feed: DataFrame) -> DataFrame:
    """One row per raw fact row and not-null or range rule it breaks."""
    return (
        _row_rule_findings(ORDER_FEED, order_feed)
        .unionByName(_row_rule_findings(LINE_FEED, line_feed))
        .unionByName(_row_rule_findings(SPEND_FEED, spend_feed))
    )


def _repeated_keys(feed: str, rows: DataFrame) -> DataFrame:
    keys = list(FEED_KEYS[feed])
    complete = rows
    for k in keys:
        complete = complete.where(F.col(k).isNotNull())
    return (
        deal(complete.select("batch_id", *keys), tasks_for(rows), "batch_id", *keys)
        .groupBy("batch_id", *keys)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.lit(feed).alias("feed"), "batch_id", record_key(feed).alias("record_key"), "copies")
    )


def check_unique_keys(order_feed: DataFrame, line_feed: DataFrame, spend_feed: DataFrame) -> DataFrame:
    """Keys occurring more than once within one delivery of a fact feed."""
    return (
        _repeated_keys(ORDER_FEED, order_feed)
        .unionByName(_repeated_keys(LINE_FEED, line_feed))
        .unionByName(_repeated_keys(SPEND_FEED, spend_feed))
    )


def _fk_findings(feed: str, rows: DataFrame, reference: str) -> DataFrame:
    return rows.select(
        F.lit(feed).alias("feed"), "batch_id", record_key(feed).alias("record_key"), F.lit(reference).alias("reference")
    )


def check_foreign_keys(
    order_feed: DataFrame,
    line_feed: DataFrame,
    spend_feed: DataFrame,
    customer_feed: DataFrame,
    product_feed: DataFrame,
    channels: DataFrame,
) -> DataFrame:
    """Every raw fact row with a reference that cannot be resolved.

    References: an order's customer, a line's order and product, a spend
    row's day (must lie in the warehouse calendar) and channel. NULL
    references are not reported here (they are row-rule findings).
    """
    customer = unresolved(order_feed, "customer_id", customer_feed)
    order = unresolved(line_feed, "order_id", order_feed)
    catalog = product_feed.select("product_id")
    product = line_feed.where(F.col("product_id").isNotNull()).join(catalog, "product_id", "left_anti")
    day = spend_feed.where(outside_calendar("day"))
    channel = unresolved(spend_feed, "channel_name", channels)
    return (
        _fk_findings(ORDER_FEED, customer, "customer")
        .unionByName(_fk_findings(LINE_FEED, order, "order"))
        .unionByName(_fk_findings(LINE_FEED, product, "product"))
        .unionByName(_fk_findings(SPEND_FEED, day, "day"))
        .unionByName(_fk_findings(SPEND_FEED, channel, "channel"))
    )


QUALITY_CHECKS = (
    "order_totals",
    "orphan_orders",
    "orphan_lines",
    "negative_orders",
    "negative_spend",
    "row_rules",
    "unique_keys",
    "foreign_keys",
)


def quality_report(findings: dict[str, DataFrame]) -> DataFrame:
    """Number of violations per check: one row for each of the eight checks.

    All counts are computed in a single job (a union of global counts).
    """
    parts = [
        findings[name].agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
            F.lit(name).alias("check_name"), "violations"
        )
        for name in QUALITY_CHECKS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
