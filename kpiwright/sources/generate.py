"""Synthetic shop feeds of any size, generated in parallel by Spark.

Every random draw is a transform of a uniform number taken from
``xxhash64(seed, tag, row id)``, so a row's values depend only on the seed
and its id, never on partitioning or on how many executors run the job.
The distributions follow the shop's sample data: six weighted countries,
five product categories priced uniformly between 10 and 500, order gross
from a Gamma(2, 120) distribution with a 0-20% discount, one to three
distinct products per order at list price, and daily spend per channel drawn
from Normal(1000, 300) with a yearly swing, floored at 100.

The output uses the raw feed schemas (with delivery ``batch_id`` and arrival
times), so generated feeds load exactly like real deliveries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Customer countries and their shares of sign-ups.
COUNTRIES = [("USA", 0.25), ("Canada", 0.25), ("UK", 0.15), ("India", 0.15), ("Australia", 0.10), ("Germany", 0.10)]
# Product categories.
CATEGORIES = ["Electronics", "Clothing", "Beauty", "Home", "Sports"]
# Marketing channels that receive daily spend.
CHANNELS = ["Google Ads", "Facebook Ads", "LinkedIn", "Instagram", "Email", "YouTube"]
FIRST_PRODUCT_ID = 501
FIRST_ORDER_ID = 100000


def uniform(seed: int, tag: str, *ids: Column | str) -> Column:
    """A uniform number in (0, 1) determined by the seed, a tag and the row's ids."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), *[F.col(i) if isinstance(i, str) else i for i in ids])
    return (F.pmod(h, F.lit(2**53)).cast("double") + 0.5) / float(2**53)


def _pick(u: Column, weighted: list[tuple[str, float]]) -> Column:
    expr, total = None, 0.0
    for value, weight in weighted:
        total += weight
        expr = (F.when(u < total, value) if expr is None else expr.when(u < total, value))
    return expr.otherwise(weighted[-1][0])


SAMPLE_FEEDS = ("customer_feed", "product_feed", "order_feed", "order_line_feed", "spend_feed")


@dataclass(frozen=True)
class SampleFeeds:
    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    lines: DataFrame
    spend: DataFrame


def generate_feeds(spark: SparkSession, n_customers: int, n_products: int, n_orders: int,
                   start: str = "2022-01-01", end: str = "2025-10-31", seed: int = 42) -> SampleFeeds:
    """Generate the five feeds with ``n_*`` rows, order and spend days in [start, end]."""
    n_days = spark.sql(f"SELECT datediff(DATE'{end}', DATE'{start}') + 1 AS n").first()["n"]
    day0 = F.lit(start).cast("date")

    customers = spark.range(1, n_customers + 1).select(
        F.col("id").alias("customer_id"),
        F.concat(F.lit("c"), F.col("id").cast("string"), F.lit("@example.com")).alias("email"),
        _pick(uniform(seed, "country", "id"), COUNTRIES).alias("country"),
        F.date_add(day0, F.floor(uniform(seed, "signup", "id") * n_days).cast("int")).cast("timestamp_ntz")
        .alias("signup_ts"),
    ).withColumn("updated_at", F.col("signup_ts"))

    products = spark.range(n_products).select(
        (F.col("id") + FIRST_PRODUCT_ID).alias("product_id"),
        F.concat(F.lit("Product_"), F.col("id").cast("string")).alias("product_name"),
        F.element_at(F.array(*[F.lit(c) for c in CATEGORIES]),
                     (F.floor(uniform(seed, "category", "id") * len(CATEGORIES)) + 1).cast("int")).alias("category"),
        (F.lit(10) + uniform(seed, "price", "id") * 490).cast("decimal(12,2)").alias("base_price"),
    )

    gamma = -120.0 * F.log(uniform(seed, "gross1", "id") * uniform(seed, "gross2", "id"))
    order_day = F.date_add(day0, F.floor(uniform(seed, "day", "id") * n_days).cast("int"))
    orders = spark.range(n_orders).select(
        (F.col("id") + FIRST_ORDER_ID).alias("order_id"),
        (F.floor(uniform(seed, "customer", "id") * n_customers) + 1).cast("bigint").alias("customer_id"),
        order_day.cast("timestamp_ntz").alias("order_ts"),
        gamma.cast("decimal(12,2)").alias("gross"),
        (gamma * uniform(seed, "discount", "id") * 0.2).cast("decimal(12,2)").alias("discount"),
        F.date_format(order_day, "yyyyMMdd").cast("bigint").alias("batch_id"),
    ).withColumn("received_at", F.col("order_ts") + F.expr("INTERVAL 6 HOURS"))

    # One to three products per order, drawn without replacement: each later draw is from the
    # products that are left, so it steps over the slots taken before it.
    n_lines = F.least(F.floor(uniform(seed, "lines", "order_id") * 3) + 1, F.lit(n_products)).cast("int")

    def draw(k: int) -> Column:
        return F.floor(uniform(seed, f"product{k}", "order_id") * max(n_products - k, 1)).cast("bigint")

    drawn = orders.select("order_id", "batch_id", draw(0).alias("a"), draw(1).alias("b"), draw(2).alias("c"))
    drawn = drawn.withColumn("b", F.col("b") + (F.col("b") >= F.col("a")).cast("int"))
    drawn = drawn.withColumn("c", F.col("c") + (F.col("c") >= F.least("a", "b")).cast("int"))
    drawn = drawn.withColumn("c", F.col("c") + (F.col("c") >= F.greatest("a", "b")).cast("int"))
    slots = drawn.select("order_id", "batch_id", F.posexplode(F.slice(F.array("a", "b", "c"), F.lit(1), n_lines)).alias("k", "slot"))
    lines = slots.select(
        "order_id",
        (F.col("slot") + FIRST_PRODUCT_ID).alias("product_id"),
        (F.floor(uniform(seed, "qty", "order_id", "k") * 3) + 1).cast("int").alias("qty"),
        "batch_id",
    ).join(products.select("product_id", F.col("base_price").alias("price")), "product_id").select(
        "order_id", "product_id", "qty", "price", "batch_id"
    )

    days = spark.range(n_days).select(F.date_add(day0, F.col("id").cast("int")).alias("day"), F.col("id"))
    per_channel = days.select("day", "id", F.posexplode(F.array(*[F.lit(c) for c in CHANNELS])).alias("c", "channel_name"))
    normal = F.sqrt(-2 * F.log(uniform(seed, "spend1", "id", "c"))) * F.cos(
        2 * F.pi() * uniform(seed, "spend2", "id", "c")
    )
    swing = 1 + 0.2 * F.sin(2 * F.pi() * F.dayofyear("day") / 365.0)
    spend = per_channel.select(
        "day",
        "channel_name",
        F.greatest(F.lit(100.0), (1000 + 300 * normal) * swing).cast("decimal(12,2)").alias("spend"),
        F.date_format(F.date_add("day", 1), "yyyyMMdd").cast("bigint").alias("batch_id"),
    )
    return SampleFeeds(customers, products, orders, lines, spend)


def generate_like(spark: SparkSession, root: str, scale: float = 1.0, seed: int = 42) -> SampleFeeds:
    """Generate feeds sized like the feeds under ``root`` (times ``scale``).

    Customer, product and order counts and the order date span are measured
    on the given feeds, so the generated data grows with them.
    """
    from kpiwright.sources.feeds import read_feed

    sizes = (
        read_feed(spark, root, "order_feed")
        .agg(
            F.countDistinct("order_id").alias("orders"),
            F.min(F.to_date("order_ts")).alias("start"),
            F.max(F.to_date("order_ts")).alias("end"),
        )
        .first()
    )
    customers = read_feed(spark, root, "customer_feed").select("customer_id").distinct().count()
    products = read_feed(spark, root, "product_feed").count()
    return generate_feeds(
        spark,
        n_customers=max(int(customers * scale), 1),
        n_products=max(int(products * scale), 1),
        n_orders=max(int(sizes["orders"] * scale), 1),
        start=str(sizes["start"]),
        end=str(sizes["end"]),
        seed=seed,
    )


def write_feeds(feeds: SampleFeeds, out_root: str) -> None:
    """Write generated feeds as Parquet under ``out_root``, one folder per feed."""
    frames = (feeds.customers, feeds.products, feeds.orders, feeds.lines, feeds.spend)
    for name, df in zip(SAMPLE_FEEDS, frames, strict=True):
        df.write.mode("errorifexists").parquet(f"{out_root.rstrip('/')}/{name}.parquet")
