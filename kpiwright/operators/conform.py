"""Dimensions of the star schema: calendar, customers, channels and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiwright.functions.columns import CALENDAR_END, CALENDAR_START, sha256_hex


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    Calendar year, quarter, month and day of month, ISO-8601 week number and a
    Saturday/Sunday weekend flag. Built from ``spark.range`` so the rows are
    generated in parallel rather than by a recursive query.
    """
    n_days = spark.sql(f"SELECT datediff(DATE'{end}', DATE'{start}') + 1 AS n").first()["n"]
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    return (
        spark.range(max(int(n_days), 0))
        .select(d.alias("date_id"))
        .select(
            "date_id",
            F.year("date_id").alias("year"),
            F.quarter("date_id").alias("quarter"),
            F.month("date_id").alias("month"),
            F.dayofmonth("date_id").alias("day"),
            F.weekofyear("date_id").alias("week"),
            (F.weekday("date_id") >= 5).alias("is_weekend"),
        )
    )


def latest_customers(customer_feed: DataFrame) -> DataFrame:
    """Each customer's most recent version (largest ``updated_at``)."""
    latest = [F.max_by(c, "updated_at").alias(c) for c in ("email", "country", "signup_ts")]
    return customer_feed.groupBy("customer_id").agg(*latest)


def conform_customers(customers: DataFrame) -> DataFrame:
    """Customer rows to dimension rows: hash the email, keep the sign-up date.

    The hash is SHA-256 of the email's UTF-8 bytes exactly as typed (no trim,
    no case folding; the empty string is hashed; NULL stays NULL). The raw
    email never leaves this function.
    """
    return customers.select(
        "customer_id",
        sha256_hex("email").alias("email_hash"),
        F.col("country"),
        F.to_date("signup_ts").alias("signup_date"),
    )


def dim_customer(customer_feed: DataFrame) -> DataFrame:
    """Customer dimension: latest version of every customer, email hashed."""
    return conform_customers(latest_customers(customer_feed))


def insert_missing(target: DataFrame, batch: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Insert batch rows whose key is absent from the target; existing rows win."""
    keys = list(keys)
    return target.unionByName(batch.join(target.select(*keys), keys, "left_anti"))


def insert_missing_customers(target: DataFrame, customer_batch: DataFrame) -> DataFrame:
    """Add customers of a raw customer batch that the dimension does not have yet.

    Each new customer comes from its latest row in the batch, conformed as in
    :func:`dim_customer`. Inserting the same batch twice changes nothing.
    """
    return insert_missing(target, dim_customer(customer_batch), ["customer_id"])


def backfill_email_hash(customers: DataFrame, salt: str = "dw-salt") -> DataFrame:
    """Give rows without an email hash a repeatable salted placeholder digest.

    The placeholder is SHA-256 of ``salt + ':' + customer_id``; rows that
    already have a hash are untouched, so running it twice changes nothing.
    """
    placeholder = sha256_hex(F.concat(F.lit(salt), F.lit(":"), F.col("customer_id").cast("string")))
    return customers.withColumn("email_hash", F.coalesce(F.col("email_hash"), placeholder))


def channel_dimension(spend_feed: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Stable numeric ids for the channel names found in the spend feed.

    Names are compared exactly ('Email', 'email' and 'Email ' are three
    channels) and numbered in ascending order of their UTF-8 bytes, which is
    Spark's binary string order. Extending an existing dimension keeps its ids
    and numbers new names from max(id) + 1 on, in the same order. The set of
    channel names is tiny, so the numbering window runs in one task.
    """
    names = spend_feed.where(F.col("channel_name").isNotNull()).select("channel_name").distinct()
    if existing is None:
        return names.select(
            F.row_number().over(Window.orderBy("channel_name")).cast("bigint").alias("channel_id"), "channel_name"
        )
    new_names = names.join(existing.select("channel_name"), "channel_name", "left_anti")
    both = existing.select("channel_id", "channel_name").unionByName(
        new_names.select(F.lit(None).cast("bigint").alias("channel_id"), "channel_name")
    )
    is_new = F.col("channel_id").isNull()
    base = F.coalesce(F.max("channel_id").over(Window.partitionBy()), F.lit(0))
    rank = F.row_number().over(Window.partitionBy(is_new).orderBy("channel_name"))
    return both.select(F.coalesce("channel_id", base + rank).cast("bigint").alias("channel_id"), "channel_name")


def dim_product_from_lines(order_line_feed: DataFrame) -> DataFrame:
    """Product dimension inferred from the product ids sold on order lines.

    Every distinct non-NULL product id becomes 'Product_<id>' in category
    'General' with no base price; the catalog feed is not consulted.
    """
    ids = order_line_feed.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    return ids.select(
        "product_id",
        F.concat(F.lit("Product_"), F.col("product_id").cast("string")).alias("product_name"),
        F.lit("General").alias("category"),
        F.lit(None).cast("decimal(12,2)").alias("base_price"),
    )
