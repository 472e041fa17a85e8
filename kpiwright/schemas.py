"""Declared schemas of the raw feeds and of the warehouse tables.

Feeds are read with these schemas, never inferred, so a delivery with a
surprising column type fails loudly instead of silently changing a result.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CUSTOMER_FEED = _schema(
    ("customer_id", LongType()),
    ("email", StringType()),
    ("country", StringType()),
    ("signup_ts", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
)

PRODUCT_FEED = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("base_price", MONEY),
)

ORDER_FEED = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("order_ts", TimestampNTZType()),
    ("gross", MONEY),
    ("discount", MONEY),
    ("batch_id", LongType()),
    ("received_at", TimestampNTZType()),
)

ORDER_LINE_FEED = _schema(
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("qty", IntegerType()),
    ("price", MONEY),
    ("batch_id", LongType()),
)

SPEND_FEED = _schema(
    ("day", DateType()),
    ("channel_name", StringType()),
    ("spend", MONEY),
    ("batch_id", LongType()),
)

VISIT_FEED = _schema(
    ("visit_id", LongType()),
    ("visitor_id", LongType()),
    ("customer_id", LongType()),
    ("channel_name", StringType()),
    ("started_at", TimestampNTZType()),
    ("last_step", StringType()),
)

EVENTS = _schema(
    ("event_id", LongType()),
    ("ts", TimestampNTZType()),
    ("user_id", LongType()),
    ("event_type", StringType()),
)

FEEDS = {
    "customer_feed": CUSTOMER_FEED,
    "product_feed": PRODUCT_FEED,
    "order_feed": ORDER_FEED,
    "order_line_feed": ORDER_LINE_FEED,
    "spend_feed": SPEND_FEED,
    "visit_feed": VISIT_FEED,
    "events": EVENTS,
}

# Warehouse tables (the star schema).
DIM_DATE = _schema(
    ("date_id", DateType()),
    ("year", IntegerType()),
    ("quarter", IntegerType()),
    ("month", IntegerType()),
    ("day", IntegerType()),
    ("week", IntegerType()),
    ("is_weekend", BooleanType()),
)
DIM_CUSTOMER = _schema(
    ("customer_id", LongType()),
    ("email_hash", StringType()),
    ("country", StringType()),
    ("signup_date", DateType()),
)
DIM_PRODUCT = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("base_price", MONEY),
)
DIM_CHANNEL = _schema(("channel_id", LongType()), ("channel_name", StringType()))
FACT_ORDERS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("order_ts", TimestampNTZType()),
    ("gross", MONEY),
    ("discount", MONEY),
    ("net", MONEY),
)
FACT_ORDER_ITEMS = _schema(
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("qty", IntegerType()),
    ("price", MONEY),
    ("line_amount", MONEY),
)
FACT_MARKETING_SPEND = _schema(
    ("day", DateType()),
    ("channel_id", LongType()),
    ("spend", MONEY),
)
