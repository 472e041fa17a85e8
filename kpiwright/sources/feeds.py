"""Reading the raw delivery feeds.

Feeds are Parquet (one file or a folder of delivery files per feed) read with
their declared schema, or header CSV read as text, selected by column name and
cast, so that a file whose columns come in another order still loads right.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kpiwright.functions.tasks import deal, tasks_for
from kpiwright.schemas import FEEDS


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read feed ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(FEEDS[name]).parquet(feed_path(root, name))


# Quotes are doubled inside quoted text and text keeps its spaces and line breaks. A field
# with nothing in it is NULL, a quoted one empty text.
CSV_FORM = {"header": True, "quote": '"', "escape": '"'}
CSV_WRITE = CSV_FORM | {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": "", "emptyValue": '""'}
# The reader needs some text to stand for NULL: a code point that is no character.
CSV_READ = CSV_FORM | {"multiLine": True, "enforceSchema": False, "nullValue": "\uffff"}
# Columns that an export may lack.
OPTIONAL = {"discount", "batch_id", "received_at", "updated_at"}


def _csv_texts(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A CSV export of feed ``name`` as texts; a missing column is an error that names it."""
    raw = spark.read.options(**CSV_READ).csv(path)
    missing = [c for c in FEEDS[name].names if c not in {*raw.columns, *OPTIONAL}]
    if missing:
        raise ValueError(f"{path} lacks columns of {name}: {', '.join(missing)}")
    return raw


def read_csv_feed(spark: SparkSession, path: str, name: str, batch_id: int | None = None) -> DataFrame:
    """Read a header CSV export of feed ``name``: bind columns by name, then cast.

    Extra columns are ignored and a missing one is an error that names it. Without
    a ``discount`` column there is no discount (0), whereas an empty value stays NULL
    and is caught by the rules. An export without a ``batch_id`` column is one delivery
    and needs its number as ``batch_id``. Customers without ``updated_at`` count as last
    changed when they signed up.
    """
    raw = _csv_texts(spark, path, name)
    if "batch_id" in FEEDS[name].names and "batch_id" not in raw.columns and batch_id is None:
        raise ValueError(f"{path} has no batch_id column: pass the number of the delivery it belongs to")
    instead = {"discount": F.lit(0), "batch_id": F.lit(batch_id)}
    if "signup_ts" in raw.columns:
        instead["updated_at"] = F.coalesce(F.col("signup_ts").try_cast("timestamp_ntz"), F.lit("1970-01-01").cast("timestamp_ntz"))
    cols = []
    for field in FEEDS[name].fields:
        if field.name in raw.columns:
            text = field.dataType == StringType()
            value = F.col(field.name) if text else F.nullif(F.trim(field.name), F.lit(""))
            cols.append(value.cast(field.dataType).alias(field.name))
        else:
            cols.append(instead.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def check_csv_feed(spark: SparkSession, path: str, name: str, key: Sequence[str], filled: Sequence[str] = ()) -> None:
    """Refuse a whole CSV export if a value cannot be read as its column's type, or ``filled`` or ``key`` columns are empty.

    With one ``key`` column, its values must not repeat either. The error says what is wrong and in how many rows.
    """
    raw = _csv_texts(spark, path, name)
    kinds = {f.name: f.dataType for f in FEEDS[name].fields if f.name in raw.columns}
    value = {c: F.nullif(F.trim(c), F.lit("")) for c in kinds}
    faults = {f"{c} that is no {t.simpleString()}": value[c].isNotNull() & value[c].try_cast(t).isNull() for c, t in kinds.items() if t != StringType()}
    faults |= {f"no {c}": (F.col(c) if kinds[c] == StringType() else value[c]).isNull() for c in (*key, *filled)}
    counts = raw.agg(*[F.count_if(broken).alias(fault) for fault, broken in faults.items()]).first().asDict()
    if len(key) == 1:
        counts[f"a repeated {key[0]}"] = deal(raw.select(*key), tasks_for(raw), *key).groupBy(*key).count().agg(F.count_if(F.col("count") > 1)).first()[0]
    found = [f"{n} rows with {fault}" for fault, n in counts.items() if n]
    if found:
        raise ValueError(f"{path} is refused: {', '.join(found)}")


def import_csv_feeds(spark: SparkSession, exports: dict[str, str], root: str, batch_id: int | None = None) -> None:
    """Turn header CSV exports into a new feeds folder that every report and load job can read.

    ``exports`` maps feed names to CSV files or folders; feeds it does not name
    are written empty. ``batch_id`` numbers the delivery of exports that lack it.
    """
    for name, schema in FEEDS.items():
        feed = read_csv_feed(spark, exports[name], name, batch_id) if name in exports else spark.createDataFrame([], schema)
        feed.write.mode("errorifexists").parquet(feed_path(root, name))


@dataclass(frozen=True)
class Feeds:
    """Lazy handles on the shop feeds (and the web events) under one folder."""

    spark: SparkSession
    root: str
    upto: int | None = None

    def read(self, name: str) -> DataFrame:
        """The rows of a feed; of those with deliveries only the ones numbered ``upto`` or less."""
        rows = read_feed(self.spark, self.root, name)
        return rows if self.upto is None or "batch_id" not in rows.columns else rows.where(F.col("batch_id") <= self.upto)

    @cached_property
    def customers(self) -> DataFrame:
        return self.read("customer_feed")

    @cached_property
    def products(self) -> DataFrame:
        return self.read("product_feed")

    @cached_property
    def orders(self) -> DataFrame:
        return self.read("order_feed")

    @cached_property
    def lines(self) -> DataFrame:
        return self.read("order_line_feed")

    @cached_property
    def spend(self) -> DataFrame:
        return self.read("spend_feed")

    @cached_property
    def visits(self) -> DataFrame:
        return self.read("visit_feed")

    @cached_property
    def events(self) -> DataFrame:
        return self.read("events")


def write_csv(df: DataFrame, path: str) -> None:
    """Write a header CSV export (one folder of part files) that reads back exactly, failing if it exists."""
    df.write.mode("errorifexists").options(**CSV_WRITE).csv(path)
