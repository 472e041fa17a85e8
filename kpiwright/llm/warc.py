"""WARC archives: written with Spark's own writers, read through a Python data source."""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from kpiwright.session import ship_package

#: Payloads from this size on are stored once; shorter ones are cheaper to repeat than to look up.
LEAST_SHARED_BYTES = 1000
_END = "\r\n"
_URN = "urn:page:"
_BATCH_BYTES = 8 << 20
_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
_HEADERS = {
    "record_id": b"warc-record-id",
    "record_type": b"warc-type",
    "target_uri": b"warc-target-uri",
    "refers_to": b"warc-refers-to",
    "payload_digest": b"warc-payload-digest",
}


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_shared: int = LEAST_SHARED_BYTES,
) -> None:
    """Write one WARC 1.1 record per row as gzipped files under ``path``.

    Rows with equal payloads of at least ``least_shared`` bytes share one
    ``response`` record, that of the largest id; the others are ``revisit``
    records that refer to it and carry no payload. A null payload is an empty
    one; a null address leaves its header out; line breaks in an address are
    dropped. Ids should be unique: rows that repeat the largest id of a payload
    are all written as responses. An empty table writes no records.

    Only digests and ids are shuffled to find the copies; the payloads then
    meet the copies' small table in one join.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha1(F.col("payload").cast("binary")), "bytes": F.octet_length("payload").cast("long")})
    shared = rows.where(F.col("bytes") >= least_shared).groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n"))
    revisits = (
        rows.where(F.col("bytes") >= least_shared)
        .select("id", "digest")
        .join(shared.where("n > 1").select("digest", "first"), "digest")
        .where(F.coalesce(F.col("id") < F.col("first"), F.col("first").isNotNull()))
        .select(F.col("id").alias("copy"), F.col("digest").alias("copied"), "first", F.lit(True).alias("again"))
        .distinct()
    )
    same = F.col("id").eqNullSafe(F.col("copy")) & (F.col("digest") == F.col("copied"))
    rows = rows.join(revisits, same, "left")
    rows.select(_record(F.col("again").isNotNull()).alias("value")).write.option("lineSep", _END * 2).text(path, compression="gzip")


def _record(again: Column) -> Column:
    """The record as text; the writer's line separator adds the two line breaks that end it."""

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(_END))

    def urn(c: str) -> Column:
        return F.concat(F.lit(f"<{_URN}"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))

    block = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
        F.col("bytes").cast("string"),
        F.lit(_END * 2),
        F.when(again, "").otherwise(F.col("payload")),
    )
    uri = F.regexp_replace("url", "[\r\n]+", "")
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return F.concat(
        F.lit(f"WARC/1.1{_END}"),
        header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        header("WARC-Record-ID", urn("id")),
        header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(header("WARC-Target-URI", uri), F.lit("")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(again, F.concat(header("WARC-Refers-To", urn("first")), header("WARC-Profile", F.lit(profile)))).otherwise(""),
        header("Content-Type", F.lit("application/http;msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit(_END),
        block,
    )


class _File(InputPartition):
    def __init__(self, path: str) -> None:
        self.path = path


class WarcReader(DataSourceReader):
    """Plans one task per file; decides on each record by its headers alone."""

    def __init__(self, path: str, payload: bool) -> None:
        self.path, self.payload = path, payload
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over equality tests on header columns; Spark applies the rest."""
        for f in filters:
            name = f.attribute[0] if isinstance(f, EqualTo | In) and len(f.attribute) == 1 else None
            if name in _HEADERS:
                values = set(f.value) if isinstance(f, In) else {f.value}
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, path = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(path, recursive=True))
        return [_File(f.path) for f in found if f.is_file and f.size and not f.base_name.startswith(("_", "."))]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if not isinstance(partition, _File):  # without any file Spark plans one empty task
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        rows, held = [], 0
        with io.BufferedReader(store.open_input_stream(partition.path), 1 << 20) as stream:
            while stream.readline():  # the version line
                head, _ = _headers(stream)
                left = int(head[b"content-length"])
                row = [_value(name, head.get(key)) for name, key in _HEADERS.items()]
                if all(x in self.wanted.get(name, (x,)) for name, x in zip(_HEADERS, row, strict=True)):
                    size = left
                    if head.get(b"content-type", b"").startswith(b"application/http"):
                        status = stream.readline()
                        http, read = _headers(stream)
                        left -= len(status) + read
                        size = int(http.get(b"content-length", left))
                    payload = stream.read(left) if self.payload and row[1] != "revisit" else None
                    left = 0 if payload is not None else left
                    rows.append((*row, size, payload))
                    held += 300 + len(payload or b"")
                left += len(_END) * 2
                while left and (skipped := len(stream.read(min(left, 1 << 20)))):
                    left -= skipped
                if held > _BATCH_BYTES:
                    yield _batch(rows)
                    rows, held = [], 0
        if rows:
            yield _batch(rows)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; option ``payload=false`` leaves payloads unread."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true") == "true")


def read_warc(spark: SparkSession, path: str, *, payload: bool = True) -> DataFrame:
    """The records under ``path``, a folder that holds only WARC files.

    Filters on ``record_type``, ``record_id``, ``target_uri``, ``refers_to``
    and ``payload_digest`` reach the reader, which then skips the blocks of
    other records. For that, this switches on the session option
    ``spark.sql.python.filterPushdown.enabled``. Record ids come without their
    urn, digests as bare lower-case hex. ``payload_bytes`` is the size of the
    full payload, for revisits as well; their ``payload`` is null. A folder
    without records gives no rows.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def _headers(stream: io.BufferedReader) -> tuple[dict[bytes, bytes], int]:
    """Header lines up to the blank one, by lower-cased name, and their bytes."""
    found, read = {}, 0
    while line := stream.readline():
        read += len(line)
        if not line.strip():
            break
        name, _, value = line.partition(b":")
        found[name.lower()] = value.strip()
    return found, read


def _value(name: str, raw: bytes | None) -> str | None:
    if raw is None:
        return None
    value = raw.decode("utf-8", "replace")
    if name in ("record_id", "refers_to"):
        return value.removeprefix("<").removesuffix(">").removeprefix(_URN)
    return value.removeprefix("sha1:") if name == "payload_digest" else value


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string()] * len(_HEADERS) + [pa.int64(), pa.binary()]
    columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), types, strict=True)]
    return pa.RecordBatch.from_arrays(columns, [*_HEADERS, "payload_bytes", "payload"])
