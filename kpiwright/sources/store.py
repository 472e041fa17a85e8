"""A folder of versioned Parquet tables with an atomic switch to the new version.

Spark refuses (or worse, empties the folder) when a plan overwrites a path it
is reading, and a job stopped half-way must not leave a half-written table
behind. So every write goes to a fresh version folder ``<table>/v<N>``; only
after the write (and any check on the written rows) succeeds is a
``_COMMITTED`` marker created. Readers always take the newest committed
version, so they see the old table until the new one is complete, and a
rerun after a stop simply writes the next version.

A large table can be cut into buckets, one folder each. Its next version then
writes only the buckets that change; the marker lists the folders of all buckets
that make up the version, old ones included. A merge of one day's deliveries
thus costs as much as the buckets it touches, not as much as the table.

The store talks to the cluster file system through Hadoop's ``FileSystem``
(HDFS, S3, ABFS or local), so it works wherever the session can write. It
assumes one writing job per store at a time; old versions are kept (their
clean-up is an operational decision, not this library's).
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMIT_MARKER = "_COMMITTED"
BUCKET = "bucket"


class DuplicateKeyError(ValueError):
    """A table was about to be published with a repeated key."""


@dataclass(frozen=True)
class Buckets:
    """The folders that make up a version: for each bucket its folder within the table, and its rows."""

    schema: StructType
    folders: dict[int, tuple[str, int]]

    @property
    def rows(self) -> int:
        return sum(rows for _, rows in self.folders.values())

    def to_json(self) -> str:
        return json.dumps({"schema": self.schema.jsonValue(), "folders": self.folders})

    @classmethod
    def from_json(cls, text: str) -> Buckets:
        read = json.loads(text)
        folders = {int(b): (folder, rows) for b, (folder, rows) in read["folders"].items()}
        return cls(StructType.fromJson(read["schema"]), folders)


@dataclass(frozen=True)
class Staged:
    """A written but not yet published table version; ``buckets`` if it is cut into them."""

    name: str
    path: str
    rows: int
    buckets: Buckets | None = None


class TableStore:
    """Versioned Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # ---------------------------------------------------------------- listing

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _version_dirs(self, name: str) -> list[tuple[int, str, bool]]:
        path = self._Path(self._table_dir(name))
        if not self._fs.exists(path):
            return []
        out = []
        for status in self._fs.listStatus(path):
            base = status.getPath().getName()
            if status.isDirectory() and base.startswith("v") and base[1:].isdigit():
                full = status.getPath().toString()
                committed = self._fs.exists(self._Path(f"{full}/{COMMIT_MARKER}"))
                out.append((int(base[1:]), full, committed))
        return sorted(out)

    def versions(self, name: str) -> list[int]:
        """Committed versions of table ``name``, oldest first."""
        return [v for v, _, ok in self._version_dirs(name) if ok]

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def path(self, name: str) -> str:
        """Folder of the newest committed version of ``name``."""
        committed = [(v, p) for v, p, ok in self._version_dirs(name) if ok]
        if not committed:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return committed[-1][1]

    def buckets(self, name: str) -> Buckets | None:
        """The buckets of the newest version of ``name``, or None if it is not cut into any."""
        stream = self._fs.open(self._Path(f"{self.path(name)}/{COMMIT_MARKER}"))
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return Buckets.from_json(text) if text else None

    def read(self, name: str, only: Iterable[int] | None = None) -> DataFrame:
        """The newest version of ``name``, or ``only`` some buckets of it (all rows if it has no buckets)."""
        buckets = self.buckets(name)
        return self._read_buckets(name, buckets, only) if buckets else self.spark.read.parquet(self.path(name))

    def read_staged(self, staged: Staged, only: Iterable[int] | None = None) -> DataFrame:
        """The rows of a version that may not be published yet."""
        if staged.buckets:
            return self._read_buckets(staged.name, staged.buckets, only)
        return self.spark.read.parquet(staged.path)

    def _read_buckets(self, name: str, buckets: Buckets, only: Iterable[int] | None) -> DataFrame:
        wanted = buckets.folders.keys() if only is None else buckets.folders.keys() & set(only)
        folders = [f"{self._table_dir(name)}/{buckets.folders[b][0]}" for b in sorted(wanted)]
        if not folders:
            return self.spark.createDataFrame([], buckets.schema)
        return self.spark.read.schema(buckets.schema).parquet(*folders)

    # ---------------------------------------------------------------- writing

    def _next_version(self, name: str) -> str:
        existing = self._version_dirs(name)
        return f"v{existing[-1][0] + 1 if existing else 1:08d}"

    def stage_buckets(self, name: str, df: DataFrame, bucket: Column, replaced: Iterable[int] | None = None) -> Staged:
        """Write ``df`` in a folder per ``bucket``, a whole number, as the next version of ``name``.

        With ``replaced``, only these buckets of the current version give way to
        ``df``, which may leave some of them empty; the files of all others stay
        as they are and belong to both versions. A current version without buckets
        is replaced whole.
        """
        current = self.buckets(name) if replaced is not None and self.exists(name) else None
        gone = set(replaced or ())
        folders = {b: f for b, f in current.folders.items() if b not in gone} if current else {}
        version = self._next_version(name)
        target = f"{self._table_dir(name)}/{version}"
        df.withColumn(BUCKET, bucket).hint("rebalance", BUCKET).write.mode("errorifexists").partitionBy(BUCKET).parquet(target)
        written = self.spark.read.schema(StructType([*df.schema.fields]).add(BUCKET, "long")).parquet(target)
        for b, rows in written.groupBy(BUCKET).count().collect():
            folders[b] = (f"{version}/{BUCKET}={b}", rows)
        buckets = Buckets(df.schema, folders)
        return Staged(name, target, buckets.rows, buckets)

    def stage(
        self,
        name: str,
        df: DataFrame,
        unique_key: Sequence[str] | None = None,
        partition_by: Sequence[str] | None = None,
    ) -> Staged:
        """Write ``df`` as the next version of ``name`` without switching to it yet.

        ``unique_key`` is verified on the written rows; a repeated key raises
        :class:`DuplicateKeyError` and the staged version is never committed.
        """
        target = f"{self._table_dir(name)}/{self._next_version(name)}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        written = self.spark.read.parquet(target)
        if unique_key:
            repeated = (
                written.groupBy(*unique_key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).limit(1).count()
            )
            if repeated:
                raise DuplicateKeyError(f"{name}: key {list(unique_key)} repeats; kept the previous version")
        return Staged(name=name, path=target, rows=written.count())

    def commit(self, *staged: Staged) -> None:
        """Switch readers to staged versions (one marker file each).

        The marker is written beside its place and then renamed, so that no reader meets half a list of buckets.
        """
        for st in staged:
            draft = self._Path(f"{st.path}/_{COMMIT_MARKER}")
            out = self._fs.create(draft, True)
            if st.buckets:
                out.write(bytearray(st.buckets.to_json().encode()))
            out.close()
            self._fs.rename(draft, self._Path(f"{st.path}/{COMMIT_MARKER}"))

    def replace(
        self,
        name: str,
        df: DataFrame,
        unique_key: Sequence[str] | None = None,
        partition_by: Sequence[str] | None = None,
    ) -> int:
        """Write ``df`` as the next version of ``name`` and switch to it; returns its rows."""
        st = self.stage(name, df, unique_key, partition_by)
        self.commit(st)
        return st.rows

    def rows(self, name: str) -> int:
        """Rows of the current version (0 when the table does not exist)."""
        if not self.exists(name):
            return 0
        buckets = self.buckets(name)
        return buckets.rows if buckets else self.read(name).count()

    def append_replacing(self, name: str, df: DataFrame, keys: Sequence[str], replaced: DataFrame | None = None,
                         bucket: Column | None = None) -> int:
        """New version = old rows whose ``keys`` are not in ``replaced`` (by default ``df``), plus ``df``.

        With ``bucket``, a whole number computed from ``keys``, only the buckets of ``replaced`` are written.

        Used for tables kept across runs (such as a quarantine with one copy
        per delivery): reprocessing a delivery replaces its rows instead of
        adding a second copy. With ``replaced``, a delivery that was processed
        again and left no rows this time loses its old ones.
        """
        replaced = (df if replaced is None else replaced).select(*keys).distinct()
        touched = None if bucket is None else [r[0] for r in replaced.select(bucket).distinct().collect()]
        if self.exists(name):
            df = self.read(name, touched).join(replaced, list(keys), "left_anti").unionByName(df)
        if bucket is None:
            return self.replace(name, df)
        staged = self.stage_buckets(name, df, bucket, touched)
        self.commit(staged)
        return staged.rows
