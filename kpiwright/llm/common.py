"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwright.session import run_dir, ship_package


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Cuts the lineage with files that every executor can read again after a
    loss, so later steps never repeat the work behind them.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_python(df: DataFrame) -> SparkSession:
    """The session of ``df``, after making this package importable on its executors."""
    ship_package(df.sparkSession)
    return df.sparkSession


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def text_key(text: str = "text") -> Column:
    """128 bits that stand for a text; null and empty texts share them."""
    return F.substring(F.sha2(F.coalesce(F.col(text), F.lit("")), 256), 1, 32)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that a task holds what it makes of few texts at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def packed(texts: pa.Array) -> pa.Array:
    """The texts compressed for their way through a shuffle; null counts as empty."""
    codec = pa.Codec("zstd")
    data = [(text.as_py() or "").encode() for text in texts]
    return pa.array([len(d).to_bytes(8, "little") + codec.compress(d, asbytes=True) for d in data], pa.binary())


def unpacked(column: pa.Array) -> Iterator[str]:
    codec = pa.Codec("zstd")
    for item in column:
        value = item.as_py()
        yield codec.decompress(value[8:], int.from_bytes(value[:8], "little"), asbytes=True).decode()
