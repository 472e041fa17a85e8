"""Dealing the rows of large tables over enough tasks."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

#: Rows that a task groups, sorts or joins at once: about half a gigabyte for the widest step of a fact load.
ROWS_PER_TASK = 500_000


def tasks_for(*tables: DataFrame | None) -> int:
    """The number of tasks that the rows of all ``tables`` need together."""
    return ceil(sum(t.count() for t in tables if t is not None) / ROWS_PER_TASK)


def deal(rows: DataFrame, tasks: int, *keys: str, ranges: bool = False) -> DataFrame:
    """Deal ``rows`` over at least ``tasks`` tasks by ``keys``, if there are more tasks than the session runs at once.

    Groupings and joins whose keys include ``keys`` then need no other shuffle, and what one
    task holds stays the same however large the table grows. The number is given to Spark even where the
    session's usual number of shuffle partitions is larger: adaptive execution would otherwise merge
    those into few tasks, by their compressed size. With ``ranges``, each task gets a range
    of the keys, whatever their number.
    """
    spark = rows.sparkSession
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    many = tasks > min(usual, spark.sparkContext.defaultParallelism)
    if ranges:
        return rows.repartitionByRange(tasks, *keys) if many else rows.repartitionByRange(*keys)
    return rows.repartition(max(tasks, usual), *keys) if many else rows
