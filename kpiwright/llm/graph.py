"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwright.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is connected with, for every node that has a link.

    ``links`` holds pairs ``a, b`` in any order; repeats and loops do no harm.
    Each round links every neighbourhood to its least member, first the larger
    neighbours and then the smaller ones, until only stars remain. The minima
    combine before the shuffle and are saved before they meet the links again, so
    that Spark can divide the links of a node with very many over several tasks.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links, before = saved(links, "links"), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = saved(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "links")
        links = saved(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct(), "links")
        least = saved(links.groupBy("a").agg(F.min("b").alias("least")), "links")
        near = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = saved(near.unionByName(least.select("a", F.col("least").alias("b"))).where("a != b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
