"""Find the nearest vectors by cosine through a learned partition of the vectors.

A graph links every vector of a sample with its nearest neighbours. The graph is cut into
partitions of about equal size, such that few links cross. A small classifier learns which
partitions the neighbours of a vector lie in. It puts every vector of the table into its
most probable partition, and a query looks through the several partitions most probable
for it, where all vectors are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiwright.llm.common import saved, with_python
from kpiwright.llm.vectors import common_width, is_finite, matrix

#: Vectors that the partition is learned from, at most; picked by a hash of the id.
SAMPLE = 8192
#: Vectors that one task compares with a block of queries, about.
BLOCK = 32768


@dataclass(frozen=True)
class Router:
    """A linear classifier of directions. A query looks through its ``probes`` most probable partitions."""

    weights: np.ndarray
    probes: int

    def ranked(self, directions: np.ndarray) -> np.ndarray:
        """The partitions for each vector, most probable first."""
        return np.argsort(-_with_one(directions) @ self.weights, axis=1, kind="stable")


@dataclass(frozen=True)
class NeighbourIndex:
    """All vectors (``id``, ``vector``) with their partition ``part``, its size, and how to find the partitions for a query."""

    rows: DataFrame
    router: Router | None
    width: int
    sizes: dict[int, int]


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


def _directions(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    return x / np.sqrt((x * x).sum(1))[:, None]


def _graph(x: np.ndarray, links: int) -> np.ndarray:
    """The nearest other rows of each row."""
    out = []
    for start in range(0, len(x), 1024):
        near = (x[start : start + 1024] @ x.T).astype(np.float32)
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -2
        out.append(np.argpartition(-near, links - 1, axis=1)[:, :links])
    return np.concatenate(out)


def _balanced(score: np.ndarray, room: int) -> np.ndarray:
    """For each row the partition with the best score that has room; rows with a clear wish choose first."""
    left, part = np.full(score.shape[1], room), np.zeros(len(score), np.int64)
    wishes = np.argsort(-score, axis=1, kind="stable")
    for i in np.argsort(-score.max(1), kind="stable"):
        part[i] = next(p for p in wishes[i] if left[p])
        left[part[i]] -= 1
    return part


def _cut(x: np.ndarray, graph: np.ndarray, partitions: int, rounds: int = 15) -> np.ndarray:
    """Cut the graph into partitions of at most a tenth over the mean size, moving rows to where their neighbours are."""
    room = int(np.ceil(len(x) / partitions * 1.1))
    part = _balanced(x @ x[np.linspace(0, len(x) - 1, partitions).astype(int)].T, room)
    a, b = np.repeat(np.arange(len(x)), graph.shape[1]), graph.ravel()
    for _ in range(rounds):
        centres = np.zeros((partitions, x.shape[1]))
        np.add.at(centres, part, x)
        centres /= np.sqrt((centres**2).sum(1)).clip(1e-9)[:, None]
        links = np.zeros((len(x), partitions))
        np.add.at(links, (a, part[b]), 1)
        np.add.at(links, (b, part[a]), 1)
        part = _balanced(links + 2 * x @ centres.T, room)
    return part


def _classifier(x: np.ndarray, wanted: np.ndarray, steps: int = 300, rate: float = 0.1) -> np.ndarray:
    """Weights whose softmax comes near the ``wanted`` shares of partitions (Adam on the cross-entropy)."""
    x = _with_one(x)
    w = np.zeros((x.shape[1], wanted.shape[1]))
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        shares = np.exp(x @ w - (x @ w).max(1, keepdims=True))
        slope = x.T @ (shares / shares.sum(1, keepdims=True) - wanted) / len(x) + 1e-5 * w
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        w -= rate * (mean / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.99**t)) + 1e-9)
    return w


def fit_router(x: np.ndarray, partitions: int = 32, links: int = 10, recall: float = 0.95) -> Router:
    """Learn the partition of a sample of directions.

    A fifth of the sample teaches nothing: its neighbours show how many partitions a
    query must look through to find the share ``recall`` of them.
    """
    partitions, links = min(partitions, len(x)), min(links, len(x) - 1)
    if links < 1:
        return Router(np.zeros((x.shape[1] + 1, 1)), 1)
    graph = _graph(x, links)
    part = _cut(x, graph, partitions)
    wanted = np.zeros((len(x), partitions))
    np.add.at(wanted, (np.repeat(np.arange(len(x)), links), part[graph].ravel()), 0.5 / links)
    wanted[np.arange(len(x)), part] += 0.5
    held_out = np.arange(len(x)) % 5 == 4
    router = Router(_classifier(x[~held_out], wanted[~held_out]), partitions)
    order = router.ranked(x)
    place = np.argsort(order[held_out], axis=1)
    needed = np.sort(np.take_along_axis(place, order[graph[held_out], 0], axis=1), axis=None)
    return Router(router.weights, int(needed[min(len(needed) - 1, int(recall * len(needed)))]) + 1 if len(needed) else partitions)


def index_vectors(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    partitions: int = 32,
    recall: float = 0.95,
    sample: int = SAMPLE,
) -> NeighbourIndex:
    """Put every vector into a partition, learned from ``sample`` of them.

    Vectors that are null, empty, zero or not finite are left out, and so are those
    whose length differs from the vector with the least id.
    """
    with_python(vectors)
    nonzero = F.exists(vector_col, lambda x: x != 0)
    usable = vectors.where(is_finite(vector_col) & nonzero).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    width = common_width(usable, "id", "vector")
    usable = usable.where(F.size("vector") == width)
    if not width:
        return NeighbourIndex(usable.withColumn("part", F.lit(0)), None, 0, {})
    # Only about as many rows as needed take part in the choice, whatever the size of the table.
    share = 1.2 * sample / usable.count()
    drawn = usable.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < max(1, int(share * 1_000_000)))
    picked = drawn.orderBy(F.xxhash64("id"), "id", "vector").limit(sample).select("vector").toArrow()
    router = fit_router(_directions(matrix(picked["vector"], width)), partitions, recall=recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = router.ranked(_directions(matrix(batch["vector"], width)))[:, 0]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part, pa.int32())], ["id", "vector", "part"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in usable.schema)
    rows = saved(usable.mapInArrow(place, f"{kinds}, part int"), "neighbour_index")
    return NeighbourIndex(rows, router, width, dict(map(tuple, rows.groupBy("part").count().collect())))


def nearest_neighbours(index: NeighbourIndex, queries: DataFrame, *, k: int = 5, block: int = BLOCK) -> DataFrame:
    """The ``k`` nearest vectors found for each of the ``queries`` (rows of the index).

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine in double
    precision. Equally near ones come in order of their ids, and a query never finds its
    own id. An id with several rows is as near as the nearest of them. A query whose
    partitions hold no more than ``k`` vectors looks through further ones.

    Partitions are cut into blocks of bounded size by a hash of the id, and so are the
    queries. Each task compares a block of queries with a block of vectors and passes on
    the ``k`` best, so that neither a crowded partition nor a much repeated vector has to
    fit into one task.
    """
    spark = with_python(queries)
    kind, vector = (index.rows.schema[c].dataType.simpleString() for c in ("id", "vector"))
    answer = f"query_id {kind}, vec_id {kind}, score double"
    if index.router is None:
        return spark.createDataFrame([], answer).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    router, width = index.router, index.width
    held = np.array([index.sizes.get(p, 0) for p in range(router.weights.shape[1])])
    blocks = -(-held // block)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranked = router.ranked(_directions(matrix(batch["vector"], width)))
            few = np.cumsum(held[ranked], axis=1) <= k
            probes = np.maximum(router.probes, few.sum(1) + 1)
            sent = [(i, p, b) for i, n in enumerate(probes) for p in ranked[i, :n].tolist() for b in range(blocks[p])]
            row, part, number = np.array(sent, np.int32).reshape(-1, 3).T
            columns = [batch["id"].take(pa.array(row)), batch["vector"].take(pa.array(row)), pa.array(part), pa.array(number)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "part", "block"])

    turns = -(-queries.count() // block)
    turn = F.pmod(F.xxhash64("id"), F.lit(max(1, turns))).cast("int")
    asked = queries.select("id", "vector").mapInArrow(route, f"id {kind}, vector {vector}, part int, block int").withColumn("turn", turn)
    number = F.pmod(F.xxhash64("id"), F.element_at(F.lit(blocks.tolist()), F.col("part") + 1)).cast("int")
    every_turn = F.explode(F.sequence(F.lit(0), F.lit(max(1, turns) - 1)))
    searched = index.rows.select("id", "vector", "part", number.alias("block"), every_turn.alias("turn"))

    def compare(asked: pa.Table, searched: pa.Table) -> pa.Table:
        found = _best(asked, searched, width, k)
        return pa.table(found, names=["query_id", "vec_id", "score"])

    meeting = ["part", "block", "turn"]
    best = asked.groupBy(*meeting).cogroup(searched.groupBy(*meeting)).applyInArrow(compare, answer)
    once = best.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _best(asked: pa.Table, searched: pa.Table, width: int, k: int) -> list[pa.Array]:
    """For each query the ids and cosines of the ``k`` nearest rows, and of those that tie with the last.

    A matrix product finds all rows that can be among them. Their cosines are then
    computed one by one in a fixed order, so that equal vectors get equal scores in every task.
    """
    queries, ids = asked["id"].combine_chunks(), searched["id"].combine_chunks()
    if not len(queries) or not len(ids):
        return [queries[:0], ids[:0], pa.array([], pa.float64())]
    x, y = (matrix(t["vector"], width).astype(np.float64) for t in (asked, searched))
    y_size, rank = np.sqrt((y * y).sum(1)), np.argsort(np.argsort(ids.to_numpy(zero_copy_only=False), kind="stable"))
    own = pc.index_in(queries, ids).to_numpy(zero_copy_only=False)
    _, copies = np.unique(ids.to_numpy(zero_copy_only=False), return_counts=True)
    most = min(len(y), (k + 1) * int(copies.max()))
    row, hit, score = [], [], []
    for start in range(0, len(x), 256):
        near = (x[start : start + 256] @ y.T) / y_size
        least = np.partition(near, len(y) - most, axis=1)[:, len(y) - most]
        for i, (cosines, bar) in enumerate(zip(near, least, strict=True), start):
            rows = np.flatnonzero(cosines >= bar - 1e-9 * abs(x[i]).max() * width)
            exact = (y[rows] * x[i]).sum(1) / (np.sqrt((x[i] * x[i]).sum()) * y_size[rows])
            if own[i] == own[i]:
                other = ids.take(pa.array(rows)).to_numpy(zero_copy_only=False) != queries[i].as_py()
                rows, exact = rows[other], exact[other]
            first = np.lexsort((rank[rows], -exact))[: most]
            row.append(np.full(len(first), i))
            hit.append(rows[first])
            score.append(exact[first])
    return [queries.take(pa.array(np.concatenate(row))), ids.take(pa.array(np.concatenate(hit))), pa.array(np.concatenate(score))]
