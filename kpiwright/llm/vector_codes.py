"""Compress vectors to short codes: one codebook per part of the vector, trained by k-means on integers.

The nearest entry of a codebook is found by slicing and intersecting. For every
dimension the codebook keeps its sorted coordinates, and for every place in that
order a bit mask of the entries before it. A radius around a point selects a range
per dimension, two masks give the entries in that range, and the masks of all
dimensions ANDed leave the few entries in the cube around the point. Only these
are measured. All arithmetic is on integers, so results are exact and the same on
any cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwright.llm.common import saved, with_python
from kpiwright.llm.vectors import common_width, is_finite, matrix


@dataclass(frozen=True)
class Codebook:
    """Entries for one part of the vectors, one row each."""

    entries: np.ndarray

    @cached_property
    def _slices(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per dimension the sorted coordinates, and the mask of the entries before each place in that order."""
        count = len(self.entries)
        bits = np.zeros((count, (count + 63) // 64), np.uint64)
        index = np.arange(count)
        bits[index, index // 64] = np.uint64(1) << (index % 64).astype(np.uint64)
        out = []
        for coordinates in self.entries.T:
            order = np.argsort(coordinates, kind="stable")
            before = np.zeros((count + 1, bits.shape[1]), np.uint64)
            np.bitwise_or.accumulate(bits[order], axis=0, out=before[1:])
            out.append((coordinates[order], before))
        return out

    @cached_property
    def first_radius(self) -> int:
        """Half the usual distance between two entries."""
        apart = ((self.entries[:, None] - self.entries[None]) ** 2).sum(2)
        return int(np.sqrt(np.median(apart))) // 2 + 1

    def candidates(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Masks of the entries that differ from a point by at most its radius in every dimension."""
        masks = np.full((len(points), (len(self.entries) + 63) // 64), ~np.uint64(0))
        for x, (coordinates, before) in zip(points.T, self._slices, strict=True):
            low = np.searchsorted(coordinates, x - radius, "left")
            high = np.searchsorted(coordinates, x + radius, "right")
            masks &= before[high] ^ before[low]
        return masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry for every point, the lower one of equals, and its squared distance.

        A point whose best candidate lies within its radius is done. Otherwise the
        radius grows to that candidate, beyond which no better one can be, or
        doubles if the cube was empty.
        """
        index, error = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        radius, still = np.full(len(points), self.first_radius), np.arange(len(points))
        while len(still):
            x = points[still]
            masks = self.candidates(x, radius[still])
            best, entry = np.full(len(still), np.iinfo(np.int64).max), np.zeros(len(still), np.int64)
            for j, centre in enumerate(self.entries):
                rows = np.flatnonzero(masks[:, j // 64] >> np.uint64(j % 64) & np.uint64(1))
                apart = ((x[rows] - centre) ** 2).sum(1)
                closer = apart < best[rows]
                best[rows[closer]], entry[rows[closer]] = apart[closer], j
            index[still], error[still] = entry, best
            found = best < np.iinfo(np.int64).max
            done = found & (best <= radius[still] ** 2)
            reach = np.sqrt(np.where(found, best, 0)).astype(np.int64) + 1
            radius[still] = np.where(found, reach, radius[still] * 2)
            still = still[~done]
        return index, error


@dataclass(frozen=True)
class VectorCodes:
    """What :func:`compress_vectors` returns.

    ``codes``: a row per vector with its id and label, ``code`` (an entry per
    part) and ``error``, the squared distance to the entries. ``codebooks``: one
    per part.
    """

    codes: DataFrame
    codebooks: list[Codebook]

    def components(self) -> list[int]:
        """All numbers of the codebooks by part, entry and place."""
        return [int(x) for book in self.codebooks for x in book.entries.ravel()]


def compress_vectors(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> VectorCodes:
    """Train codebooks on all ``vectors`` and encode each of them.

    Components count in units of 1/``scale``, rounded down. A codebook starts as
    that part of the vectors with the least ids; every round moves its entries to
    the rounded-down mean of the parts nearest to them, and entries without any
    stay. Each round is one pass over the table, from which only sums per entry
    travel.

    Vectors that are null, empty or not finite are left out, and so are those whose
    length differs from the vector with the least id. If the length is no multiple of
    ``parts``, some parts are longer by one. Components too large for errors to fit in
    64 bits are held at the largest that do. Repeated rows are encoded each; an empty
    table gives no codes and no codebooks.
    """
    with_python(vectors)
    usable = vectors.where(is_finite(vector_col))
    width = common_width(usable, id_col, vector_col)
    schema = f"id {vectors.schema[id_col].dataType.simpleString()}, label {vectors.schema[label_col].dataType.simpleString()}"
    if not width:
        return VectorCodes(vectors.sparkSession.createDataFrame([], f"{schema}, code array<int>, error long"), [])
    largest = int(np.sqrt(2**61 / width))
    units = F.transform(vector_col, lambda x: F.greatest(F.lit(-largest), F.least(F.lit(largest), F.floor(x.cast("double") * scale))).cast("int"))
    points = saved(usable.where(F.size(vector_col) == width).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), units.alias("point")), "vector_points")

    edges = [width * i // parts for i in range(parts + 1)]
    first = points.orderBy(F.col("id").asc_nulls_last(), "point").select("point").limit(entries).collect()
    start = np.array([r.point for r in first], np.int64)
    books = [Codebook(start[:, a:b]) for a, b in zip(edges, edges[1:])]
    for _ in range(rounds):
        books = _moved(points, books, edges)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["point"], width).astype(np.int64)
            index, error = zip(*(book.nearest(x[:, a:b]) for book, a, b in zip(books, edges, edges[1:])), strict=True)
            code = pa.ListArray.from_arrays(np.arange(0, parts * len(x) + 1, parts, dtype=np.int32), pa.array(np.stack(index, 1).ravel(), pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], code, pa.array(sum(error))], ["id", "label", "code", "error"])

    return VectorCodes(saved(points.mapInArrow(encode, f"{schema}, code array<int>, error long"), "vector_codes"), books)


def _moved(points: DataFrame, books: list[Codebook], edges: list[int]) -> list[Codebook]:
    """The codebooks after one round of k-means over all points."""
    width, longest = edges[-1], max(b - a for a, b in zip(edges, edges[1:]))
    places = [f"s{i}" for i in range(longest)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(books), len(books[0].entries), longest + 1), np.int64)
        for batch in batches:
            x = matrix(batch["point"], width).astype(np.int64)
            for part, (book, a, b) in enumerate(zip(books, edges, edges[1:])):
                index, _ = book.nearest(x[:, a:b])
                np.add.at(sums[part], index, np.pad(x[:, a:b], ((0, 0), (1, longest - b + a)), constant_values=((0, 0), (1, 0))))
        part, entry = np.nonzero(sums[:, :, 0])
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), *map(pa.array, sums[part, entry].T)], ["part", "entry", "n", *places])

    numbers = ", ".join(f"{c} long" for c in ["part", "entry", "n", *places])
    total = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ["n", *places]]
    new = [book.entries.copy() for book in books]
    for r in points.select("point").mapInArrow(add_up, numbers).groupBy("part", "entry").agg(*total).collect():
        size = new[r.part].shape[1]
        new[r.part][r.entry] = [int(r[c]) // int(r.n) for c in places[:size]]
    return [Codebook(entries) for entries in new]
