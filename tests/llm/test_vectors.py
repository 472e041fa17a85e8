"""Codes and neighbours of small invented vectors, against brute force."""

import math
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from kpiwright.llm import neighbours, vector_codes
from kpiwright.llm.common import table
from tests.conftest import data_dir

SCHEMA = "vec_id long, embedding array<float>, label int, id string, point string, part int"
random.seed(5)
VECTORS = [[round(random.gauss(0, 1), 3) for _ in range(6)] for _ in range(90)]
ODD = [None, [], [None] * 6, [1.0, math.nan, 0.0, 0.0, 0.0, 0.0], [1.0, math.inf, 0.0, 0.0, 0.0, 0.0], [1.0, 2.0], [0.0] * 6]


@pytest.fixture(scope="module")
def vectors(spark):
    """Equal and scaled vectors, vectors of no use, null labels, and columns with clashing names."""
    vectors = [*VECTORS, VECTORS[0], VECTORS[0], [2 * x for x in VECTORS[1]], *ODD]
    rows = [(i, v, None if i % 4 == 0 else i % 3, "i", "p", 7) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def kept(vectors):
    rows = sorted((r.vec_id, r.embedding) for r in vectors.collect() if r.embedding and len(r.embedding) == 6)
    return [(i, v) for i, v in rows if all(x is not None and math.isfinite(x) for x in v)]


def apart(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


@pytest.mark.parametrize(("parts", "entries"), [(2, 5), (3, 70), (4, 3), (1, 200)])
def test_codes_match_brute_force(vectors, parts, entries):
    edges = [6 * i // parts for i in range(parts + 1)]
    points = {i: [math.floor(4096 * x) for x in v] for i, v in kept(vectors)}
    codes, errors, numbers = {i: [] for i in points}, dict.fromkeys(points, 0), []
    for a, b in zip(edges, edges[1:]):
        x = {i: p[a:b] for i, p in points.items()}
        book = [x[i] for i in sorted(x)[:entries]]

        def nearest(p, book=book):
            return min(range(len(book)), key=lambda j: (apart(p, book[j]), j))

        for _ in range(6):
            members = [[] for _ in book]
            for p in x.values():
                members[nearest(p)].append(p)
            book[:] = [[sum(c) // len(m) for c in zip(*m)] if m else e for m, e in zip(members, book)]
        for i, p in x.items():
            codes[i].append(nearest(p))
            errors[i] += apart(p, book[nearest(p)])
        numbers += [c for e in book for c in e]
    found = vector_codes.compress_vectors(vectors, parts=parts, entries=entries)
    assert {r.id: (r.code, r.error) for r in found.codes.collect()} == {i: (codes[i], errors[i]) for i in points}
    assert found.components() == numbers


def test_codes_of_huge_components_and_of_no_vectors(spark, vectors):
    huge = spark.createDataFrame([(1, [3e38, -3e38], 0), (2, [0.0, 1.0], 0), (2, [0.0, 1.0], 0)], "vec_id long, embedding array<float>, label int")
    assert sorted(r.error for r in vector_codes.compress_vectors(huge, parts=2).codes.collect()) == [0, 0, 0]
    empty = vector_codes.compress_vectors(vectors.limit(0))
    assert empty.codes.count() == 0 and empty.components() == []


def nearest_by_brute_force(rows, queries, k):
    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.sqrt(apart(a, [0] * len(a)) * apart(b, [0] * len(b)))

    out = {}
    for q in queries:
        scores = [(-round(cosine(rows[q], v), 12), i) for i, v in rows.items() if i != q]
        out[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


@pytest.mark.parametrize("block", [1000, 7])
def test_neighbours_match_brute_force_when_all_partitions_are_searched(vectors, block):
    index = neighbours.index_vectors(vectors, partitions=4, recall=1.0)
    index = replace(index, router=replace(index.router, probes=4))
    found = neighbours.nearest_neighbours(index, index.rows.where("id % 2 = 0"), block=block)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 12)))
    rows = {i: v for i, v in kept(vectors) if any(v)}
    assert got == nearest_by_brute_force(rows, [i for i in rows if i % 2 == 0], 5)


def test_neighbours_in_tiny_and_empty_tables(vectors):
    for n in (0, 1, 2, 4):
        index = neighbours.index_vectors(vectors.where(F.col("vec_id") < n))
        assert neighbours.nearest_neighbours(index, index.rows).count() == n * (n - 1)


def test_neighbours_with_repeated_ids(vectors):
    twice = vectors.unionByName(vectors)
    index, single = neighbours.index_vectors(twice, partitions=1), neighbours.index_vectors(vectors, partitions=1)
    expected = neighbours.nearest_neighbours(single, single.rows)
    assert sorted(neighbours.nearest_neighbours(index, index.rows).collect()) == sorted(expected.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_neighbours_are_found_through_the_probable_partitions(spark, scale):
    embeddings = table(spark, data_dir(scale), "embeddings")
    index = neighbours.index_vectors(embeddings)
    queries = index.rows.where("id % 50 = 0")
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(index, queries).collect()}
    rows = {r.vec_id: r.embedding for r in embeddings.collect()}
    true = {(q, i) for q, near in nearest_by_brute_force(rows, [i for i in rows if i % 50 == 0], 5).items() for i, _ in near}
    assert len(found) == len(true) and len(found & true) >= 0.9 * len(true)
    assert index.router.probes < 32
