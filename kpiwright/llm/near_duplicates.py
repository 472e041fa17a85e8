"""Group texts whose word shingles overlap, with signature trees over bounded blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from kpiwright.llm.common import packed, saved, slices, unpacked, with_python
from kpiwright.llm.graph import components

SHINGLE = 5
#: Texts link from this share of common shingles on, in hundredths.
PERCENT = 80
#: Signatures per text and hashes in each: a pair at the threshold shares none with a probability below 1e-11.
BANDS, HASHES = 38, 3
#: Texts that one task compares with each other.
BLOCK = 2000
#: Texts of a divided block that all its parts hold, to tie them together.
PIVOTS = 8
_BITS = 1024
_ODD, _ADD = np.random.default_rng(5).integers(0, 2**32, (2, BANDS * HASHES), np.uint32)
_ODD |= np.uint32(1)
#: Bits of the sieve that keeps unwanted texts from being shuffled.
SIEVE = 2**24
_PLACE = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; of the whole text if it has fewer."""
    found = text.encode().lower().split() if text else []
    if not found:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(size, len(h))
    runs = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        runs = (runs ^ (runs >> np.uint64(29))) * _PLACE[i % len(_PLACE)] + h[i : i + len(runs)]
    return np.unique(runs ^ (runs >> np.uint64(32)))


def signatures(found: np.ndarray) -> list[int]:
    """One number for each band: equal in two texts when their least hashes agree under all of its functions."""
    small = (found * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_ODD), 2**32 - 1, np.uint32)
    for at in range(0, len(small), 4096):
        mixed = small[at : at + 4096, None] * _ODD + _ADD
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x2C1B3C6D)
        mixed ^= mixed >> np.uint32(12)
        least = np.minimum(least, mixed.min(0))
    bands = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in least.reshape(BANDS, HASHES).T.astype(np.uint64):
        bands = (bands ^ (bands >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + column
    return bands.view(np.int64).tolist()


class _Node:
    """A signature tree: what all texts below have in common, what any of them has, and their sizes."""

    __slots__ = ("any", "all", "low", "high", "below", "item")

    def __init__(self, below: list[_Node], item: int = -1, size: int = 0, bits: int = 0) -> None:
        self.below, self.item = below, item
        self.any = self.all = bits
        self.low = self.high = size
        if below:
            self.any, self.all = 0, -1
            for n in below:
                self.any |= n.any
                self.all &= n.all
            self.low, self.high = min(n.low for n in below), max(n.high for n in below)


def linked(sets: list[np.ndarray], percent: int = PERCENT, fan: int = 8) -> list[tuple[int, int]]:
    """Pairs that tie every set to one other of its component, if it has any.

    A set is a sorted array of distinct hashes. Walks pairs of tree nodes and leaves out those whose greatest possible
    overlap is too small, and those already connected.
    """
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    def bits(s: np.ndarray) -> int:
        flags = np.zeros(_BITS, bool)
        flags[s % np.uint64(_BITS)] = True
        return int.from_bytes(np.packbits(flags).tobytes(), "big")

    order = sorted((i for i in range(len(sets)) if len(sets[i])), key=lambda i: len(sets[i]))
    level = [_Node([], i, len(sets[i]), bits(sets[i])) for i in order]
    while len(level) > 1:
        level = [_Node(level[i : i + fan]) for i in range(0, len(level), fan)]
    todo = [(n, n) for n in level]
    while todo:
        a, b = todo.pop()
        if a is not b:
            most = min(a.high - (a.all & ~b.any).bit_count(), b.high - (b.all & ~a.any).bit_count())
            if (100 + percent) * most < percent * (a.low + b.low):
                continue
        if not a.below and not b.below:
            if a is b or find(a.item) == find(b.item):
                continue
            x, y = sets[a.item], sets[b.item]
            both = len(np.intersect1d(x, y, assume_unique=True))
            if 100 * both >= percent * (len(x) + len(y) - both):
                root[find(a.item)] = find(b.item)
        elif a is b:
            todo += [*combinations(a.below, 2), *((n, n) for n in a.below if n.below)]
        else:
            todo += [(x, y) for x in a.below or [a] for y in b.below or [b]]
    return [(i, find(i)) for i in order if find(i) != i]


def _compare(rows: DataFrame, *key: str) -> DataFrame:
    """Links among the texts of each block."""

    def within(block: pa.Table) -> pa.Table:
        nodes = block.column("node").to_pylist()
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in block.column("shingles")]
        pairs = linked(sets)
        return pa.table({"a": pa.array([nodes[i] for i, _ in pairs], pa.int64()), "b": pa.array([nodes[j] for _, j in pairs], pa.int64())})

    return rows.groupBy(*key).applyInArrow(within, "a long, b long")


def group_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Two texts link when they share at least ``PERCENT`` hundredths of their
    distinct shingles; ``component_id`` is the least id that links lead to. Words
    are runs of non-space characters with A-Z in lower case. Null and empty
    texts have no shingles and stay alone, each under its own id. Equal texts
    are one node from the start, however many they are.

    Signatures bring possible partners together. In a first round every text
    goes to one block, that of its least partner, where a signature tree finds
    the links; blocks over ``BLOCK`` texts are divided and tied together by a
    few texts that all parts hold. The second round takes every signature whose
    texts are still in different components. Texts that such signatures connect
    are compared as one block; where that would be over ``BLOCK`` texts, by
    signature and in tiles of bounded size. So no link is lost.
    """
    with_python(docs)
    id_type = docs.schema[id_col].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            nodes, sizes, bands = [], [], []
            for text in batch.column(2):
                found = shingles(text.as_py())
                sizes.append(len(found))
                nodes.append(xxh3_64_intdigest(found.tobytes()) - 2**63 if len(found) else None)
                bands.append(signatures(found) if len(found) * (100 - PERCENT) >= PERCENT else None)
            arrays = [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "text_hash", "n_shingles", "node", "bands"])

    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    seen = saved(texts.mapInArrow(describe, f"id {id_type}, text_hash long, n_shingles long, node long, bands array<long>"), "shingle_signatures")

    one_each = seen.where("bands is not null").select("node", "text_hash", "bands").dropDuplicates(["node"])
    members = one_each.select("node", "text_hash", F.explode("bands").alias("band"))
    whole = F.bit_xor(F.xxhash64("node")).alias("total")
    # Aggregates that join their own rows are saved first: then nothing but shuffles meets in the
    # join, and Spark can divide the rows of a crowded key over many tasks.
    shared = saved(members.groupBy("band").agg(F.count("*").alias("n"), F.min("node").alias("lead"), whole).where("n > 1"), "shingle_bands")
    members = saved(members.join(shared, "band"), "shingle_members")

    own = saved(members.groupBy("node").agg(F.min("lead").alias("lead"), F.min("text_hash").alias("text_hash")), "shingle_blocks")
    sets = saved(_sets(texts, own), "shingle_sets")
    sizes = own.groupBy("lead").agg(F.count("*").alias("held")).where("held > 1")
    parts = F.ceil(F.col("held") / BLOCK)
    pivot = (parts > 1) & (F.pmod(F.xxhash64("node"), "held") < PIVOTS)
    part = F.when(pivot, F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(F.array(F.pmod(F.xxhash64(F.lit(1), "node"), parts)))
    blocks = own.join(sizes, "lead").select("node", "lead", F.explode(part).alias("part"))
    first = saved(_compare(blocks.join(sets, "node"), "lead", "part"), "shingle_links")

    roots = components(first)
    placed = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    ends = placed.groupBy("band").agg(F.min("root").alias("one"), F.max("root").alias("other")).where("one != other")
    placed = saved(placed.join(ends.select("band", "one"), "band").select("band", "n", "total", "node", "root", "one"), "shingle_open")
    clouds = components(placed.select(F.col("root").alias("a"), F.col("one").alias("b"))).select(F.col("node").alias("root"), F.col("root").alias("cloud"))
    placed = saved(placed.join(clouds, "root", "left").withColumn("cloud", F.coalesce("cloud", "root")), "shingle_placed")
    sizes = saved(placed.groupBy("cloud").agg(F.approx_count_distinct("node").alias("held")), "shingle_cloud_sizes")
    placed = saved(placed.join(sizes, "cloud"), "shingle_clouds")
    zero = F.lit(0).cast("long")
    whole = placed.where(F.col("held") <= BLOCK).select("node", F.col("cloud").alias("band"), zero.alias("low"), zero.alias("high")).distinct()
    crowded = placed.where(F.col("held") > BLOCK)
    tiles = F.ceil(F.col("n") / BLOCK)
    tile = F.pmod(F.xxhash64(F.lit(2), "node"), tiles)
    crowded = crowded.join(crowded.groupBy("n", "total").agg(F.min("band").alias("band")).select("band"), "band", "leftsemi")
    crowded = crowded.withColumns({"tile": tile, "other": F.explode(F.sequence(zero, tiles - 1))})
    crowded = crowded.select("node", "band", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    second = _compare(whole.unionByName(crowded).join(sets, "node"), "band", "low", "high")

    roots = components(first.unionByName(second))
    placed = seen.select("id", "n_shingles", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = placed.where("root is not null").groupBy("root").agg(F.min("id").alias("least"))
    component = F.coalesce("least", "id").alias("component_id")
    return placed.join(least, "root", "left").select(F.col("id").alias(id_col), "n_shingles", component)


def _sieve(wanted: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A function that is true for the hashes of all ``wanted`` texts and for few others.

    It looks them up in a bit map of fixed size. The more texts are wanted, the more others pass; they drop out later.
    """
    place = F.pmod("text_hash", F.lit(SIEVE))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    filled = wanted.groupBy((F.floor(place / 64)).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    words = np.zeros(SIEVE // 64, np.int64)
    words[filled["word"].to_numpy()] = filled["bits"].to_numpy()
    words = words.view(np.uint64)

    def passes(hashes: np.ndarray) -> np.ndarray:
        place = hashes % SIEVE
        return (words[place // 64] >> (place % 64).astype(np.uint64) & np.uint64(1)).astype(bool)

    return passes


def _sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingles of the wanted texts, by node."""
    passes = _sieve(wanted)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            held = batch.filter(pa.array(passes(batch.column(0).to_numpy())))
            yield pa.RecordBatch.from_arrays([held.column(0), packed(held.column(1))], ["text_hash", "packed"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [shingles(t) for t in unpacked(batch.column(0))]
            nodes = [xxh3_64_intdigest(s.tobytes()) - 2**63 for s in found]
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())], ["node", "shingles"])

    held = texts.select("text_hash", "text").mapInArrow(pick, "text_hash long, packed binary")
    picked = held.join(wanted.select("text_hash"), "text_hash", "leftsemi").dropDuplicates(["text_hash"])
    return picked.select("packed").mapInArrow(describe, "node long, shingles binary")
