"""Mix sources to target weights in fixed-length blocks of words."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

from kpiwright.llm.common import let, saved, with_python

WEIGHTS = (5, 2, 1)
#: Words in a block, and blocks in an output shard.
BLOCK_WORDS = 256
SHARD_BLOCKS = 4096
MOST_REPEATS = 3
_SPACE = r"\x20\x09-\x0D"
#: Parts into which every source is cut to number its words without one long scan.
PARTS = 256


def targets(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by weight; no share exceeds ``most`` times its size.

    The weights repeat over the sources in the given order. What a capped
    source cannot take is shared again by weight among the others.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    result = [0.0] * len(sizes)
    total, open_weight = float(sum(sizes)), float(sum(weight))
    # Sources reach their cap in the order of cap per weight, so one pass settles them.
    for i in sorted(range(len(sizes)), key=lambda i: sizes[i] / weight[i]):
        result[i] = min(float(most * sizes[i]), total * weight[i] / open_weight)
        total -= result[i]
        open_weight -= weight[i]
    return result


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(size)`` sends each index.

    A four-round Feistel network over the next power of four; indexes that
    land outside the range go through it again until they are inside.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.ones(len(out), bool)
    while todo.any():
        h, m, k = half[todo], mask[todo], key[todo]
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(1, 5):
            x = (right + k) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn)
            x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((x ^ (x >> np.uint64(32))) & m)
        out[todo] = (left << h) | right
        todo &= out >= size
    return out.astype(np.int64)


@pandas_udf(LongType())
def _slot(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
    return pd.Series(permuted(index.to_numpy("int64"), size.to_numpy("uint64"), key.to_numpy("int64").astype(np.uint64)))


def _plan(sizes: list[int], weights: tuple[int, ...], block_words: int, seed: int) -> list[tuple]:
    """What each source contributes: a row of ``_PLAN`` by its position.

    The last block of a source is short. Knowing its place in the final,
    partial pass makes the words taken meet the rounded target exactly.
    """
    rows, first = [], 0
    for no, (size, target) in enumerate(zip(sizes, targets(sizes, weights), strict=True)):
        blocks = -(-size // block_words)
        passes, rest = divmod(round(target), size) if size else (0, 0)
        missing = blocks * block_words - size
        key = seed * 1_000_003 + no * 101 + passes
        short_at = int(permuted(np.array([blocks - 1]), np.array([blocks], np.uint64), np.array([key], np.uint64))[0]) if blocks else 0
        last = -(-rest // block_words)
        if rest and short_at < last:
            last = min(blocks, -(-(rest + missing) // block_words))
        rows.append((no, size, target, blocks, passes, rest, short_at, missing, first))
        first += passes * blocks + last
    return [(*row, first) for row in rows]


_PLAN = (
    "source_no int, source_size long, target double, blocks long, passes long, rest long, "
    "short_at long, missing long, first_slot long, all_slots long"
)


def mix(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    row_col: str | None = None,
    weights: tuple[int, ...] = WEIGHTS,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """Plan a mixture of all documents; returns its pieces and a summary per document.

    Words are runs of non-space characters; null and empty texts have none.
    Each source's documents are laid end to end, in a pseudorandom order, and
    cut into blocks of ``block_words``. A source passes over its blocks as often
    as its target asks; in each pass a pseudorandom permutation of the block
    index gives every block its slot. A permutation of all slots then deals them
    to output shards of ``shard_blocks`` slots, so that the counts of the
    sources in a shard are multinomial draws without replacement, and every
    source's total is exact.

    The first result has one row per shard, slot and piece of a document:
    ``shard, slot, at, source_no, block, row, first_word, words`` (``at`` counts
    words from the start of the slot, ``first_word`` from the start of the
    document). The second has one row per document:
    ``row``, the id, ``size``, ``source_size``, ``target`` and ``taken``, the words
    that the mixture takes from it, repeats counted, at most three times its
    size. ``row`` numbers the rows, since ids may repeat or be null; it is the
    order of ``docs`` as read, or column ``row_col`` if given, a unique number. Sources weigh in the order of their names' code
    points, null last. Equal tables give equal mixtures. An empty table gives
    none. Sources are a catalogue of a few thousand names at most: their sizes
    pass through the driver, documents never do.
    """
    spark = with_python(docs)
    size = F.coalesce(F.regexp_count(text_col, F.lit(f"[^{_SPACE}]+")), F.lit(0)).cast("long")
    row = F.col(row_col) if row_col else F.monotonically_increasing_id()
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"), F.xxhash64(text_col).alias("hash"), row.alias("row"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64(F.lit(seed), "id", "hash"), F.lit(PARTS)))
    rows = saved(rows, "mix_rows")

    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("words"))
    found = sorted(parts.groupBy("source").agg(F.sum("words")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    names = spark.createDataFrame([(r[0], no) for no, r in enumerate(found)], "source string, source_no int")
    plan = spark.createDataFrame(_plan([r[1] for r in found], weights, block_words, seed), _PLAN)

    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("source", "part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base"))
    starts = starts.join(names, starts["source"].eqNullSafe(names["source"])).select(starts["source"], "source_no", "part", "base")
    within = Window.partitionBy("source", "part").orderBy("id", "hash", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(starts, placed["source"].eqNullSafe(starts["source"]) & (placed["part"] == starts["part"]))
    placed = saved(placed.select("row", "id", "size", "source_no", (F.col("base") + F.col("ahead")).alias("start")), "mix_placed")

    end = F.col("start") + F.col("size")
    span = F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))
    block_start = F.col("block") * block_words
    pieces = placed.where("size > 0").withColumn("block", F.explode(span))
    pieces = pieces.select(
        "source_no",
        "block",
        "row",
        F.greatest(F.lit(0), block_start - F.col("start")).alias("first_word"),
        F.greatest(F.lit(0), F.col("start") - block_start).alias("at"),
        (F.least(end, block_start + block_words) - F.greatest("start", block_start)).alias("held"),
    )
    taken = pieces.join(_slots(plan, block_words, shard_blocks, seed), ["source_no", "block"])
    words = F.least("held", F.col("take") - F.col("at"))
    taken = taken.where(words > 0).select("shard", "slot", "at", "source_no", "block", "row", "first_word", words.alias("words"))
    sums = taken.groupBy("row").agg(F.sum("words").alias("taken"))
    summary = (
        placed.join(plan, "source_no")
        .join(sums, "row", "left")
        .select("row", F.col("id").alias(id_col), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )
    return taken, summary


def mixed_texts(docs: DataFrame, *, text_col: str = "text", **options) -> DataFrame:
    """The mixture that ``mix`` plans, as texts: one row per shard, slot and piece of a document.

    Every row has the columns of its document, with only the piece's words in
    ``text_col`` and the space between them as it was, and besides ``shard``,
    ``slot``, ``at``, ``first_word`` and ``words``. What the mixture takes several
    times is there several times. A shard's rows lie together, by slot and place. Columns of
    ``docs`` with the names of these five are replaced.
    ``options`` are those of ``mix``.
    """
    # Saved, since a second reading may number the rows otherwise.
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "mix_texts")
    pieces, _ = mix(rows, text_col=text_col, row_col="_row", **options)
    place = ["shard", "slot", "at", "first_word", "words"]
    wanted = pieces.groupBy(F.col("row").alias("_row")).agg(F.collect_list(F.struct(*place)).alias("_pieces"))

    def cut(words: Column) -> Column:
        def piece(p: Column) -> Column:
            text = F.array_join(F.slice(words, (p["first_word"] + 1).cast("int"), p["words"].cast("int")), "")
            return F.struct(F.rtrim(text, F.lit(" \t\n\x0b\f\r")).alias("_text"), *[p[c].alias(c) for c in place])

        return F.transform("_pieces", piece)

    words = F.regexp_extract_all(text_col, F.lit(f"[^{_SPACE}]+[{_SPACE}]*"), 0)
    found = rows.join(wanted.hint("shuffle_hash"), "_row").withColumn("_piece", F.explode(let(words, cut)))
    kept = [F.col("_piece._text").alias(c) if c == text_col else F.col(c) for c in docs.columns if c not in place]
    found = found.select(*kept, *[f"_piece.{c}" for c in place])
    return found.repartition("shard").sortWithinPartitions("shard", "slot", "at")


def _slots(plan: DataFrame, block_words: int, shard_blocks: int, seed: int) -> DataFrame:
    """Each pass of each block that the mixture takes, with its shard, slot and words."""
    run = 1 << 16
    blocks = (
        plan.where("blocks > 0")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("passes"))))
        .withColumn("from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1, F.lit(run).cast("long"))))
        .repartition("source_no", "pass", "from")
        .withColumn("block", F.explode(F.sequence("from", F.least(F.col("from") + run, F.col("blocks")) - 1)))
        .withColumn("nth", _slot("block", "blocks", F.lit(seed * 1_000_003) + F.col("source_no") * 101 + F.col("pass")))
    )
    length = F.lit(block_words) - F.when(F.col("block") == F.col("blocks") - 1, F.col("missing")).otherwise(0)
    before = F.col("nth") * block_words - F.when(F.col("nth") > F.col("short_at"), F.col("missing")).otherwise(0)
    take = F.when(F.col("pass") < F.col("passes"), length).otherwise(F.least(length, F.col("rest") - before))
    number = F.col("first_slot") + F.col("pass") * F.col("blocks") + F.col("nth")
    dealt = blocks.withColumn("take", take).where("take > 0").withColumn("dealt", _slot(number, "all_slots", F.lit(seed)))
    shard = F.floor(F.col("dealt") / shard_blocks)
    return dealt.select("source_no", "block", "take", shard.alias("shard"), (F.col("dealt") % shard_blocks).alias("slot"))
