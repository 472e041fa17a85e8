"""Fingerprint texts by closed syncmers over words, in DataFrame operations only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kpiwright.llm.common import let, saved

#: Words in a k-mer.
KMER = 4
#: A fingerprint keeps one anchor in so many, those with the least hashes, which is one in about 16 words.
RATE = 8
#: Anchors that it keeps at least, if the text has them.
LEAST = 64
#: Words by which the distance of two anchors may differ between texts that share them.
DRIFT = 32
_PLACE = (1 << 32) - 1
_BELOW = (1 << 63) // RATE
#: Rows that one range of ids holds when rows look at their neighbours.
RANGE_ROWS = 4000


def anchors(text: Column, kmer: int = KMER) -> Column:
    """Closed syncmers of a text, as an array of (at, hash).

    ``at`` numbers the words from 0. A run of ``kmer`` words is an anchor when
    its least word hash stands first or last in it. That depends on these words
    alone, so a passage keeps its anchors wherever it moves, at the same
    distances from each other. A text without such a run, which has five words
    at most, has each word as an anchor.
    """
    hashes = F.transform(F.split(F.trim(F.regexp_replace(text, r"^\s+", "")), r"\s+"), lambda w: F.xxhash64(w))

    def chosen(h: Column) -> Column:
        def closed(i: Column) -> Column:
            inner = reduce(F.least, [h[i + j] for j in range(1, kmer - 1)])
            return F.least(h[i], h[i + (kmer - 1)]) <= inner

        def anchor(i: Column) -> Column:
            return F.struct(i.alias("at"), F.xxhash64(*[h[i + j] for j in range(kmer)]).alias("hash"))

        runs = F.transform(F.filter(F.sequence(F.lit(0), F.size(h) - kmer), closed), anchor)
        single = F.transform(h, lambda w, i: F.struct(i.alias("at"), w.alias("hash")))
        return F.when(F.size(h) >= kmer, let(runs, lambda r: F.when(F.size(r) > 0, r).otherwise(single))).otherwise(single)

    return F.when(F.length(F.trim(text)) > 0, let(hashes, chosen)).otherwise(F.array().cast("array<struct<at:int,hash:bigint>>"))


def sketch(text: Column, kmer: int = KMER) -> Column:
    """The anchors of a text with the least hashes, each with its first place; null counts as empty.

    They are sorted numbers: 31 bits of hash above 32 bits of place. Their count
    grows with the text, so a passage leaves its trace in texts of any length.
    """
    packed = F.transform(
        anchors(F.coalesce(text, F.lit("")), kmer), lambda a: F.shiftleft(a["hash"].bitwiseAND(F.lit((1 << 31) - 1)), 32) + a["at"]
    )

    def first(s: Column) -> Column:
        return F.filter(s, lambda x, i: (i == 0) | (_hash(x) != F.coalesce(_hash(F.get(s, i - 1)), F.lit(-1))))

    return F.filter(let(F.sort_array(packed), first), lambda x, i: (i < LEAST) | (x < _BELOW))


def _hash(x: Column) -> Column:
    return F.shiftright(x, 32)


def fingerprint(sketch: Column) -> Column:
    """A sketch as a string of eight hex digits of hash and eight of place for each anchor."""
    return F.array_join(F.transform(sketch, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of anchors that two texts have in common in the same arrangement; 1 for two texts without any.

    Shared anchors count when they lie at the same distances from each other in
    both texts, give or take ``DRIFT`` words; of several such groups the largest
    counts. So a passage may move as a whole and small insertions do no harm,
    but texts with their sections in another order are less alike.
    """

    def limit(s: Column) -> Column:
        """Up to here a sketch has all anchors of its text."""
        return F.when(F.size(s) < LEAST, (1 << 63) - 1).otherwise(F.greatest(F.lit(_BELOW - 1), F.get(s, F.size(s) - 1).bitwiseOR(F.lit(_PLACE))))

    def compared(both: Column) -> Column:
        most = F.least(limit(both["a"]), limit(both["b"]))
        # Places stay below 2**31, so an anchor of ``b`` follows the same one of ``a``.
        ours, theirs = F.filter(both["a"], lambda x: x <= most), F.transform(F.filter(both["b"], lambda x: x <= most), lambda x: x + (1 << 31))
        return let(F.sort_array(F.concat(ours, theirs)), share)

    def share(s: Column) -> Column:
        shifts = F.transform(s, lambda x, i: F.when(_hash(x) == _hash(F.get(s, i + 1)), F.get(s, i + 1) - x))
        agreeing = let(F.array_compact(shifts), lambda d: F.struct(F.size(d).alias("all"), F.greatest(_most(d, 0), _most(d, DRIFT)).alias("most")))
        return F.when(F.size(s) == 0, 1.0).otherwise(let(agreeing, lambda n: n["most"] / (F.size(s) - n["all"])))

    return let(F.struct(a.alias("a"), b.alias("b")), compared)


def _most(shifts: Column, offset: int) -> Column:
    """How many of the shifts fall into the fullest of the ranges of twice ``DRIFT`` that begin at ``offset``."""

    def longest(g: Column) -> Column:
        starts = F.array_compact(F.transform(g, lambda x, i: F.when((i == 0) | (x != F.coalesce(F.get(g, i - 1), F.lit(-1))), i)))
        return let(starts, lambda at: F.array_max(F.transform(at, lambda x, i: F.coalesce(F.get(at, i + 1), F.size(g)) - x)))

    return F.coalesce(let(F.sort_array(F.transform(shifts, lambda x: F.floor((x + offset) / (2 * DRIFT)))), longest), F.lit(0))


def with_next(rows: DataFrame, order: str, value: str, *, range_rows: int = RANGE_ROWS) -> tuple[DataFrame, WindowSpec]:
    """Add ``next``, the ``value`` of the row that follows in descending ``order``; the first follows the last.

    ``order`` is an integer column; rows without one come last, and rows that
    share one follow each other by the value's hash. The rows are cut into
    ranges of ``order``. The top row of each range is also sent to the range
    above it, so that every row finds its follower inside its own range, and
    one shuffle suffices. Those copies have ``guest`` set; drop them after
    adding further columns over the returned window.
    """
    key = F.coalesce(F.col(order).cast("long"), F.lit(-(2**62)))
    low, high, n = rows.agg(F.min(order), F.max(order), F.count("*")).first()
    width = max(1, ((high or 0) - (low or 0) + 1) * range_rows // max(n, 1))
    span = F.coalesce(F.floor((F.col(order) - (low or 0)) / width), F.lit(-1)).cast("long")
    rows = rows.withColumns({"_key": key, "_range": span})
    tops = rows.groupBy("_range").agg(F.max("_key").alias("_top"))
    up, all_up = Window.orderBy("_range"), Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tops = saved(tops.withColumn("_above", F.coalesce(F.lead("_range").over(up), F.first("_range").over(all_up))), "range_tops")
    places = F.when(F.col("_key") == F.col("_top"), F.array("_range", "_above")).otherwise(F.array("_range"))
    placed = rows.join(tops, "_range").select(*rows.columns, F.posexplode(places).alias("guest", "_place"))
    after = Window.partitionBy("_place").orderBy("guest", F.desc("_key"), F.xxhash64(value))
    return placed.withColumn("next", F.lead(value).over(after)), after
