"""Remove long passages that occur more than once anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from kpiwright.llm.common import saved, with_python

#: Bytes of a passage, and of the first digit that tells passages apart.
LENGTH = 400
DIGIT = 64
#: Neighbouring starts that the second digit of a divided group judges together.
STRIDE = 19
#: Contexts of one anchor that a single task tells apart.
GROUP = 20_000


def anchors(data: bytes, length: int = LENGTH, digit: int = DIGIT) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group the suffix starts of a text by an anchor that lies in their first ``length`` bytes.

    A start's anchor is the ``digit``-byte string with the least hash among
    those in its window, the leftmost of equals. Equal windows thus have equal
    anchors at equal distances. Returns for each anchor its position, the first
    and the last start that it stands for, and the hash of its string.
    """
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none
    h = (np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    step = 1
    while step < digit:
        h = (h[:-step] ^ (h[:-step] >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9 + 2 * step) + h[step:]
        step *= 2
    h ^= h >> np.uint64(32)
    h *= np.uint64(0x94D049BB133111EB)
    ranked = (h & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(h), dtype=np.uint64)
    wide = length - digit + 1
    rows = np.full(-(-len(h) // wide) * wide, np.iinfo(np.uint64).max)
    rows[: len(h)] = ranked
    rows = rows.reshape(-1, wide)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(h) - wide + 1
    least = np.minimum(behind[:starts], ahead[wide - 1 : wide - 1 + starts])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(first[1:], starts) - 1
    return at[first], first, last, h[at[first]].view(np.int64)


def _hash(data: bytes) -> int:
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "little", signed=True)


def _batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in ddl.split(", "))])
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _rows(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
    return zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _place(at: int, start: int, last: int) -> int:
    """A range of starts and its anchor in one number; all lie within ``LENGTH`` bytes."""
    return start << 20 | (at - start) << 10 | (last - start)


def _range(place: int) -> tuple[int, int, int]:
    start = place >> 20
    return start + (place >> 10 & 1023), start, start + (place & 1023)


_RESULT = ("kept", "n_bytes", "n_removed", "n_spans")
_TEXT = "text_hash long, n_bytes long"
_FOUND = f"{_TEXT}, anchor long, whole long, place long"
_CONTEXT = f"{_FOUND}, same long, bytes binary"
_SPAN = f"{_TEXT}, place long"


def tell_apart(contexts: list[tuple[int, int, int, bytes]], length: int = LENGTH) -> list[list[tuple[int, int]]]:
    """For each context of one anchor, ranges of starts whose windows occur in another one as well.

    A context is (at, start, last, bytes from start on). Contexts are sorted into
    groups by the bytes that all windows of a range of starts share, then by
    halves of the range, so that each step compares more of the windows.
    Groups of one drop out, and equal contexts go on as one.
    """
    found: list[list[tuple[int, int]]] = [[] for _ in contexts]
    # Starts count backwards from the anchor here, so that they agree between texts.
    todo = [(0, max((at - start for at, start, _, _ in contexts), default=0), list(range(len(contexts))))]
    while todo:
        low, high, members = todo.pop()
        groups: dict[bytes, dict[tuple[int, int, bytes], list[int]]] = {}
        for i in members:
            at, start, last, data = contexts[i]
            first, final = max(start, at - high), min(last, at - low)
            if first <= final:
                shared = data[at - low - start : at - high - start + length]
                own = (at - first, at - final, data[first - start : final - start + length])
                groups.setdefault(shared, {}).setdefault(own, []).append(i)
        for alike in groups.values():
            for (far, near, _), same in alike.items():
                if len(same) > 1:
                    for i in same:
                        found[i].append((contexts[i][0] - far, contexts[i][0] - near))
            if len(alike) > 1 and low < high:
                middle, heads = (low + high) // 2, [same[0] for same in alike.values()]
                todo += [(low, middle, heads), (middle + 1, high, heads)]
    return found


def repeated_spans(docs: DataFrame, *, text_col: str = "text", length: int = LENGTH, group: int = GROUP) -> DataFrame:
    """Starts of all ``length``-byte strings that also start elsewhere in the corpus.

    One row per distinct text that has any: ``text_hash``, ``n_bytes`` and
    ``places``, packed ranges of such starts.

    The suffixes of all texts are sorted into groups digit by digit, most
    significant digit first, and only through ``length`` bytes; groups of one
    drop out after each pass. To save work on neighbours, the first digit is not
    the head of a suffix but the anchor inside its window, and all starts that
    share an anchor form one row. Rows with the same bytes around the anchor are
    repeats as a whole. Only where different contexts meet at one anchor do
    further digits tell the starts apart: within a task for up to ``group``
    contexts, by two more passes over the cluster for anchors with more.
    """
    with_python(docs)
    size = F.octet_length(text_col).cast("long").alias("n_bytes")
    texts = docs.where(F.octet_length(text_col) >= length).select(F.xxhash64(text_col).alias("text_hash"), size, F.col(text_col).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, size, text in _rows(batch):
                data = text.encode()
                for at, start, last, anchor in zip(*(x.tolist() for x in anchors(data, length)), strict=True):
                    rows.append((key, size, anchor, _hash(data[start : last + length]), _place(at, start, last)))
            yield _batch(rows, _FOUND)

    found = saved(texts.mapInArrow(find, _FOUND), "repeat_anchors")
    # Saved before it joins its own rows: Spark can then divide a crowded anchor over many tasks.
    ends = found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("whole").alias("one"), F.max("whole").alias("other")).where("n > 1")
    ends = saved(ends.select("anchor", (F.col("one") < F.col("other")).alias("mixed")), "repeat_ends")
    live = saved(found.join(ends, "anchor"), "repeat_groups")

    where = F.struct("text_hash", "n_bytes", "place")
    groups = live.where("mixed").groupBy("anchor", "whole").agg(F.count("*").alias("same"), F.min(where).alias("where"))
    groups = saved(groups.select("anchor", "whole", "same", "where.*"), "repeat_contexts")
    copied = live.where("mixed").join(groups.where("same > 1").select("anchor", "whole"), ["anchor", "whole"], "leftsemi")
    spans = live.where("not mixed").unionByName(copied).select("text_hash", "n_bytes", "place")

    crowded = saved(groups.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > group).select("anchor"), "repeat_crowds")
    contexts = _contexts(texts, groups.join(crowded, "anchor", "leftanti"), length)

    def within(block: pa.Table) -> pa.Table:
        rows = list(_rows(block))
        starts = tell_apart([(*_range(row[4]), row[6]) for row in rows], length)
        single = [(row[0], row[1], _place(a, a, b)) for row, ranges in zip(rows, starts, strict=True) if row[5] == 1 for a, b in ranges]
        return pa.Table.from_batches([_batch(single, _SPAN)])

    spans = spans.unionByName(contexts.groupBy("anchor").applyInArrow(within, _SPAN))
    if not crowded.isEmpty():
        spans = spans.unionByName(_by_passes(saved(_contexts(texts, groups.join(crowded, "anchor", "leftsemi"), length), "repeat_bytes"), length))
    return spans.groupBy("text_hash", "n_bytes").agg(F.collect_set("place").alias("places"))


def _packed(texts: DataFrame) -> DataFrame:
    """``texts`` with compressed texts, for the way through a shuffle."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            small = [codec.compress(t.as_py().encode(), asbytes=True) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(small, pa.binary())], ["text_hash", "n_bytes", "packed"])

    return texts.mapInArrow(pack, f"{_TEXT}, packed binary")


def _contexts(texts: DataFrame, groups: DataFrame, length: int) -> DataFrame:
    """The bytes around the anchor of each group."""
    wanted = groups.groupBy("text_hash", "n_bytes").agg(F.collect_list(F.struct("anchor", "whole", "place", "same")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            rows = []
            for key, size, packed, wanted in _rows(batch):
                data = codec.decompress(packed, size, asbytes=True)
                for x in wanted:
                    _, start, last = _range(x["place"])
                    rows.append((key, size, x["anchor"], x["whole"], x["place"], x["same"], data[start : last + length]))
            yield _batch(rows, _CONTEXT)

    joined = _packed(texts).join(wanted, ["text_hash", "n_bytes"]).dropDuplicates(["text_hash", "n_bytes"])
    return joined.select("text_hash", "n_bytes", "packed", "wanted").mapInArrow(cut, _CONTEXT)


def _shared(rows: DataFrame, *key: str) -> DataFrame:
    """The rows whose key occurs in more than one context."""
    ends = rows.groupBy(*key).agg(F.min("whole").alias("one"), F.max("whole").alias("other"))
    return rows.join(ends.where("one < other").select(*key), list(key), "leftsemi")


def _by_passes(contexts: DataFrame, length: int) -> DataFrame:
    """The same as ``tell_apart`` for anchors with too many contexts for one task.

    One pass groups by all but ``STRIDE`` bytes of the windows, the next by all.
    """
    part_ddl, window_ddl = "anchor long, whole long, part long, digit long", f"{_SPAN}, anchor long, whole long, same long, digit long"

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, _, anchor, whole, place, _, data in _rows(batch):
                at, start, last = _range(place)
                for part in range((at - last) // STRIDE, (at - start) // STRIDE + 1):
                    head = at - part * STRIDE - start
                    rows.append((anchor, whole, part, _hash(data[head : head + length - STRIDE + 1])))
            yield _batch(rows, part_ddl)

    def third(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, size, anchor, whole, place, same, data, parts in _rows(batch):
                at, start, last = _range(place)
                for part in parts:
                    for s in range(max(start, at - part * STRIDE - STRIDE + 1), min(last, at - part * STRIDE) + 1):
                        rows.append((key, size, _place(s, s, s), anchor, whole, same, _hash(data[s - start : s - start + length])))
            yield _batch(rows, window_ddl)

    parts = saved(contexts.mapInArrow(second, part_ddl), "repeat_parts")
    parts = _shared(parts, "anchor", "part", "digit").groupBy("anchor", "whole").agg(F.collect_set("part").alias("parts"))
    windows = contexts.join(parts, ["anchor", "whole"]).select(*contexts.columns, "parts")
    windows = saved(windows.mapInArrow(third, window_ddl), "repeat_windows")
    return _shared(windows, "anchor", "digit").where("same = 1").select("text_hash", "n_bytes", "place")


def remove_repeats(docs: DataFrame, *, text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Add ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans`` to every document.

    A byte goes when it lies in any ``length``-byte string that also starts
    anywhere else, in the same document or another; all copies go, the first
    one too. ``kept`` is binary, since a cut can fall inside a character.
    Texts shorter than ``length``, null and empty ones keep everything. Equal
    texts lose the same bytes. Columns of the same names are replaced, all others stay;
    names with a leading underscore are kept for the work itself.
    """
    spans = saved(repeated_spans(docs, text_col=text_col, length=length), "repeat_spans")

    @pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        codec = pa.Codec("zstd")
        return texts.map(lambda t: codec.compress((t or "").encode(), asbytes=True), na_action=None)

    @pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(packed: pd.Series, sizes: pd.Series, places: pd.Series) -> pd.DataFrame:
        codec, rows = pa.Codec("zstd"), []
        for small, size, ranges in zip(packed, sizes, places, strict=True):
            data, kept, end, runs = codec.decompress(small, size, asbytes=True), [], 0, 0
            for _, start, last in sorted(map(_range, ranges), key=lambda r: r[1:]) if ranges is not None else ():
                if start > end or not runs:
                    kept.append(data[end:start])
                    runs += 1
                end = max(end, last + length)
            kept = b"".join([*kept, data[end:]])
            rows.append((kept, len(data) - len(kept), runs))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    columns = [*(c for c in docs.columns if c not in _RESULT), *_RESULT]
    spans = spans.withColumnsRenamed({"text_hash": "_text_hash", "places": "_places"})
    keyed = docs.withColumns({"_text_hash": F.xxhash64(text_col), "n_bytes": size, "_packed": pack(text_col)})
    result = keyed.join(spans, ["_text_hash", "n_bytes"], "left").withColumn("_cut", cut("_packed", "n_bytes", "_places"))
    result = result.withColumns({name: F.col(f"_cut.{name}") for name in ("kept", "n_removed", "n_spans")})
    return result.select(*columns)
