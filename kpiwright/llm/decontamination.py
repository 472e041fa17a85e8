"""Find passages of benchmark items inside documents (Wu-Manber search over words)."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from kpiwright.llm.common import with_python

WINDOW = 10
#: Windows of benchmark text that one search table holds; larger benchmarks take several tables in turn.
TABLE_WINDOWS = 1_000_000
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and any non-ASCII characters, as UTF-8."""
    return text.encode().translate(_WORD_BYTES).split() if text else []


class WordSearch:
    """Wu-Manber search for many windows of ``length`` words at once.

    A block is the last one or two words under the search position. Its shift
    says how far the position may move without skipping the start of any
    window; a shift of zero opens the bucket of the windows that end in this
    block, and a direct comparison decides.
    """

    def __init__(self, length: int) -> None:
        self.length = length
        self.block = min(2, length)
        self.shift: dict[bytes, int] = {}
        self.buckets: dict[bytes, dict[bytes, list[str | None]]] = {}

    def add(self, window: list[bytes], item: str | None) -> None:
        for end in range(self.block, self.length + 1):
            block = b" ".join(window[end - self.block : end])
            self.shift[block] = min(self.shift.get(block, self.length), self.length - end)
        holders = self.buckets.setdefault(block, {}).setdefault(b" ".join(window), [])
        if item not in holders:
            holders.append(item)

    def find(self, text: list[bytes]) -> Iterator[tuple[int, list[str | None]]]:
        """Start of every occurrence with the items that hold the window."""
        length, shift, two = self.length, self.shift, self.block == 2
        skip = length - self.block + 1
        at, end = length - 1, len(text)
        while at < end:
            block = text[at - 1] + b" " + text[at] if two else text[at]
            step = shift.get(block, skip)
            if step:
                at += step
                continue
            start = at - length + 1
            if holders := self.buckets[block].get(b" ".join(text[start : at + 1])):
                yield start, holders
            at += 1


def _tables(benchmark: DataFrame, id_col: str, text_col: str, window: int, size: int) -> Iterator[list[WordSearch]]:
    """Search tables over all items, each of at most ``size`` windows (or one item)."""
    by_length: dict[int, WordSearch] = {}
    held = 0
    for item, text in benchmark.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        found = words(text)
        if not found:
            continue
        length = min(window, len(found))
        count = len(found) - length + 1
        if held and held + count > size:
            yield list(by_length.values())
            by_length, held = {}, 0
        search = by_length.setdefault(length, WordSearch(length))
        for start in range(count):
            search.add(found[start : start + length], item)
        held += count
    yield list(by_length.values())


def mark_benchmark_words(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    table_windows: int = TABLE_WINDOWS,
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` and ``items`` to every document.

    A word is hit when it lies in an occurrence of any ``window`` consecutive
    words of an item; an item of fewer words is one window, an item without
    words has none. ``items`` lists the distinct ids found, sorted as strings;
    items without an id hit words but are not listed. Null and empty texts
    have no words. Columns of the same names are replaced; repeated rows are
    each judged alike; an empty benchmark hits nothing.

    Only search tables of bounded size travel to the executors; the documents
    stay where they are read, without a shuffle.
    """
    spark = with_python(docs)
    result = docs.withColumn("_hit", F.lit(None).cast("struct<n_words:long,spans:array<int>,items:array<string>>"))
    for searches in _tables(benchmark, item_id, item_text, window, table_windows):
        tables = spark.sparkContext.broadcast(searches)
        result = result.withColumn("_hit", _search(tables)(F.col(text_col), F.col("_hit")))
    starts = F.filter("_hit.spans", lambda _, i: i % 2 == 0)
    ends = F.filter("_hit.spans", lambda _, i: i % 2 == 1)
    covered = F.aggregate(F.zip_with(starts, ends, lambda a, b: (b - a).cast("long")), F.lit(0).cast("long"), lambda s, x: s + x)
    return result.withColumns({"n_words": F.col("_hit.n_words"), "n_hit": covered, "items": F.col("_hit.items")}).drop("_hit")


def _search(tables: Broadcast):
    """A UDF that adds the hits of one broadcast list of search tables to those found before."""

    @pandas_udf("n_words long, spans array<int>, items array<string>")
    def search(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text, spans, items in zip(texts, before["spans"], before["items"], strict=True):
            found = words(text)
            hits = [] if spans is None else list(zip(spans[::2], spans[1::2], strict=True))
            names = set() if items is None else set(items)
            for table in tables.value:
                for start, holders in table.find(found):
                    hits.append((start, start + table.length))
                    names.update(x for x in holders if x is not None)
            rows.append((len(found), _merged(hits), sorted(names)))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return search


def _merged(hits: list[tuple[int, int]]) -> list[int]:
    """Start and end of each maximal covered run, one after the other."""
    flat: list[int] = []
    for start, end in sorted(hits):
        if flat and start <= flat[-1]:
            flat[-1] = max(flat[-1], end)
        else:
            flat += [start, end]
    return flat
