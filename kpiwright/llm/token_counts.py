"""Count tokens per document without encoding any document."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwright.llm.common import saved, with_python

#: Most frequent pieces whose counts every task holds in memory; all others are joined.
COMMON_PIECES = 200_000
_SPACE = "\t-\r \x85\xa0  -     　"
_PIECE = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def splitter(tokenizer_json: str):
    """A function that cuts a text where the byte-level tokenizer always cuts it.

    Pieces are runs of non-space characters with one leading space, runs of
    other white space, and the tokenizer's added tokens. No token crosses
    their borders, so the counts of a text's pieces add up to its count.
    """
    import json

    added = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
    special = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
    whole = frozenset(added)

    def pieces(text: str | None) -> list[str]:
        if not text:
            return []
        if special is None or not special.search(text):
            return _PIECE.findall(text)
        return [p for part in special.split(text) for p in ([part] if part in whole else _PIECE.findall(part))]

    return pieces


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    common: int = COMMON_PIECES,
) -> DataFrame:
    """One row per document: its id, ``n_bytes`` and ``n_tokens``.

    ``tokenizer_file`` is a byte-level BPE file of the ``tokenizers`` library,
    readable on the driver. Each distinct piece of text is encoded once in the
    whole corpus; documents contribute only piece frequencies. Counts of the
    ``common`` most frequent pieces travel to every task, which keeps hot
    pieces and most rows out of the shuffle; the remaining pieces are joined.
    Null and empty texts count zero; repeated rows and repeated or null ids
    give one row each; other columns are ignored.
    """
    spark = with_python(docs)
    with open(tokenizer_file, encoding="utf-8") as f:
        model = f.read()
    texts = docs.select(F.col(text_col).alias("text"))

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = splitter(model)
        for batch in batches:
            seen: Counter[str] = Counter()
            for text in batch.column(0):
                seen.update(pieces(text.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["piece", "uses"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model)
        for batch in batches:
            encoded = tokenizer.encode_batch_fast(batch.column(0).to_pylist(), add_special_tokens=False)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([len(e) for e in encoded], pa.int32())], ["piece", "uses", "tokens"])

    uses = texts.mapInArrow(distinct, "piece string, uses long").groupBy("piece").agg(F.sum("uses").alias("uses"))
    counts = saved(uses.mapInArrow(encode, "piece string, uses long, tokens int"), "token_counts")
    top = counts.where(F.col("uses") >= _least_uses(counts, common)).select("piece", "tokens").toArrow()
    known = spark.sparkContext.broadcast(dict(zip(top.column(0).to_pylist(), top.column(1).to_pylist(), strict=True)))

    def lookup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, tokens = splitter(model), known.value
        for batch in batches:
            sums, rest, times, sizes = [], [], [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                total, rare = 0, Counter()
                found = pieces(text)
                for piece, n in zip(found, map(tokens.get, found)):
                    if n is None:
                        rare[piece] += 1
                    else:
                        total += n
                sums.append(total)
                rest.append(list(rare.keys()))
                times.append(list(rare.values()))
                sizes.append(len(text.encode()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(rest, pa.list_(pa.string())), pa.array(times, pa.list_(pa.int32()))],
                ["id", "n_bytes", "known", "rest", "times"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    parts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        lookup, f"id {id_type}, n_bytes long, known long, rest array<string>, times array<int>"
    )
    # Rows carry a key of their own, because ids may repeat or be null.
    parts = saved(parts.withColumn("row", F.monotonically_increasing_id()), "token_parts")
    rare = (
        parts.select("row", F.explode(F.arrays_zip("rest", "times")).alias("p"))
        .select("row", F.col("p.rest").alias("piece"), F.col("p.times").alias("times"))
        .join(counts.select("piece", "tokens"), "piece")
        .groupBy("row")
        .agg(F.sum(F.col("times") * F.col("tokens")).alias("joined"))
    )
    total = F.col("known") + F.coalesce("joined", F.lit(0))
    return parts.select("row", "id", "n_bytes", "known").join(rare, "row", "left").select(F.col("id").alias(id_col), "n_bytes", total.alias("n_tokens"))


def _least_uses(counts: DataFrame, common: int) -> int:
    """From how many uses on at most ``common`` pieces remain, by a histogram of a few hundred steps."""
    step = F.floor(F.log2("uses") * 8)
    held, least = 0, 2**62
    for row in sorted(counts.groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.min("uses").alias("least")).collect(), reverse=True):
        held += row.n
        if held > common:
            break
        least = row.least
    return least
