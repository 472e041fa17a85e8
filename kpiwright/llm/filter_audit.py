"""How filters of a corpus act together: what each removes in every order, and its fair share of the removals.

Only the set of filters that a document fails matters, so documents are first counted
by that set. A coalition of filters removes the documents that fail any of them. The
potential of a coalition (Hart and Mas-Colell) is what it removes plus the potentials of
the coalitions with one filter less, divided by its size; a filter's Shapley value is the
potential of all filters minus that of all others. What a filter removes after given
others is the difference between two coalitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiwright.llm.common import let, text_key, with_python

AUDIT_COLUMNS = (
    "filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def quality_failures(text: Column) -> dict[str, Column]:
    """Usual filters for prose, by letter, true where ``text`` fails.

    A: under 200 words. B: under half of the words distinct. C: over 3 percent capital
    letters. D: holds one of ``#$%&*|``.
    """
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    counts = let(words, lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": let(counts, lambda n: n["all"] < 200),
        "B": let(counts, lambda n: 100 * n["distinct"] < 50 * n["all"]),
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failures(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Per document its ``id``, ``part`` (null counts as empty) and ``fails``, the letters of the filters that it fails.

    The filters are those of :func:`quality_failures` and E: the text equals that of a
    smaller id. Null texts count as empty. Rows that share the least id of a text all pass
    E, and an id that is null is larger than any other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    fails = F.concat(*[F.when(failed, name).otherwise("") for name, failed in quality_failures(text).items()])
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text_key(text_col).alias("key"), fails.alias("fails"))
    # Joined by text and id, the copies of one text spread over all tasks.
    first = docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("key")).groupBy("key").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    joined = rows.alias("r").join(first.alias("f"), (F.col("r.key") == F.col("f.key")) & F.col("r.id").eqNullSafe(F.col("f.id")), "left")
    return joined.select("r.id", "r.part", F.concat("fails", F.when(F.col("first"), "").otherwise("E")).alias("fails"))


def audit_filters(failed: DataFrame, filters: Sequence[str] = "ABCDE") -> DataFrame:
    """Per part, order of the filters and step: what the step's filter removes, and what removing it costs.

    ``failed`` has ``part``, ``fails`` (letters of the filters that a document fails) and
    the booleans ``good`` and ``toxic``; null counts as false. Of the result, ``kept`` is
    left after the step, ``removed`` goes in it, ``redundant`` fails the filter but went
    earlier, ``unique_fails`` fails this filter alone; ``good_lost`` and ``toxic_lost`` are
    the good and toxic among ``removed``, and ``shapley`` is the filter's removals summed over
    all orders. An empty table gives no rows.
    """
    with_python(failed)
    count = len(filters)
    sets = 1 << count
    mask = sum((F.when(F.contains("fails", F.lit(name)), 1 << i).otherwise(0) for i, name in enumerate(filters)), F.lit(0))
    counts = failed.groupBy("part", mask.alias("mask")).agg(
        F.count("*").alias("all"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    by_part = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "all", "good", "toxic")).alias("counts"))

    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, rows in zip(batch["part"], batch["counts"], strict=True):
                failing = np.zeros((sets, 3), object)
                for r in rows:
                    failing[r["mask"]] = r["all"], r["good"], r["toxic"]
                found = pd.DataFrame(_steps(failing, filters), columns=names)
                found.insert(0, "part", part)
                yield found

    names = [c.split()[0] for c in AUDIT_COLUMNS.split(", ")]
    return by_part.mapInPandas(steps, f"part string, {AUDIT_COLUMNS}")


def _steps(failing: np.ndarray, filters: Sequence[str]) -> list[tuple]:
    """Rows of the audit from the numbers of documents (all, good, toxic) by the set of filters that they fail."""
    count, sets = len(filters), len(failing)
    removed = [sum((failing[m] for m in range(sets) if m & s), np.zeros(3, object)) for s in range(sets)]
    # Potentials times the number of orders are whole numbers.
    orders, potential = factorial(count), [0] * sets
    for s in range(1, sets):
        less = [s ^ 1 << i for i in range(count) if s >> i & 1]
        potential[s] = (orders * removed[s][0] + sum(potential[t] for t in less)) // len(less)
    total, out = sum(failing)[0], []
    for order in permutations(range(count)):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            gone, good, toxic = removed[after] - removed[before]
            share = potential[-1] - potential[sets - 1 ^ 1 << i]
            name = "".join(filters[j] for j in order)
            out.append((name, step, total - removed[after][0], gone, removed[1 << i][0] - gone, failing[1 << i][0], good, toxic, share))
            before = after
    return out
