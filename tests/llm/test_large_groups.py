"""Groups too large for one task, many credentials in one text, and columns with clashing names. All texts are made up for the tests."""

import time
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kpiwright.llm import mixing, near_duplicates, repeats, secrets
from kpiwright.llm.common import packed, slices, unpacked


def near_copies():
    """Texts in chains: neighbours differ by a few words, ends of a chain by many."""
    base = [f"word{i}" for i in range(120)]
    rows = []
    for chain in range(3):
        words = [f"{w}c{chain}" for w in base]
        for i in range(25):
            words[i * 4] = f"new{i}"
            rows.append(" ".join(words))
    return [*rows, *rows[:20], "alone and short", "", None]


@pytest.mark.parametrize("block", [4, 2000])
def test_divided_blocks_lose_no_link(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    texts = near_copies()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    found = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert found == dict(enumerate(group)) and len(set(group)) < len(texts) - 40


def test_texts_pass_in_small_batches():
    texts = [None, "", *[f"text {i}" for i in range(1200)]]
    small = list(slices([pa.record_batch({"text": texts}), pa.record_batch({"text": pa.array([], pa.string())})]))
    assert [b.num_rows for b in small] == [500, 500, 202]
    assert [t for b in small for t in unpacked(packed(b.column(0)))] == [t or "" for t in texts]


def test_sets_are_compared_as_arrays():
    sets = [np.arange(n, n + 100, dtype=np.uint64) for n in (0, 11, 12, 500)] + [np.zeros(0, np.uint64)]
    tied = near_duplicates.linked(sets)
    assert len(tied) == 2 and {i for pair in tied for i in pair} == {0, 1, 2}


def test_places_of_many_credentials(spark):
    texts = [" ".join(f"é token={'x' * (5 + i % 3)}{i}" for i in range(n)) for n in (1, 127, 128, 129, 300)]
    for r in secrets.find_secrets(spark.createDataFrame([(t,) for t in texts], "text string")).collect():
        expected = [f"token={'x' * (5 + i % 3)}{i}" for i in range(len(r.text.split("é")) - 1)]
        assert [r.text[s.start : s.end] for s in r.secrets] == expected


def test_time_grows_with_the_credentials(spark):
    def seconds(n):
        text = spark.range(1).select(F.array_join(F.transform(F.sequence(F.lit(1), F.lit(n)), lambda i: F.concat(F.lit("token=abcdef"), i)), " ").alias("text"))
        start = time.perf_counter()
        assert secrets.find_secrets(text).select(F.size("secrets")).first()[0] == n
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(40_000) < 20


def test_columns_of_other_names_stay(spark):
    names = ["places", "text_hash", "shard", "first", "_key", "key", "node", "band", "row", "words"]
    text = " ".join(f"w{i}" for i in range(150))
    rows = [(i, text, None, "s", 0, *[f"{c}{i}" for c in names]) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in names))
    for found in (repeats.remove_repeats(docs), secrets.find_secrets(docs)):
        assert all(r[c] == f"{c}{r.doc_id}" for r in found.collect() for c in names)
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "").collect() == [docs.where("doc_id = 0").first()]
    mixed = mixing.mixed_texts(docs).first()
    assert mixed["node"] == f"node{mixed.doc_id}" and mixed["shard"] == 0
    assert corpus_pipeline.mix_sources(spark, docs, "").first()["taken"] > 0
