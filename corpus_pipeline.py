"""Prepare a document corpus for training: filter, deduplicate, decontaminate, redact and mix.

``run(spark, folder)`` takes the ``documents`` table of a folder through all
``STAGES``. Each stage is written to the cluster's shared folder before the next
one reads it, so a lost executor or a restart repeats one stage at most. Every
stage accepts null, empty and repeated rows; on an empty table it returns none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwright.llm import decontamination, mixing, near_duplicates, secrets, toxicity
from kpiwright.llm.common import saved, table

TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier trained on the folder's ``labels`` scores below ``TOXIC``."""
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(toxicity.training_sample(docs.select("doc_id", "text"), labels))
    return toxicity.score_toxicity(docs, model).where(F.col("score") < TOXIC).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies the document with the least id; of repeated rows one."""
    groups = near_duplicates.group_near_duplicates(docs)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("__kept")).distinct()
    kept = docs.join(first, F.col("doc_id").eqNullSafe(F.col("__kept")), "leftsemi")
    return kept.withColumn("__text", F.xxhash64("text")).dropDuplicates(["doc_id", "__text"]).drop("__text")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the folder's ``benchmark`` items."""
    marked = decontamination.mark_benchmark_words(docs, table(spark, folder, "benchmark"))
    return marked.where("n_hit = 0").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of every credential and ``n_chars`` brought up to date."""
    clean = secrets.redact(secrets.find_secrets(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A mixture by source weights: the pieces of documents that fill each slot of each shard, repeats included.

    ``taken`` is the number of words in a piece; ``n_chars`` is its length.
    """
    mixed = mixing.mixed_texts(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    place = ["shard", "slot", "at", "first_word"]
    return mixed.select(*[c for c in docs.columns if c not in {*place, "words", "taken"}], F.col("words").alias("taken"), *place)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus_{name.replace(' ', '_')}")
    return docs
