"""The corpus operators as queries over a folder of tables, with production settings."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiwright.llm import (
    decontamination,
    filter_audit,
    fingerprints,
    main_text,
    mixing,
    near_duplicates,
    neighbours,
    repeats,
    secrets,
    token_counts,
    toxicity,
    vector_codes,
    warc,
)
from kpiwright.llm.common import table
from kpiwright.session import run_dir

#: Score from which a document counts as toxic.
TOXIC = 0.7


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.mark_benchmark_words(docs, table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_count(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 1,024."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts.count_tokens(table(spark, folder, "documents"), file)
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, as counts, spans and a digest of the plain ones."""
    found = secrets.find_secrets(table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    count = {f"n_{kind}": secrets.count_kind(F.col("secrets"), kind) for kind in secrets.KINDS}
    return found.withColumns(count).select(
        "doc_id",
        *count,
        F.sha2(secrets.span_list(F.col("secrets")), 256).alias("base_sha256"),
        secrets.span_list(F.array_sort(F.concat("secrets", "linked"))).alias("spans"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mixture by source weights takes."""
    _, summary = mixing.mix(table(spark, folder, "documents"))
    return summary.drop("row")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then list the records as the archives give them back."""
    pages = table(spark, folder, "pages")
    path = run_dir(spark, "warc")
    warc.write_warc(pages, path)
    page = pages.schema["page_id"].dataType
    # What a response holds is measured on the payload itself; revisits have none and tell by their headers.
    whole = F.col("payload").isNotNull() & (F.col("record_type") == "response")
    return warc.read_warc(spark, path).select(
        F.col("record_id").try_cast(page).alias("page_id"),
        F.when(whole, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(whole, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        F.col("refers_to").try_cast(page).alias("refers_to"),
    )


def _toxicity(docs: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """``docs`` with ``held_out`` and ``score``; a third of the ids never teaches the model."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    texts = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(toxicity.training_sample(texts, labels))
    return toxicity.score_toxicity(docs.withColumn("held_out", held_out), model)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out third."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return _toxicity(docs, spark, folder).select("doc_id", "held_out", "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose last third comes from the next document.

    Shows how likeness falls with an edit of known size, and how alike neighbours are.
    """
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows, after = fingerprints.with_next(docs, "doc_id", "text")
    cut = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - cut), F.substring("next", F.lit(1), cut))
    rows = rows.withColumns({"edited": edited, "own": fingerprints.sketch(F.col("text"))})
    rows = rows.withColumn("following", F.lead("own").over(after)).where("guest = 0")
    rows = rows.withColumn("changed", fingerprints.sketch(F.col("edited")))
    return rows.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.fingerprint(F.col("own")).alias("fingerprint"),
        fingerprints.fingerprint(F.col("changed")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        fingerprints.likeness(F.col("own"), F.col("following")).alias("near_next"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    found = main_text.extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when passages of 400 bytes may not repeat in the corpus."""
    found = repeats.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose five-word shingles overlap by 80 percent or more, by component."""
    return near_duplicates.group_near_duplicates(table(spark, folder, "documents"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a code of eight entries, with the error that the code makes, also summed by label."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    found = vector_codes.compress_vectors(vectors)
    digest = hashlib.sha256(",".join(map(str, found.components())).encode()).hexdigest()
    by_label = found.codes.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return found.codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"),
        F.array_join(F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "").alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    index = neighbours.index_vectors(table(spark, folder, "embeddings"))
    return neighbours.nearest_neighbours(index, index.rows.where("id % 50 = 0"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove per language, in every order, and how many good and toxic documents go with it."""
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    failed = filter_audit.failures(table(spark, folder, "documents"))
    return filter_audit.audit_filters(failed.join(labels, F.col("id") == F.col("doc_id"), "left"))
