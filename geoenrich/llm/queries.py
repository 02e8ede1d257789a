"""The operators with production settings over the tables of one folder.

Each function takes the session and a folder with ``documents.parquet`` (and, where
it says so, ``labels.parquet`` or ``benchmark.parquet``) and covers the whole table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.llm import (
    decontamination, exact_dedup, language_id, line_dedup, mixing, personal_data, quality_classifier, quality_rules, simhash, token_counts, toxicity,
)
from geoenrich.llm.samples import id_fold, labelled_sample
from geoenrich.sources.workspace import checkpoint, table_path

QUALITY_SAMPLE = 4_000
TOXICITY_SAMPLE = 12_000


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def fit_quality(documents: DataFrame, labels: DataFrame) -> quality_classifier.AttentionModel | None:
    """The quality model, learned from at most ``QUALITY_SAMPLE`` labelled rows outside fold 0 of 5."""
    learn = id_fold("doc_id", 5) != 0
    return quality_classifier.train(labelled_sample(documents, labels, "quality", learn, QUALITY_SAMPLE))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``."""
    documents = read(spark, tables_dir, "documents")
    model = fit_quality(documents, read(spark, tables_dir, "labels"))
    scored = quality_classifier.score_quality(documents, model)
    return scored.select(
        "doc_id", (id_fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document: ``doc_id, held_out, lang_pred, score``; learned outside fold 0 of 5."""
    documents = read(spark, tables_dir, "documents")
    found = language_id.identify_language(documents, language_id.train(documents, id_fold("doc_id", 5) != 0))
    return found.select("doc_id", (id_fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document: ``doc_id, n_bytes, n_tokens, over_limit``."""
    return token_counts.count_tokens(read(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted, segments``; learned outside fold 1 of 3."""
    documents = read(spark, tables_dir, "documents")
    learn = id_fold("doc_id", 3) != 1
    sample = labelled_sample(documents, read(spark, tables_dir, "labels"), "toxic", learn, TOXICITY_SAMPLE)
    model = toxicity.train(sample.withColumn("text", F.lower("text")))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", (id_fold("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"), "segments",
    )


def joined_digest(values: str | Column) -> Column:
    """SHA-256 of an array of strings joined by commas."""
    return F.sha2(F.array_join(values, ","), 256)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``."""
    found = decontamination.find_benchmark_items(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return decontamination.mark_contaminated(found).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        joined_digest("items").alias("items_sha256"), "contaminated",
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id, fingerprint`` (hexadecimal), ``component_id``."""
    groups = simhash.near_duplicate_groups(read(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based quality of every document: its counts, ``base_failed`` and ``kept``."""
    return quality_rules.judge_quality(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, repeated and shuffled so that small sources weigh more (size to the power 0.7)."""
    return mixing.mix_sources(read(spark, tables_dir, "documents"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of the settled spans and all spans as text."""
    found = personal_data.find_personal_data(read(spark, tables_dir, "documents"))
    as_text = lambda spans: F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    base = F.filter("spans", lambda s: s["base"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("long")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in personal_data.BASE_KINDS),
        joined_digest(as_text(base)).alias("base_sha256"), F.array_join(as_text("spans"), ",").alias("spans"),
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that repeat earlier ones: ``doc_id, text, lines_removed``."""
    return line_dedup.remove_repeated_lines(read(spark, tables_dir, "documents").select("doc_id", "text"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents: ``doc_id, keep_id, group_size, kept, text_sha256``.

    The upper half of the ids goes into an index first, then the rest, as if it were the
    next batch.  So of equal texts the one with the largest id stays.
    """
    digests = exact_dedup.text_digests(read(spark, tables_dir, "documents"))
    ends = digests.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).first()
    is_new = F.coalesce(F.col("doc_id") > ((ends["low"] or 0) + (ends["high"] or 0)) // 2, F.lit(False))
    index = f"document_digests_{uuid.uuid4().hex}"
    exact_dedup.create_index(spark, index, digests.schema["doc_id"].dataType.simpleString())
    try:
        for batch in (digests.where(is_new), digests.where(~is_new)):
            exact_dedup.add_to_index(batch, index)
        found = checkpoint(exact_dedup.find_copies(digests, index))
    finally:
        spark.sql(f"DROP TABLE {index}")
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
