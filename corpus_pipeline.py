"""A corpus for training, prepared in five stages.

Each stage takes the session, the documents that the stage before kept, and the folder of
tables (``labels.parquet`` and ``benchmark.parquet`` are read from it).  ``run`` writes
each stage's result as Parquet below the session's checkpoint folder and hands it on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.llm import decontamination, line_dedup, mixing, quality_classifier, queries, simhash
from geoenrich.sources.workspace import checkpoint, work_path


def packed(docs: DataFrame) -> DataFrame:
    """The documents' texts, each with its whole row in place of the id."""
    return docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc_id"), "text")


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.3."""
    model = queries.fit_quality(docs, queries.read(spark, sf_dir, "labels"))
    return quality_classifier.score_quality(packed(docs), model).where(F.col("score") >= 0.3).select("doc_id.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out of texts where an earlier line is equal or similar; ``n_chars`` follows the text."""
    kept = line_dedup.remove_repeated_lines(docs).select(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Rows without an id stay.  Rows that share an id are told apart by their texts, so
    each different text counts as a document of its own.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("a"), F.xxhash64("text", F.lit(1)).alias("b"))
    keyed = docs.withColumn("_key", F.when(F.col("doc_id").isNotNull(), key))
    groups = simhash.near_duplicate_groups(keyed.select(F.col("_key").alias("doc_id"), "text"))
    groups = checkpoint(groups.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("_key"), "component_id"))
    gone = checkpoint(groups.where(F.col("_key") != F.col("component_id")).select("_key"))
    kept = keyed.join(gone, "_key", "left_anti")
    twice = checkpoint(groups.groupBy("_key").count().where("count > 1").select("_key"))
    if twice.isEmpty():
        return kept.select(*docs.columns)
    single = kept.join(twice, "_key", "left_anti").select(*docs.columns)
    return single.unionByName(kept.join(twice, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which one word in 20 or more lies in benchmark passages."""
    found = decontamination.find_benchmark_items(packed(docs), queries.read(spark, sf_dir, "benchmark"))
    return decontamination.mark_contaminated(found).where(~F.col("contaminated")).select("doc_id.*")


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and shuffle the documents so that small sources weigh more."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = queries.read(spark, sf_dir, "documents")
    target = work_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
