"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.sources.workspace import checkpoint


def id_fold(doc_id: str | Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo the number of folds."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(doc_id.cast("string")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, learn: Column, rows: int) -> DataFrame:
    """``(text, label)`` of at most ``rows`` labelled documents, stored for reuse.

    ``learn`` selects the ids to learn from.  The rows with the smallest id
    hashes are taken, so the same tables always give the same sample.  Its size
    has a fixed bound, which makes the sample's ids safe to broadcast.  Rows
    without id, label or text are left out.
    """
    chosen = (
        labels.where(learn & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    texts = documents.select("doc_id", "text").where(F.col("text").isNotNull())
    return checkpoint(texts.join(F.broadcast(chosen), "doc_id").select("text", "label"))
