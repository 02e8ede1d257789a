"""Finds exact copies of texts with a lasting index of digests.

The index is a catalog table with one row per different text: the text's SHA-256 digest and
the id of the document that keeps it.  It is bucketed and sorted by digest, so a new batch
of documents is held against it by a sort-merge anti-join that moves only the batch's
digests, and what the index lacks is appended.  Adding a batch again changes nothing, so a
stopped run is simply repeated.

Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.operators.groups import join_groups
from geoenrich.sources.workspace import checkpoint

BUCKETS = 64


def text_digests(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the 32-byte SHA-256 ``digest`` of each text in UTF-8, stored for reuse; null counts as empty."""
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    return checkpoint(documents.select("doc_id", digest.alias("digest")))


def create_index(spark: SparkSession, table: str, id_type: str = "bigint", buckets: int = BUCKETS) -> None:
    """Create the index as a catalog table, unless it exists.

    Choose ``buckets`` so that a bucket of the expected index fits a task.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id {id_type}) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS"
    )


def add_to_index(digests: DataFrame, table: str, buckets: int = BUCKETS) -> None:
    """Append the texts that the index lacks; of equal texts in the batch the largest id is noted."""
    batch = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
    # Laid out like the index, the batch meets it bucket by bucket and is written without another shuffle.
    batch = batch.repartition(buckets, "digest")
    new = batch.hint("merge").join(digests.sparkSession.table(table), "digest", "left_anti")
    new.select("digest", "keep_id").write.insertInto(table)


def find_copies(digests: DataFrame, table: str) -> DataFrame:
    """Per row of ``digests`` also ``keep_id`` from the index, ``group_size`` and ``kept``.

    ``group_size`` counts the rows with an equal text.  ``kept`` marks the document named by
    the index; rows that repeat its id and text are marked too.  Rows without an id are kept
    only if no equal text has one.  All texts must have been added to the index.
    """
    sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
    groups = checkpoint(sizes.hint("merge").join(digests.sparkSession.table(table), "digest"))
    return join_groups(digests, groups, ["digest"], "group_size").select(
        "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    )
