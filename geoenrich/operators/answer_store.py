"""A lasting store of geocoder answers: one row per query that was ever answered or asked.

It keeps the current answer of each query, when it was fetched, and which queries the
service could not answer, so that no query is asked twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.text import address_query
from geoenrich.operators.geocode import choice_key
from geoenrich.sources.snapshots import current_snapshot, write_snapshot
from geoenrich.sources.workspace import checkpoint


def collect_answers(responses: DataFrame, source: str) -> DataFrame:
    """Candidate rows reduced to the store's form: ``query, best, fetch_times``.

    ``best`` is the best candidate of the latest fetch, null if there is none; its ``source`` tells where it
    came from.
    """
    best = F.min(F.when(F.col("result_rank") == 0, choice_key(F.lit(source).alias("source"))))
    return responses.where(F.col("query").isNotNull()).groupBy("query").agg(
        best.alias("best"), F.collect_set("fetched_at").alias("fetch_times")
    )


def merge_stores(store: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert by query: the later answer counts.  Merging the same answers again changes nothing."""
    return store.unionByName(new).groupBy("query").agg(
        F.min("best").alias("best"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("fetch_times")))).alias("fetch_times")
    )


def stored_answers(store: DataFrame) -> DataFrame:
    """The answered queries: ``query, lat, lng, confidence, fetched_at, fetches, source``."""
    return store.where(F.col("best").isNotNull()).select(
        "query", "best.lat", "best.lng", "best.confidence", "best.fetched_at", F.size("fetch_times").cast("long").alias("fetches"), "best.source"
    )


def geocode_and_repair(hotels: DataFrame, cached: DataFrame, ask: Callable[[DataFrame], DataFrame], store_path: str) -> DataFrame:
    """Hotels with missing coordinates filled, from stored answers where there are any and else from the service.

    ``cached`` holds answers known from elsewhere, in the form of the answer table; they
    enter the store when it is first made.  ``ask`` gets the distinct queries (column ``query``) that were never
    asked nor answered, and returns the service's answers in the same form; ``resolve_queries``
    does so for a function that calls a service.  Queries without an answer are remembered too, so a second run asks
    nothing.  Only rows with an Id, a full address and a missing coordinate are looked up.
    The result has one row per hotel row, with ``answer_source`` ``cache`` or ``service``, null without an answer.
    """
    spark = hotels.sparkSession
    lookup = F.when(
        F.col("Id").isNotNull() & (F.col("Latitude").isNull() | F.col("Longitude").isNull()), address_query("Address", "City", "Country")
    )
    keyed = hotels.withColumn("_query", lookup)
    store = current_snapshot(spark, store_path)
    if store is None:
        answered = collect_answers(cached, "cache").where(F.col("best").isNotNull())
        store = write_snapshot(answered, store_path)
    wanted = keyed.where(F.col("_query").isNotNull()).select(F.col("_query").alias("query")).distinct()
    unknown = checkpoint(wanted.join(store, "query", "left_anti"))
    if not unknown.isEmpty():
        answers = collect_answers(ask(unknown), "service")
        # A query without an answer gets a row as well.
        asked = unknown.join(answers, "query", "left").withColumn("fetch_times", F.coalesce("fetch_times", F.array().cast("array<timestamp>")))
        store = write_snapshot(merge_stores(store, checkpoint(asked)), store_path)
    answers = stored_answers(store).select(F.col("query").alias("_query"), "lat", "lng", F.col("source").alias("answer_source"))
    found = keyed.where(F.col("_query").isNotNull()).join(answers, "_query", "left").select(
        *(c for c in hotels.columns if c not in ("Latitude", "Longitude")),
        F.coalesce("Latitude", "lat").alias("Latitude"), F.coalesce("Longitude", "lng").alias("Longitude"), "answer_source",
    )
    others = keyed.where(F.col("_query").isNull()).drop("_query").withColumn("answer_source", F.lit(None).cast("string"))
    return others.unionByName(found)
