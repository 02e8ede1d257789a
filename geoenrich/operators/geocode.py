"""Geocoder answers: best point per query, request planning and the coordinate patch.

The geocoding service is represented by its answer cache (one row per
candidate).  Looking a hotel up is an equi-join on the exact query text, so each
distinct query is resolved once however many hotel rows share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.text import address_query


def needs_geocoding(hotels: DataFrame) -> DataFrame:
    """Hotel rows whose parsed Latitude or Longitude is null (NaN, 0 and out-of-range are not)."""
    return hotels.where(F.col("Latitude").isNull() | F.col("Longitude").isNull())


def with_query(hotels: DataFrame, name: str = "query") -> DataFrame:
    """Add the geocoder query text built from Address, City and Country as stored."""
    return hotels.withColumn(name, address_query("Address", "City", "Country"))


def choice_key(*more: F.Column) -> F.Column:
    """A struct that is least for the answer to use, followed by the columns ``more``."""
    # Latest fetch first, then smallest lat, then lng, nulls last; the rest only
    # makes the pick total so exact repeats collapse to one row.
    g = F.col("geometry")
    return F.struct(
        (-F.unix_micros("fetched_at")).alias("age"),
        g["lat"].isNull().alias("lat_null"),
        g["lat"].alias("lat"),
        g["lng"].isNull().alias("lng_null"),
        g["lng"].alias("lng"),
        F.col("confidence").alias("confidence"),
        F.col("fetched_at").alias("fetched_at"),
        *more,
    )


def best_answers(responses: DataFrame) -> DataFrame:
    """One best point per query that has a rank-0 candidate.

    Among a query's rank-0 rows the latest ``fetched_at`` wins, ties by the
    smallest lat, then lng.  ``fetches`` counts distinct fetch times over all of
    the query's rows.  One aggregation, partially combined before its shuffle.
    """
    best = F.min(F.when(F.col("result_rank") == 0, choice_key()))
    agg = responses.groupBy("query").agg(
        best.alias("best"),
        F.count_distinct("fetched_at").alias("fetches"),
    )
    return agg.where(F.col("best").isNotNull()).select(
        "query",
        F.col("best.lat").alias("lat"),
        F.col("best.lng").alias("lng"),
        F.col("best.confidence").alias("confidence"),
        F.col("best.fetched_at").alias("fetched_at"),
        "fetches",
    )


def answer_points(responses: DataFrame) -> DataFrame:
    """The best answer's point per query, as (query, answer_lat, answer_lng)."""
    best = F.min(F.when(F.col("result_rank") == 0, choice_key()))
    agg = responses.where(F.col("result_rank") == 0).groupBy("query").agg(best.alias("best"))
    return agg.select(
        "query",
        F.col("best.lat").alias("answer_lat"),
        F.col("best.lng").alias("answer_lng"),
    )


def geocode_patch(hotels: DataFrame, responses: DataFrame) -> DataFrame:
    """The coordinate patch: for every incomplete hotel row, its query's best answer point.

    Rows with a null query or no cached answer get null coordinates instead of
    failing.  Hotels with complete coordinates produce no row.
    """
    incomplete = with_query(needs_geocoding(hotels).select("Id", "Address", "City", "Country"))
    answers = answer_points(responses)
    joined = incomplete.join(answers, "query", "left")
    return joined.select(
        F.col("Id").alias("rawDfId"),
        F.col("answer_lat").alias("rawDfLatitude"),
        F.col("answer_lng").alias("rawDfLongitude"),
    )


def request_plan(hotels: DataFrame, responses: DataFrame) -> DataFrame:
    """Distinct queries of incomplete hotels, how many rows each serves and whether it is cached."""
    incomplete = with_query(needs_geocoding(hotels)).where(F.col("query").isNotNull())
    plan = incomplete.groupBy("query").agg(
        F.count(F.lit(1)).alias("hotel_rows"),
        F.count_distinct("Id").alias("distinct_ids"),
    )
    cached = responses.where(F.col("result_rank") == 0).select("query").distinct().withColumn("cached", F.lit(True))
    return plan.join(cached, "query", "left").select(
        "query", "hotel_rows", "distinct_ids", F.coalesce("cached", F.lit(False)).alias("cached")
    )


def resolve_queries(
    queries: DataFrame,
    resolver,
    retries: int = 3,
    backoff_seconds: float = 1.0,
) -> DataFrame:
    """Ask a geocoding function for every distinct non-null query; rows shaped like the answer cache.

    ``resolver(query) -> list[(lat, lng, confidence, formatted)]`` is called
    once per distinct query, best candidate first, inside ``mapInPandas`` on the
    executors; the number of partitions bounds the number of concurrent
    callers.  A call that raises is retried with a growing delay, then the job
    fails; an empty list means the service found nothing.  The result has the
    cache's schema, so it can be merged into the cache and replayed offline.
    """
    import datetime as dt
    import time

    import pandas as pd

    from geoenrich.sources.readers import GEOCODE_SCHEMA

    def call(q: str):
        for attempt in range(retries + 1):
            try:
                return resolver(q)
            except Exception:
                if attempt == retries:
                    raise
                time.sleep(backoff_seconds * (2**attempt))
        return []

    def run(batches):
        for pdf in batches:
            rows = []
            for q in pdf["query"]:
                fetched = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                for rank, (lat, lng, confidence, formatted) in enumerate(call(q) or []):
                    rows.append(
                        {
                            "query": q,
                            "result_rank": rank,
                            "geometry": {"lat": lat, "lng": lng},
                            "confidence": confidence,
                            "formatted": formatted,
                            "components": None,
                            "fetched_at": fetched,
                        }
                    )
            yield pd.DataFrame(rows, columns=[f.name for f in GEOCODE_SCHEMA.fields])

    distinct = queries.select("query").where(F.col("query").isNotNull()).distinct()
    return distinct.mapInPandas(run, schema=GEOCODE_SCHEMA)
