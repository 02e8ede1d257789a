"""Checks and groupings over the hotel export: conflicts, duplicates, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.text import country_key, place_key
from geoenrich.sources.readers import HOTEL_COLUMNS


def id_versions(raw: DataFrame) -> DataFrame:
    """Per non-null Id: ``rows`` (repeats included) and ``versions`` (distinct stored rows).

    Two partial aggregations: exact repeats collapse before the second one.
    """
    exact = raw.where(F.col("Id").isNotNull()).groupBy(*HOTEL_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return exact.groupBy("Id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
    )


def id_conflicts(raw: DataFrame) -> DataFrame:
    """Ids exported more than once with different content."""
    return id_versions(raw).where(F.col("versions") > 1).select("Id", "rows", "versions")


def address_groups(raw: DataFrame) -> DataFrame:
    """Hotels sharing a normalized (address, city, country), held by at least two distinct Ids.

    The ids array lists a key's distinct Ids, so each group is reduced to its
    distinct (key, Id) pairs before it is collected.
    """
    keyed = raw.where(
        F.col("Id").isNotNull() & F.col("Address").isNotNull() & F.col("City").isNotNull() & F.col("Country").isNotNull()
    ).select(
        place_key("Address").alias("address_key"),
        place_key("City").alias("city_key"),
        place_key("Country").alias("country_key"),
        "Id",
    )
    pairs = keyed.distinct()
    groups = pairs.groupBy("address_key", "city_key", "country_key").agg(
        F.array_sort(F.collect_list("Id")).alias("ids")
    )
    return groups.withColumn("id_count", F.size("ids").cast("long")).where(F.col("id_count") >= 2)


def hotel_place_keys(hotels: DataFrame) -> DataFrame:
    """Add ``country_key`` (trimmed, upper case) and ``city_key`` (NFC, trimmed, collapsed, lower case)."""
    return hotels.withColumn("country_key", country_key("Country")).withColumn("city_key", place_key("City"))


def bad_point(lat: F.Column, lng: F.Column) -> F.Column:
    """A parsed point that is unusable: NaN, out of range, or exactly (0, 0); nulls are not bad."""
    return (
        F.isnan(lat)
        | F.isnan(lng)
        | ~lat.between(-90.0, 90.0)
        | ~lng.between(-180.0, 180.0)
        | ((lat == 0.0) & (lng == 0.0))
    )


def quarantine_hotels(raw: DataFrame, parsed: DataFrame) -> DataFrame:
    """Every parsed hotel row with ``reason``: the first rule it breaks, or null.

    Rules in order: ``null_id``; ``id_conflict`` (another stored row with the
    same Id differs in some column); ``bad_point``.  ``raw`` is the stored
    export the conflicts are judged on, ``parsed`` the same rows typed.
    """
    conflicted = id_conflicts(raw).select(F.col("Id").alias("_cid"), F.lit(True).alias("_conflict"))
    j = parsed.join(conflicted, parsed["Id"] == conflicted["_cid"], "left")
    lat, lng = F.col("Latitude"), F.col("Longitude")
    reason = (
        F.when(F.col("Id").isNull(), F.lit("null_id"))
        .when(F.col("_conflict"), F.lit("id_conflict"))
        .when(F.coalesce(bad_point(lat, lng), F.lit(False)), F.lit("bad_point"))
    )
    return j.select(*HOTEL_COLUMNS, reason.alias("reason"))
