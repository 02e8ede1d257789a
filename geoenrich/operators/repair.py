"""Filling hotels' missing coordinates from geocoder answers or a patch file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.text import address_query
from geoenrich.operators.geocode import answer_points
from geoenrich.sources.readers import HOTEL_COLUMNS


def _needs_lookup() -> F.Column:
    return F.col("Id").isNotNull() & (F.col("Latitude").isNull() | F.col("Longitude").isNull())


def repair_coordinates(hotels: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per hotel row with each null coordinate taken from its query's best answer.

    Columns other than Latitude and Longitude pass through unchanged.  Only
    rows with a non-null Id and a null coordinate are looked up: they are split
    off, joined to the best answer of their exact query text and unioned back
    with the untouched rows.  The input is scanned twice, but only the
    incomplete rows (a small share) reach the join, and no partition fills up
    with rows that need no lookup.  A present coordinate (NaN included) is kept,
    so a point may mix the export and the geocoder.
    """
    complete = hotels.where(~F.coalesce(_needs_lookup(), F.lit(False)))
    incomplete = hotels.where(_needs_lookup()).withColumn("_lookup", address_query("Address", "City", "Country"))
    answers = answer_points(responses).withColumnRenamed("query", "_lookup")
    joined = incomplete.join(answers, "_lookup", "left")
    filled = {
        "Latitude": F.coalesce("Latitude", "answer_lat").alias("Latitude"),
        "Longitude": F.coalesce("Longitude", "answer_lng").alias("Longitude"),
    }
    repaired = joined.select(*[filled.get(c, F.col(c)) for c in hotels.columns])
    return complete.unionByName(repaired)


def clean_patches(patches: DataFrame) -> DataFrame:
    """One unambiguous point per patched id.

    Exact repeats collapse; an id whose rows name more than one distinct
    (lat, lng) pair, a null counting as a value, is ambiguous and dropped.
    """
    point = F.struct("rawDfLatitude", "rawDfLongitude")
    agg = patches.where(F.col("rawDfId").isNotNull()).groupBy("rawDfId").agg(
        F.min(point).alias("lo"), F.max(point).alias("hi")
    )
    return agg.where(F.col("lo").eqNullSafe(F.col("hi"))).select(
        "rawDfId",
        F.col("lo.rawDfLatitude").alias("rawDfLatitude"),
        F.col("lo.rawDfLongitude").alias("rawDfLongitude"),
    )


def apply_patches(hotels: DataFrame, patches: DataFrame) -> DataFrame:
    """Fill null hotel coordinates from a patch file keyed by hotel id; row count unchanged."""
    patch = clean_patches(patches)
    joined = hotels.join(patch, hotels["Id"] == patch["rawDfId"], "left")
    return joined.select(
        *[hotels[c] for c in HOTEL_COLUMNS[:5]],
        F.coalesce(hotels["Latitude"], patch["rawDfLatitude"]).alias("Latitude"),
        F.coalesce(hotels["Longitude"], patch["rawDfLongitude"]).alias("Longitude"),
    )


def coordinate_sources(hotels: DataFrame, responses: DataFrame) -> DataFrame:
    """Where each final coordinate of every hotel row came from: input, geocoder or none."""
    lookup = F.when(
        F.col("Id").isNotNull() & (F.col("Latitude").isNull() | F.col("Longitude").isNull()),
        address_query("Address", "City", "Country"),
    )
    keyed = hotels.withColumn("_lookup", lookup)
    answers = answer_points(responses).withColumnRenamed("query", "_lookup")
    j = keyed.join(answers, "_lookup", "left")

    def source(orig: str, ans: str) -> F.Column:
        return (
            F.when(F.col(orig).isNotNull(), F.lit("input"))
            .when(F.col(ans).isNotNull(), F.lit("geocoder"))
            .otherwise(F.lit("none"))
        )

    out = j.select("Id", source("Latitude", "answer_lat").alias("lat_source"), source("Longitude", "answer_lng").alias("lng_source"))
    mixed = ((F.col("lat_source") == "input") & (F.col("lng_source") == "geocoder")) | (
        (F.col("lat_source") == "geocoder") & (F.col("lng_source") == "input")
    )
    return out.withColumn("mixed", mixed)
