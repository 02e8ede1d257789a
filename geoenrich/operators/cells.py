"""Tagging rows with geohash cells and reducing readings per date and cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoenrich.functions.geohash import geohash, valid_point
from geoenrich.sources.readers import WEATHER_COLUMNS

FAULT_CODE = -999.9  # sensor fault marker used in place of a temperature

#: Readings that a task gets where they are brought together.
ROWS_PER_TASK = 100_000
#: To more tasks than this, Spark sorts rows in memory before it sends them.
MOST_TASKS = 200

# A date written YYYY-MM-DD; the cast then rejects impossible days such as 02-30.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def tag_weather(weather: DataFrame, precision: int = 4, name: str = "Weather_Geohash") -> DataFrame:
    """Add the geohash cell of each reading's (lat, lng)."""
    return weather.withColumn(name, geohash("lat", "lng", precision))


def tag_hotels(hotels: DataFrame, precision: int = 4, name: str = "Hotel_Geohash") -> DataFrame:
    """Add the geohash cell of each hotel's (Latitude, Longitude)."""
    return hotels.withColumn(name, geohash("Latitude", "Longitude", precision))


def parse_iso_date(text: F.Column | str) -> F.Column:
    """The date written as YYYY-MM-DD, or null for any other or impossible text."""
    col = F.col(text) if isinstance(text, str) else text
    # The pattern allows a line break at the end, which the cast would ignore.
    return F.when((F.length(col) == 10) & col.rlike(_ISO_DATE), col.try_cast("date"))


def dedup_per_cell_day(tagged: DataFrame, cell: str = "Weather_Geohash") -> DataFrame:
    """Keep one whole reading per (wthr_date, cell); nulls in either group together.

    The kept row is the first by (lat, lng, avg_tmpr_C, avg_tmpr_f, year,
    month, day), ascending with nulls first, so reruns and any input
    partitioning keep the same row.  ``row_number() == 1`` is planned as a
    window group limit on both sides of the shuffle, so each task forwards at
    most one row per group and a station that sends a tenth of all rows does
    not skew a reducer.
    """
    order = [F.col(c).asc_nulls_first() for c in ("lat", "lng", "avg_tmpr_C", "avg_tmpr_f", "year", "month", "day")]
    w = Window.partitionBy("wthr_date", cell).orderBy(*order)
    kept = tagged.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return kept.select(*WEATHER_COLUMNS, F.col(cell).alias("geohash"))


def bring_together(rows: DataFrame, *keys: str) -> DataFrame:
    """Shuffle ``rows`` of a stored table by ``keys``, to as many tasks as their number needs.

    For steps by these keys where nearly all rows differ.  Aggregated before the shuffle, such rows
    would fill the memory of the tasks that read them; the tasks after it have few rows each.
    """
    tasks = min(max(rows.count() // ROWS_PER_TASK, 1), MOST_TASKS)
    return rows.repartition(tasks, *keys)


def clean_readings(weather: DataFrame, precision: int = 4) -> DataFrame:
    """Distinct readings with a date and a cell; the fault code -999.9 reads as null.

    Exact repeats count once (NaN equals NaN, null equals null).  Adds ``geohash``.
    They are brought together by date and cell, so steps by both that follow don't shuffle again.
    """
    usable = weather.select(*WEATHER_COLUMNS).where(F.col("wthr_date").isNotNull() & valid_point(F.col("lat"), F.col("lng")))
    tagged = usable.withColumn("geohash", geohash("lat", "lng", precision))
    return bring_together(tagged, "wthr_date", "geohash").dropDuplicates().select(
        "lng",
        "lat",
        F.when(F.col("avg_tmpr_f") != FAULT_CODE, F.col("avg_tmpr_f")).alias("avg_tmpr_f"),
        F.when(F.col("avg_tmpr_C") != FAULT_CODE, F.col("avg_tmpr_C")).alias("avg_tmpr_C"),
        "wthr_date",
        "year",
        "month",
        "day",
        "geohash",
    )


def cell_day_average(clean: DataFrame) -> DataFrame:
    """Mean temperatures of the clean readings of each (wthr_date, geohash)."""
    return clean.groupBy("wthr_date", "geohash").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("avg_tmpr_C").alias("avg_tmpr_C"),
        F.avg("avg_tmpr_f").alias("avg_tmpr_f"),
    )


def dated_cell_days(averages: DataFrame) -> DataFrame:
    """Cell-day averages whose wthr_date is a real calendar date, with it as ``day_date``."""
    return averages.withColumn("day_date", parse_iso_date("wthr_date")).where(F.col("day_date").isNotNull())
