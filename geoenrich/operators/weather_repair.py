"""Mends weather readings whose faults can be undone from the row itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.sources.readers import WEATHER_COLUMNS

#: What stations send in place of a missing temperature.
NO_TEMPERATURE = -999.9
#: Celsius values are stored with one decimal; a larger difference from Fahrenheit is a mistake.
ROUNDING_C = 0.06


def real_date(text: Column) -> Column:
    """The date written as YYYY-MM-DD in ``text``; null if it is another form or no calendar date."""
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def repair_readings(readings: DataFrame) -> DataFrame:
    """Every reading with its date, longitude and temperatures mended, and whether that ``changed`` it.

    A readable ``wthr_date`` sets year, month and day; otherwise they set it.  Longitudes
    one turn off come back into range.  Celsius follows Fahrenheit where they disagree, and
    each fills the other where it is missing.  Mending a mended reading changes nothing.
    """
    parts = F.format_string("%04d-%02d-%02d", "year", "month", "day")
    written, lng = real_date(F.col("wthr_date")), F.col("lng")
    f, c = (F.when((F.col(t) != NO_TEMPERATURE) & ~F.isnan(t), F.col(t)) for t in ("avg_tmpr_f", "avg_tmpr_C"))
    from_f = (f - 32) * 5 / 9
    mended = {
        "lng": F.when((lng > 180) & (lng <= 540), lng - 360).when((lng < -180) & (lng >= -540), lng + 360).otherwise(lng),
        "lat": F.col("lat"),
        "avg_tmpr_f": F.coalesce(f, c * 9 / 5 + 32),
        "avg_tmpr_C": F.when(f.isNotNull() & (c.isNull() | (F.abs(c - from_f) > ROUNDING_C)), from_f).otherwise(c),
        "wthr_date": F.when(written.isNull() & real_date(parts).isNotNull(), parts).otherwise(F.col("wthr_date")),
        "year": F.coalesce(F.year(written), "year"),
        "month": F.coalesce(F.month(written), "month"),
        "day": F.coalesce(F.day(written), "day"),
    }
    same = F.lit(True)
    for name in WEATHER_COLUMNS:
        same = same & mended[name].eqNullSafe(F.col(name))
    return readings.select(*(mended[name].alias(name) for name in WEATHER_COLUMNS), (~same).alias("changed"))
