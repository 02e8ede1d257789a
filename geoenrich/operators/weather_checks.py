"""Validation of weather readings: dates, date parts, points and temperatures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.operators.cells import FAULT_CODE, parse_iso_date
from geoenrich.sources.readers import WEATHER_COLUMNS

UNIT_TOLERANCE_C = 0.06  # readings are rounded to 0.1 degree, so C may differ from exact by 0.05


def expected_celsius(f: F.Column) -> F.Column:
    return (f - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)


def date_problem(weather: DataFrame) -> F.Column:
    """'bad_date', 'null_parts', 'parts_differ' or null for a row whose date and parts agree."""
    d = parse_iso_date("wthr_date")
    parts_null = F.col("year").isNull() | F.col("month").isNull() | F.col("day").isNull()
    differ = (
        (F.year(d) != F.col("year")) | (F.month(d) != F.col("month")) | (F.dayofmonth(d) != F.col("day"))
    )
    return (
        F.when(d.isNull(), F.lit("bad_date"))
        .when(parts_null, F.lit("null_parts"))
        .when(differ, F.lit("parts_differ"))
    )


def bad_point(lat: F.Column, lng: F.Column) -> F.Column:
    """Null, NaN or out-of-range reading point."""
    return ~F.coalesce(lat.between(-90.0, 90.0) & lng.between(-180.0, 180.0), F.lit(False))


def bad_temperature(f: F.Column, c: F.Column) -> F.Column:
    """Null, fault-coded or inconsistent Fahrenheit/Celsius pair."""
    mismatch = F.abs(c - expected_celsius(f)) > UNIT_TOLERANCE_C
    return F.coalesce(
        f.isNull() | c.isNull() | (f == FAULT_CODE) | (c == FAULT_CODE) | mismatch,
        F.lit(True),
    )


def quarantine_weather(weather: DataFrame) -> DataFrame:
    """Every reading with ``reason``: the first rule it breaks, or null when valid."""
    d = F.col("wthr_date").try_cast("date")  # the first rule has checked its form
    same_day = (F.year(d) == F.col("year")) & (F.month(d) == F.col("month")) & (F.dayofmonth(d) == F.col("day"))
    reason = (
        F.when(parse_iso_date("wthr_date").isNull(), F.lit("bad_date"))
        .when(~F.coalesce(same_day, F.lit(False)), F.lit("date_parts"))
        .when(bad_point(F.col("lat"), F.col("lng")), F.lit("bad_point"))
        .when(bad_temperature(F.col("avg_tmpr_f"), F.col("avg_tmpr_C")), F.lit("bad_temperature"))
    )
    return weather.select(*WEATHER_COLUMNS, reason.alias("reason"))


def unit_mismatches(weather: DataFrame) -> DataFrame:
    """Readings whose Celsius value is more than the rounding tolerance from their Fahrenheit value."""
    f, c = F.col("avg_tmpr_f"), F.col("avg_tmpr_C")
    usable = f.isNotNull() & c.isNotNull() & ~F.isnan(f) & ~F.isnan(c)
    expected = expected_celsius(f)
    kind = (
        F.when((f == FAULT_CODE) | (c == FAULT_CODE), F.lit("fault_code"))
        .when(c == f, F.lit("same_value"))
        .otherwise(F.lit("other"))
    )
    return (
        weather.where(usable & (F.abs(c - expected) > UNIT_TOLERANCE_C))
        .select(*WEATHER_COLUMNS, expected.alias("expected_C"), kind.alias("kind"))
    )


def date_mismatches(weather: DataFrame) -> DataFrame:
    """Readings whose date text is unreadable or disagrees with their date parts."""
    out = weather.select(*WEATHER_COLUMNS, date_problem(weather).alias("problem"))
    return out.where(F.col("problem").isNotNull())
