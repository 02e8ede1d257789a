"""Estimated temperatures of hotel cells: better than the nearest cell, and free of the cell's own readings."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from geoenrich.operators.interpolate import estimate_from_others
from geoenrich.plans import places
from geoenrich.plans.climate import cell_days
from geoenrich.plans.enrichment import tagged_hotels


def test_estimates_beat_the_nearest_cell(spark, small_dir):
    rows = places.estimate_missing_hotel_weather(spark, small_dir)
    errors = places.estimate_errors(spark, small_dir).first()
    assert errors.tested > 1000 and errors.estimate_error <= 0.85 * errors.nearest_error
    cells = tagged_hotels(spark, small_dir).where("Hotel_Geohash IS NOT NULL").select("Hotel_Geohash").distinct().count()
    days = cell_days(spark, small_dir).where("avg_tmpr_C IS NOT NULL").select("wthr_date").distinct().count()
    assert rows.count() == cells * days == rows.select("geohash", "wthr_date").distinct().count()
    assert rows.where("avg_tmpr_C IS NULL OR isnan(avg_tmpr_C)").isEmpty()


def test_own_readings_and_odd_dates(spark):
    schema = "geohash string, wthr_date string, value double"
    others = [("u2ed", "2024-01-01", 1.0), ("u2ee", "2024-01-05", 3.0), ("9q8y", "soon", 20.0)]
    cells = spark.createDataFrame([("u2ec",), ("u2ed",)], "geohash string")

    def estimates(own):
        observed = spark.createDataFrame(others + [("u2ec", d, own) for d in ("2024-01-01", "2024-03-01")], schema)
        return {r.wthr_date: r.estimated_C for r in estimate_from_others(observed, cells).where(F.col("geohash") == "u2ec").collect()}

    assert estimates(5.0).keys() == {"2024-01-01", "2024-01-05", "2024-03-01", "soon"}
    assert all(math.isclose(a, b, abs_tol=1e-6) for a, b in zip(estimates(5.0).values(), estimates(500.0).values()))
    alone = estimate_from_others(spark.createDataFrame([("u2ec", "2024-01-01", 5.0)], schema), cells)
    assert {(r.geohash, r.estimated_C) for r in alone.collect()} == {("u2ec", None), ("u2ed", 5.0)}
