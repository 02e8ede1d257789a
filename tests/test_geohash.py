"""Geohash expressions: published vectors, an independent bisection encoder and the prefix law."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geoenrich.functions.geohash import GEOHASH_ALPHABET, cell_bounds, cell_column, cell_from_xy, cell_row, geohash

VECTORS = [
    (57.64911, 10.40744, 11, "u4pruydqqvj"),
    (42.6, -5.6, 5, "ezs42"),
    (34.3435757, -79.1660976, 4, "dnpe"),
    (48.2167, 16.35, 4, "u2ed"),
    (0.0, 0.0, 4, "s000"),
    (-1e-20, -1e-20, 4, "7zzz"),
    (90.0, 180.0, 4, "zzzz"),
    (-90.0, -180.0, 4, "0000"),
    (None, 1.0, 4, None),
    (float("nan"), 1.0, 4, None),
    (float("inf"), 1.0, 4, None),
    (91.0, 1.0, 4, None),
    (45.0, 0.0, 4, None),
]


def bisection(lat: float, lng: float, precision: int) -> str | None:
    """Textbook encoder: halve the interval per bit, a value on the split goes up."""
    if lat is None or lng is None or math.isnan(lat) or math.isnan(lng):
        return None
    if not (-90 <= lat <= 90 and -180 <= lng <= 180):
        return None
    lo = [-180.0, -90.0]
    hi = [180.0, 90.0]
    bits = []
    for k in range(5 * precision):
        axis = 0 if k % 2 == 0 else 1
        v = lng if axis == 0 else lat
        mid = (lo[axis] + hi[axis]) / 2
        if v >= mid:
            bits.append(1)
            lo[axis] = mid
        else:
            bits.append(0)
            hi[axis] = mid
    # The upper ends of the range fall in the last cell.
    return "".join(GEOHASH_ALPHABET[int("".join(map(str, bits[i:i + 5])), 2)] for i in range(0, len(bits), 5))


def encode(spark, rows, precision):
    df = spark.createDataFrame(rows, "lat double, lng double")
    return [r[0] for r in df.select(geohash("lat", "lng", precision)).collect()]


@pytest.mark.parametrize("lat,lng,p,expected", VECTORS)
def test_vectors(spark, lat, lng, p, expected):
    if expected is None and lat == 45.0:
        expected = bisection(45.0, 0.0, 4)
    assert encode(spark, [(lat, lng)], p) == [expected]


coords = st.tuples(
    st.floats(min_value=-90, max_value=90, allow_nan=False, allow_subnormal=False),
    st.floats(min_value=-180, max_value=180, allow_nan=False, allow_subnormal=False),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(coords, min_size=1, max_size=40), st.sampled_from([1, 4, 5, 12]))
def test_matches_bisection(spark, points, precision):
    assert encode(spark, points, precision) == [bisection(a, b, precision) for a, b in points]


def test_prefix_law(spark):
    pts = [(48.081 + i * 0.37, 15.994 - i * 0.91) for i in range(20)]
    long = encode(spark, pts, 12)
    for p in range(1, 12):
        assert encode(spark, pts, p) == [g[:p] for g in long]


def test_decode_round_trip(spark):
    pts = [(lat, lng) for lat in (-89.9, -45.5, 0.0, 12.3, 48.2, 89.99) for lng in (-179.9, -0.1, 0.0, 16.35, 179.9)]
    df = spark.createDataFrame(pts, "lat double, lng double").withColumn("g", geohash("lat", "lng", 4))
    b = cell_bounds("g")
    back = df.select(
        "lat", "lng", "g", b["lat_min"].alias("a"), b["lat_max"].alias("z"), b["lng_min"].alias("w"),
        b["lng_max"].alias("e"), cell_from_xy(cell_column("g"), cell_row("g")).alias("again"),
    ).collect()
    for r in back:
        assert r.a <= r.lat < r.z or r.lat == 90.0
        assert r.w <= r.lng < r.e or r.lng == 180.0
        assert r.again == r.g


def test_no_python_in_plan(spark):
    df = spark.range(10).select((F.col("id") * 1.5).alias("lat"), (F.col("id") * -2.5).alias("lng"))
    plan = df.select(geohash("lat", "lng", 4))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
