"""Nearest other places against a comparison of all pairs."""

from __future__ import annotations

import math
import random
from pathlib import Path
from geoenrich.functions.geohash import cell_bounds, geohash
from geoenrich.operators.interpolate import nearest_value


def plain_nearest(rows, count):
    def km(a, b):
        p, q = math.radians(a[1]), math.radians(b[1])
        s = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, s)))

    out = {}
    for a in rows:
        best = {}
        for b in rows:
            if b[0] != a[0]:
                best[b[0]] = min(best.get(b[0], math.inf), km(a, b))
        out[a] = [round(d, 5) for d in sorted(best.values())[:count]]
    return out


def test_nearest_cells_are_found_in_belts(spark):
    """Cells close together and far apart, against all pairs."""
    rng = random.Random(2)
    points = [(rng.uniform(40, 44), rng.uniform(0, 9)) for _ in range(60)] + [(-80.0, 10.0), (85.0, 170.0), (0.0, -100.0)]
    cells = spark.createDataFrame(points, "lat double, lng double").select(geohash("lat", "lng").alias("geohash")).distinct()
    observed = cells.selectExpr("geohash", "'2024-01-01' AS wthr_date", "CAST(hash(geohash) AS double) AS value")
    b = cell_bounds("geohash")
    at = observed.select("geohash", "value", b["lat_center"].alias("lat"), b["lng_center"].alias("lng")).collect()
    km = lambda a, c: math.acos(min(1, math.sin(math.radians(a.lat)) * math.sin(math.radians(c.lat)) + math.cos(math.radians(a.lat)) * math.cos(math.radians(c.lat)) * math.cos(math.radians(a.lng - c.lng))))
    for row in nearest_value(observed).collect():
        a = next(x for x in at if x.geohash == row.geohash)
        best = min(km(a, c) for c in at if c is not a)
        assert row.nearest_C in {c.value for c in at if c is not a and km(a, c) <= best + 1e-7}
