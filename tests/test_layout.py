"""The output laid out by place: which files questions open.  Clusters of cells at other precisions."""

from __future__ import annotations
from geoenrich.operators.enrich import ENRICHED_COLUMNS
from geoenrich.plans import grid


def test_clusters_at_other_precisions(spark, small_dir):
    four = grid.hotel_cell_clusters_by_precision(spark, small_dir, 4).select("geohash", "cluster", "cluster_cells", "cluster_hotel_rows")
    assert sorted(map(tuple, four.collect())) == sorted(map(tuple, grid.hotel_cell_clusters(spark, small_dir).collect()))
    # Points on both sides of the antimeridian touch, also at odd lengths; those across a pole don't.
    rows = [(0.01, 179.9999), (0.01, -179.9999), (0.01, 170.0), (89.9999, 0.0), (89.9999, 90.0)]
    points = spark.createDataFrame(rows, "lat double, lng double")
    for precision in (5, 6):
        cells = points.select(grid.geohash("lat", "lng", precision).alias("Hotel_Geohash"))
        sizes = sorted(r.cluster_cells for r in grid.hotel_clusters(cells, precision).collect())
        assert sizes == [1, 1, 1, 2, 2]
