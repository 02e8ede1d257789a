"""Jobs on the geohash grid: cell bounds, neighbours, rings, clusters and adaptive precision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.functions import sqltext
from geoenrich.functions.geohash import MAX_PRECISION, axis_bits, cell_bounds, cell_column, cell_from_xy, cell_row, geohash
from geoenrich.functions.coords import is_usable_point
from geoenrich.operators.components import connected_components
from geoenrich.plans.enrichment import repaired_hotels, tagged_hotels, tagged_weather
from geoenrich.plans.places import GRID_COLUMNS, GRID_ROWS, hotels_per_cell, weather_cells_without_hotels
from geoenrich.sources.workspace import checkpoint

# Compass directions of the eight neighbours: north is larger latitude, east larger longitude.
DIRECTIONS = [("n", 0, 1), ("ne", 1, 1), ("e", 1, 0), ("se", 1, -1), ("s", 0, -1), ("sw", -1, -1), ("w", -1, 0), ("nw", -1, 1)]

CROWDED_CELL_HOTELS = 64


def occupied_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null cells of the tagged weather and tagged hotel tables."""
    w = tagged_weather(spark, tables_dir).select(F.col("Weather_Geohash").alias("geohash"))
    h = tagged_hotels(spark, tables_dir).select(F.col("Hotel_Geohash").alias("geohash"))
    return w.unionByName(h).where(F.col("geohash").isNotNull()).distinct()


def geohash_decode_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounding box and centre of every occupied 4-character cell."""
    cells = occupied_cells(spark, tables_dir)
    b = cell_bounds("geohash")
    return cells.select("geohash", *[b[k].alias(k) for k in ("lat_min", "lat_max", "lng_min", "lng_max", "lat_center", "lng_center")])


def neighbors(cells: DataFrame, cell: str = "geohash", precision: int = 4) -> DataFrame:
    """(cell, direction, neighbor) for the eight directions; longitude wraps, poles stop.

    Column and row are decoded once per cell, the directions exploded, and one
    neighbour encoded per exploded row.
    """
    dirs = F.array(*[F.struct(F.lit(n).alias("direction"), F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for n, dx, dy in DIRECTIONS])
    lng_bits, lat_bits = axis_bits(precision)
    xy = cells.select(F.col(cell).alias(cell), cell_column(cell, precision).alias("_x"), cell_row(cell, precision).alias("_y"))
    spread = xy.withColumn("_d", F.explode(dirs))
    ny = F.col("_y") + F.col("_d.dy")
    # Without coalesce Spark would look for cells without a row in every input row, before they are made distinct.
    spread = spread.where(F.coalesce((ny >= 0) & (ny < 1 << lat_bits), F.lit(False)))
    nx = F.pmod(F.col("_x") + F.col("_d.dx"), F.lit(1 << lng_bits))
    return spread.select(cell, F.col("_d.direction").alias("direction"), cell_from_xy(nx, ny, precision).alias("neighbor"))


def cell_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight neighbouring cells of every occupied cell."""
    return neighbors(occupied_cells(spark, tables_dir))


def _ring_offsets(rings: int) -> list[tuple[int, int]]:
    return [(dx, dy) for dx in range(-rings, rings + 1) for dy in range(-rings, rings + 1)]


def nearest_hotel_cell_rings(spark: SparkSession, tables_dir: str, max_ring: int = 8) -> DataFrame:
    """For each weather cell without hotels, the nearest hotel cell by square rings of cells.

    Every hotel cell is spread over the (2 * max_ring + 1)^2 cells around it
    with their ring distance; the spread is joined to the weather cells and
    the smallest (ring, geohash) is kept.  Work is bounded by the number of
    hotel cells times the ring area, never by pairs of cells.
    """
    lonely = weather_cells_without_hotels(spark, tables_dir).select("geohash")
    hotel_cells = hotels_per_cell(spark, tables_dir).where(F.col("geohash").isNotNull()).select(
        F.col("geohash").alias("nearest_cell"), "hotel_rows"
    )
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in _ring_offsets(max_ring)])
    x, y = cell_column("nearest_cell"), cell_row("nearest_cell")
    spread = hotel_cells.select("nearest_cell", "hotel_rows", x.alias("_x"), y.alias("_y"), F.explode(offsets).alias("o"))
    ty = F.col("_y") + F.col("o.dy")
    spread = spread.where((ty >= 0) & (ty < GRID_ROWS)).select(
        "nearest_cell",
        "hotel_rows",
        cell_from_xy(F.pmod(F.col("_x") + F.col("o.dx"), F.lit(GRID_COLUMNS)), ty).alias("geohash"),
        F.greatest(F.abs("o.dx"), F.abs("o.dy")).cast("int").alias("ring"),
    )
    hits = spread.join(lonely, "geohash", "left_semi")
    best = hits.groupBy("geohash").agg(F.min(F.struct("ring", "nearest_cell", "hotel_rows")).alias("b"))
    out = lonely.join(best, "geohash", "left")
    return out.select(
        "geohash",
        F.col("b.ring").alias("ring"),
        F.col("b.nearest_cell").alias("nearest_cell"),
        F.col("b.hotel_rows").cast("long").alias("hotel_rows"),
    )


def hotel_cell_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of touching hotel cells: connected components under the eight-neighbour relation."""
    return hotel_clusters(tagged_hotels(spark, tables_dir), 4).drop("hotel_rows")


def hotel_cell_clusters_by_precision(spark: SparkSession, tables_dir: str, precision: int = 5) -> DataFrame:
    """Clusters of touching hotel cells at a chosen geohash length, to size join tasks by area."""
    found = hotel_clusters(tagged_hotels(spark, tables_dir, precision), precision)
    return found.select(F.lit(precision).alias("precision"), "geohash", "hotel_rows", "cluster", "cluster_cells", "cluster_hotel_rows")


def hotel_clusters(tagged: DataFrame, precision: int) -> DataFrame:
    """The clusters of the cells of ``tagged`` hotels (``Hotel_Geohash`` of ``precision`` characters)."""
    per_cell = tagged.where(F.col("Hotel_Geohash").isNotNull()).groupBy(F.col("Hotel_Geohash").alias("geohash"))
    per_cell = checkpoint(per_cell.agg(F.count("*").alias("hotel_rows")))
    nodes = per_cell.select(F.col("geohash").alias("node"))
    adj = neighbors(per_cell.select("geohash"), precision=precision)
    edges = adj.join(nodes.withColumnRenamed("node", "neighbor"), "neighbor", "left_semi").select(
        F.col("geohash").alias("src"), F.col("neighbor").alias("dst")
    )
    labels = connected_components(nodes, edges)
    j = labels.join(per_cell, labels["node"] == per_cell["geohash"])
    sizes = j.groupBy("component").agg(
        F.count(F.lit(1)).alias("cluster_cells"), F.sum("hotel_rows").alias("cluster_hotel_rows")
    )
    return j.join(sizes, "component").select(
        "geohash",
        "hotel_rows",
        F.col("component").alias("cluster"),
        F.col("cluster_cells").cast("long"),
        F.col("cluster_hotel_rows").cast("long"),
    )


def adaptive_cell_precision(spark: SparkSession, tables_dir: str, max_hotels: int = CROWDED_CELL_HOTELS) -> DataFrame:
    """Shortest geohash per hotel whose cell holds at most ``max_hotels`` hotels.

    Hotel counts are taken for every prefix length at once (one partially
    combined aggregation).  The answer for a hotel is the unique prefix on its
    path whose count is within the limit while its parent's is not (or length
    12), so each hotel meets exactly one answer cell in the final join, and an
    answer cell holds at most ``max_hotels`` hotels, which keeps that join
    free of hot keys.
    """
    h = repaired_hotels(spark, tables_dir).where(F.col("Id").isNotNull() & is_usable_point("Latitude", "Longitude"))
    h = h.select("Id", "Latitude", "Longitude").distinct().withColumn(
        "_gh", geohash("Latitude", "Longitude", MAX_PRECISION)
    )
    h = checkpoint(h)
    levels = F.explode(F.sequence(F.lit(1), F.lit(MAX_PRECISION))).alias("precision")
    counts = h.select(levels, "_gh").select("precision", F.expr("substring(_gh, 1, precision)").alias("cell"))
    counts = checkpoint(counts.groupBy("precision", "cell").agg(F.count(F.lit(1)).alias("cell_hotels")))
    parent = counts.select(
        (F.col("precision") + 1).alias("precision"),
        F.col("cell").alias("_parent"),
        F.col("cell_hotels").alias("_parent_hotels"),
    )
    child = counts.withColumn(
        "_parent", F.when(F.col("precision") > 1, F.expr("substring(cell, 1, precision - 1)"))
    )
    answers = child.join(parent, ["precision", "_parent"], "left").where(
        ((F.col("precision") == 1) | (F.col("_parent_hotels") > max_hotels))
        & ((F.col("cell_hotels") <= max_hotels) | (F.col("precision") == MAX_PRECISION))
    ).select("precision", "cell", "cell_hotels")
    probes = h.select("Id", "Latitude", "Longitude", "_gh", levels).withColumn(
        "cell", F.expr("substring(_gh, 1, precision)")
    )
    out = probes.join(answers, ["precision", "cell"])
    return out.select(
        "Id", "Latitude", "Longitude", F.col("precision").cast("int"), "cell", F.col("cell_hotels").cast("long")
    )


# Reference SQL (DuckDB) for the jobs above, over views of the input tables.
_OCCUPIED = f"""{sqltext.TAGGED_HOTELS}, {sqltext.TAGGED_WEATHER},
occupied AS (
  SELECT Weather_Geohash AS geohash FROM tagged_weather WHERE Weather_Geohash IS NOT NULL
  UNION SELECT Hotel_Geohash FROM tagged_hotels WHERE Hotel_Geohash IS NOT NULL)"""

_X, _Y = sqltext.cell_xy_sql("geohash")

CELL_BOUNDS_SQL = f"""WITH {_OCCUPIED}
SELECT geohash, -90 + {_Y} * 0.17578125 AS lat_min, -90 + ({_Y} + 1) * 0.17578125 AS lat_max,
       -180 + {_X} * 0.3515625 AS lng_min, -180 + ({_X} + 1) * 0.3515625 AS lng_max,
       -90 + ({_Y} + 0.5) * 0.17578125 AS lat_center, -180 + ({_X} + 0.5) * 0.3515625 AS lng_center
FROM occupied"""

NEIGHBOR_CELLS_SQL = f"""WITH {_OCCUPIED},
xy AS (SELECT geohash, {_X} AS x, {_Y} AS y FROM occupied),
dirs AS (SELECT * FROM (VALUES ('n', 0, 1), ('ne', 1, 1), ('e', 1, 0), ('se', 1, -1),
                               ('s', 0, -1), ('sw', -1, -1), ('w', -1, 0), ('nw', -1, 1)) d(direction, dx, dy))
SELECT geohash, direction, {sqltext.cell_from_xy_sql('((x + dx + 1024) % 1024)', '(y + dy)')} AS neighbor
FROM xy, dirs WHERE y + dy BETWEEN 0 AND 1023"""

NEAREST_RING_SQL = f"""WITH {sqltext.TAGGED_HOTELS}, {sqltext.TAGGED_WEATHER},
hc AS (SELECT Hotel_Geohash AS cell, count(*) AS hotel_rows FROM tagged_hotels WHERE Hotel_Geohash IS NOT NULL GROUP BY 1),
lonely AS (SELECT DISTINCT Weather_Geohash AS geohash FROM tagged_weather
           WHERE Weather_Geohash IS NOT NULL AND Weather_Geohash NOT IN (SELECT cell FROM hc)),
lx AS (SELECT geohash, {_X} AS x, {_Y} AS y FROM lonely),
hx AS (SELECT cell, hotel_rows, {sqltext.cell_xy_sql('cell')[0]} AS x, {sqltext.cell_xy_sql('cell')[1]} AS y FROM hc),
pairs AS (
  SELECT l.geohash, h.cell, h.hotel_rows,
         greatest(least(abs(l.x - h.x), 1024 - abs(l.x - h.x)), abs(l.y - h.y)) AS ring
  FROM lx l JOIN hx h ON abs(l.y - h.y) <= 8 AND least(abs(l.x - h.x), 1024 - abs(l.x - h.x)) <= 8),
best AS (SELECT geohash, arg_min((ring, cell, hotel_rows), (ring, cell)) AS b FROM pairs GROUP BY geohash)
SELECT l.geohash, CAST(b.b[1] AS INTEGER) AS ring, b.b[2] AS nearest_cell, CAST(b.b[3] AS BIGINT) AS hotel_rows
FROM lonely l LEFT JOIN best b ON l.geohash = b.geohash"""

ADAPTIVE_PRECISION_SQL = f"""WITH {sqltext.REPAIRED_HOTELS},
h AS (SELECT DISTINCT Id, Latitude, Longitude FROM repaired_hotels
      WHERE Id IS NOT NULL AND Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180),
g AS (SELECT *, {sqltext.geohash_sql('Latitude', 'Longitude', 12)} AS gh FROM h),
levels AS (SELECT g.*, p, substr(gh, 1, p) AS cell FROM g, range(1, 13) r(p)),
counts AS (SELECT p, cell, count(*) AS n FROM levels GROUP BY 1, 2),
lv AS (SELECT l.Id, l.Latitude, l.Longitude, l.p, l.cell, c.n FROM levels l JOIN counts c ON l.p = c.p AND l.cell = c.cell),
pick AS (SELECT Id, Latitude, Longitude, coalesce(min(CASE WHEN n <= 64 THEN p END), 12) AS precision FROM lv GROUP BY 1, 2, 3)
SELECT k.Id, k.Latitude, k.Longitude, CAST(k.precision AS INTEGER) AS precision, lv.cell, lv.n AS cell_hotels
FROM pick k JOIN lv ON k.Id = lv.Id AND k.Latitude = lv.Latitude AND k.Longitude = lv.Longitude AND k.precision = lv.p"""
