"""Jobs over the hotel export: loading, validation, patches, repair audits and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.functions import sqltext
from geoenrich.functions.coords import haversine_km, is_usable_point
from geoenrich.functions.text import address_query
from geoenrich.operators.geocode import answer_points, needs_geocoding
from geoenrich.operators.hotel_checks import (
    address_groups,
    hotel_place_keys,
    id_conflicts,
    quarantine_hotels,
)
from geoenrich.operators.neighbors import nearest_others
from geoenrich.operators.hotel_history import CONTENT, current_hotels, hotel_versions
from geoenrich.operators.repair import apply_patches, coordinate_sources, repair_coordinates
from geoenrich.plans.enrichment import hotels, repaired_hotels, responses
from geoenrich.sources.readers import (
    HOTEL_COLUMNS,
    read_coordinate_patches,
    read_hotels_source,
    read_hotels_text,
    parse_hotels,
)
from geoenrich.sources.snapshots import current_snapshot, write_snapshot
from geoenrich.sources.workspace import checkpoint, job_path, table_path


def raw_hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_hotels_source(spark, table_path(tables_dir, "hotels"))


def patches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_coordinate_patches(spark, table_path(tables_dir, "coordinate_patches"))


def load_hotels_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hotel export in the fixed seven-column schema, coordinate text read as numbers."""
    return hotels(spark, tables_dir)


def load_hotels_untyped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hotel export with every column as text."""
    return read_hotels_text(spark, table_path(tables_dir, "hotels"))


def hotels_missing_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotel rows that need geocoding because a parsed coordinate is null."""
    return needs_geocoding(hotels(spark, tables_dir))


def build_address_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The geocoder query text of every hotel row."""
    return hotels(spark, tables_dir).select(
        "Id", "Address", "City", "Country", address_query("Address", "City", "Country").alias("query")
    )


def hotel_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotel ids exported more than once with different content."""
    return id_conflicts(raw_hotels(spark, tables_dir))


def address_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotels sharing a normalized address, city and country."""
    return address_groups(raw_hotels(spark, tables_dir))


def quarantine_hotel_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate hotel rows; write valid rows and quarantined rows (with their reason) to two tables."""
    raw = raw_hotels(spark, tables_dir)
    checked = quarantine_hotels(raw, parse_hotels(raw))
    valid_path = job_path(spark, tables_dir, "hotels_valid")
    quarantine_path = job_path(spark, tables_dir, "hotels_quarantine")
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(valid_path)
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    valid = spark.read.parquet(valid_path).withColumn("reason", F.lit(None).cast("string"))
    return valid.unionByName(spark.read.parquet(quarantine_path))


def apply_coordinate_patches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill missing hotel coordinates from the patch file and write the patched table."""
    out = apply_patches(hotels(spark, tables_dir), patches(spark, tables_dir))
    path = job_path(spark, tables_dir, "patched_hotels")
    out.write.mode("overwrite").parquet(path)
    return spark.read.schema(out.schema).parquet(path)


def patch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the patch file: repeated ids, conflicting points and ids with no hotel."""
    p = patches(spark, tables_dir).where(F.col("rawDfId").isNotNull())
    points = p.groupBy("rawDfId", "rawDfLatitude", "rawDfLongitude").agg(F.count(F.lit(1)).alias("n"))
    per_id = points.groupBy("rawDfId").agg(
        F.sum("n").alias("patch_rows"),
        F.count(F.lit(1)).alias("distinct_points"),
        F.sum(F.when(F.col("rawDfLatitude").isNull() | F.col("rawDfLongitude").isNull(), F.col("n")).otherwise(0)).alias(
            "null_coordinates"
        ),
    )
    h = raw_hotels(spark, tables_dir).where(F.col("Id").isNotNull()).groupBy("Id").agg(
        F.count(F.lit(1)).alias("hotel_rows")
    )
    j = per_id.join(h, per_id["rawDfId"] == h["Id"], "left")
    hotel_rows = F.coalesce(F.col("hotel_rows"), F.lit(0)).cast("long")
    status = (
        F.when(hotel_rows == 0, F.lit("orphan"))
        .when(F.col("distinct_points") > 1, F.lit("conflict"))
        .otherwise(F.lit("ok"))
    )
    return j.select(
        "rawDfId",
        F.col("patch_rows").cast("long").alias("patch_rows"),
        F.col("distinct_points").cast("long").alias("distinct_points"),
        hotel_rows.alias("hotel_rows"),
        F.col("null_coordinates").cast("long").alias("null_coordinates"),
        status.alias("status"),
    )


def _repair_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = hotels(spark, tables_dir).withColumn(
        "_incomplete", F.col("Latitude").isNull() | F.col("Longitude").isNull()
    )
    fixed = repair_coordinates(h, responses(spark, tables_dir))
    return fixed.withColumn("_unresolved", F.col("Latitude").isNull() | F.col("Longitude").isNull())


def count_unresolved_hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotel rows lacking a coordinate before repair and still after it, with unanswered queries."""
    flags = _repair_flags(spark, tables_dir)
    counts = flags.agg(
        F.sum(F.col("_incomplete").cast("long")).alias("incomplete_rows"),
        F.sum(F.col("_unresolved").cast("long")).alias("unresolved_rows"),
        F.sum((F.col("_incomplete") & address_query("Address", "City", "Country").isNull()).cast("long")).alias(
            "null_query_rows"
        ),
    )
    queries = (
        needs_geocoding(hotels(spark, tables_dir))
        .select(address_query("Address", "City", "Country").alias("query"))
        .where(F.col("query").isNotNull())
        .distinct()
    )
    answered = answer_points(responses(spark, tables_dir)).select("query")
    unanswered = queries.join(answered, "query", "left_anti").agg(
        F.count(F.lit(1)).cast("long").alias("unanswered_queries")
    )
    # Both sides are single-row aggregates; the constant key joins them without a cross join.
    left = counts.select(
        F.lit(0).alias("_k"),
        F.coalesce("incomplete_rows", F.lit(0)).cast("long").alias("incomplete_rows"),
        F.coalesce("unresolved_rows", F.lit(0)).cast("long").alias("unresolved_rows"),
        F.coalesce("null_query_rows", F.lit(0)).cast("long").alias("null_query_rows"),
    )
    right = unanswered.withColumn("_k", F.lit(0))
    return left.join(right, "_k").select(
        "incomplete_rows", "unresolved_rows", "unanswered_queries", "null_query_rows"
    )


def city_hotel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotels per normalized country and city, with rows lacking coordinates before and after repair."""
    flags = hotel_place_keys(_repair_flags(spark, tables_dir))
    return flags.groupBy("country_key", "city_key").agg(
        F.count_distinct("Id").alias("hotel_ids"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("_incomplete").cast("long")).alias("incomplete_rows"),
        F.sum(F.col("_unresolved").cast("long")).alias("unresolved_rows"),
    )


def hotel_coordinate_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each final coordinate of every hotel row came from."""
    return coordinate_sources(hotels(spark, tables_dir), responses(spark, tables_dir))


def lookup_hotel_coordinates(spark: SparkSession, tables_dir: str, hotel_id: int | None = None) -> DataFrame:
    """Repaired coordinates of one hotel id (by default the smallest id that needed geocoding)."""
    repaired = repaired_hotels(spark, tables_dir)
    if hotel_id is None:
        first = needs_geocoding(hotels(spark, tables_dir)).agg(F.min("Id")).first()[0]
        hotel_id = first
    if hotel_id is None:
        return repaired.where(F.lit(False)).select("Id", "Latitude", "Longitude")
    return repaired.where(F.col("Id") == F.lit(hotel_id).cast("long")).select("Id", "Latitude", "Longitude")


def hotels_in_bounding_box(
    spark: SparkSession,
    tables_dir: str,
    lat_min: float = 46.3,
    lat_max: float = 49.1,
    lng_min: float = 9.5,
    lng_max: float = 17.2,
) -> DataFrame:
    """Repaired hotels inside a box; when lng_min > lng_max the box crosses the antimeridian."""
    return hotels_in_box(repaired_hotels(spark, tables_dir), lat_min, lat_max, lng_min, lng_max)


def hotels_in_box(h: DataFrame, lat_min: float, lat_max: float, lng_min: float, lng_max: float) -> DataFrame:
    lat, lng = F.col("Latitude"), F.col("Longitude")
    in_lat = lat.between(lat_min, lat_max) & ~F.isnan(lat)
    if lng_min <= lng_max:
        in_lng = lng.between(lng_min, lng_max)
    else:
        in_lng = (lng >= lng_min) | (lng <= lng_max)
    in_lng = in_lng & ~F.isnan(lng)
    return h.where(F.coalesce(in_lat & in_lng, F.lit(False))).select(*HOTEL_COLUMNS)


def hotels_within_radius(
    spark: SparkSession,
    tables_dir: str,
    center_lat: float = 48.081,
    center_lng: float = 15.994,
    radius_km: float = 50.0,
) -> DataFrame:
    """Repaired hotels within ``radius_km`` of a point, with their great-circle distance."""
    if radius_km <= 0:
        raise ValueError("radius_km must be positive")
    h = repaired_hotels(spark, tables_dir).where(is_usable_point("Latitude", "Longitude"))
    d = haversine_km(F.col("Latitude"), F.col("Longitude"), F.lit(center_lat), F.lit(center_lng))
    return h.select("Id", "Name", "Latitude", "Longitude", d.alias("distance_km")).where(
        F.col("distance_km") <= radius_km
    )


def nearest_hotels_per_hotel(spark: SparkSession, tables_dir: str, count: int = 5) -> DataFrame:
    """The nearest other hotels of each repaired hotel, however far away they are."""
    h = repaired_hotels(spark, tables_dir).where(F.col("Id").isNotNull() & is_usable_point("Latitude", "Longitude"))
    return nearest_others(checkpoint(h.select("Id", "Latitude", "Longitude").distinct()), count)


# Reference SQL (DuckDB) for the jobs above, over views of the input tables.
PARSED_HOTELS_SQL = f"WITH {sqltext.PARSED_HOTELS} SELECT * FROM parsed_hotels"

HOTELS_AS_TEXT_SQL = """SELECT CAST(Id AS VARCHAR) AS Id, Name, Country, City, Address, Latitude, Longitude FROM hotels"""

HOTELS_NEEDING_GEOCODING_SQL = f"""WITH {sqltext.PARSED_HOTELS}
SELECT * FROM parsed_hotels WHERE Latitude IS NULL OR Longitude IS NULL"""

ADDRESS_QUERIES_SQL = f"""WITH {sqltext.PARSED_HOTELS}
SELECT Id, Address, City, Country, Address || ', ' || City || ', ' || Country AS query FROM parsed_hotels"""

ID_CONFLICTS_SQL = """SELECT Id, sum(copies) AS rows, count(*) AS versions FROM (
  SELECT Id, Name, Country, City, Address, Latitude, Longitude, count(*) AS copies
  FROM hotels WHERE Id IS NOT NULL GROUP BY ALL) v
GROUP BY Id HAVING count(*) > 1"""

ADDRESS_GROUPS_SQL = f"""SELECT address_key, city_key, country_key, list_sort(list(DISTINCT Id)) AS ids,
       CAST(count(DISTINCT Id) AS BIGINT) AS id_count
FROM (SELECT {sqltext.place_key_sql('Address')} AS address_key, {sqltext.place_key_sql('City')} AS city_key,
             {sqltext.place_key_sql('Country')} AS country_key, Id
      FROM hotels WHERE Id IS NOT NULL AND Address IS NOT NULL AND City IS NOT NULL AND Country IS NOT NULL) k
GROUP BY ALL HAVING count(DISTINCT Id) >= 2"""

PATCHED_HOTELS_SQL = f"""WITH {sqltext.PARSED_HOTELS},
clean AS (
  SELECT rawDfId, min(rawDfLatitude) AS lat, min(rawDfLongitude) AS lng FROM (
    SELECT DISTINCT rawDfId, rawDfLatitude, rawDfLongitude FROM coordinate_patches WHERE rawDfId IS NOT NULL) d
  GROUP BY rawDfId HAVING count(*) = 1)
SELECT h.Id, h.Name, h.Country, h.City, h.Address,
       coalesce(h.Latitude, c.lat) AS Latitude, coalesce(h.Longitude, c.lng) AS Longitude
FROM parsed_hotels h LEFT JOIN clean c ON h.Id = c.rawDfId"""

PATCH_AUDIT_SQL = """WITH p AS (
  SELECT rawDfId, rawDfLatitude, rawDfLongitude, count(*) AS n FROM coordinate_patches
  WHERE rawDfId IS NOT NULL GROUP BY ALL),
per_id AS (
  SELECT rawDfId, sum(n) AS patch_rows, count(*) AS distinct_points,
         sum(CASE WHEN rawDfLatitude IS NULL OR rawDfLongitude IS NULL THEN n ELSE 0 END) AS null_coordinates
  FROM p GROUP BY rawDfId),
h AS (SELECT Id, count(*) AS hotel_rows FROM hotels WHERE Id IS NOT NULL GROUP BY Id)
SELECT rawDfId, CAST(patch_rows AS BIGINT) AS patch_rows, CAST(distinct_points AS BIGINT) AS distinct_points,
       CAST(coalesce(hotel_rows, 0) AS BIGINT) AS hotel_rows, CAST(null_coordinates AS BIGINT) AS null_coordinates,
       CASE WHEN coalesce(hotel_rows, 0) = 0 THEN 'orphan' WHEN distinct_points > 1 THEN 'conflict' ELSE 'ok' END AS status
FROM per_id LEFT JOIN h ON per_id.rawDfId = h.Id"""

UNRESOLVED_COUNTS_SQL = f"""WITH {sqltext.REPAIRED_HOTELS},
inc AS (SELECT *, Address || ', ' || City || ', ' || Country AS query FROM parsed_hotels
        WHERE Latitude IS NULL OR Longitude IS NULL)
SELECT (SELECT count(*) FROM inc) AS incomplete_rows,
       (SELECT count(*) FROM repaired_hotels WHERE Latitude IS NULL OR Longitude IS NULL) AS unresolved_rows,
       (SELECT count(DISTINCT query) FROM inc WHERE query IS NOT NULL
          AND query NOT IN (SELECT query FROM geocode_responses WHERE result_rank = 0 AND query IS NOT NULL))
         AS unanswered_queries,
       (SELECT count(*) FROM inc WHERE query IS NULL) AS null_query_rows"""

CITY_COUNTS_SQL = f"""WITH {sqltext.PARSED_HOTELS}, {sqltext.BEST_ANSWERS},
flags AS (
  SELECT h.Id, h.Country, h.City,
         (h.Latitude IS NULL OR h.Longitude IS NULL) AS incomplete,
         (coalesce(h.Latitude, b.answer_lat) IS NULL OR coalesce(h.Longitude, b.answer_lng) IS NULL) AS unresolved
  FROM parsed_hotels h LEFT JOIN best_answers b
    ON h.Id IS NOT NULL AND (h.Latitude IS NULL OR h.Longitude IS NULL)
   AND b.query = h.Address || ', ' || h.City || ', ' || h.Country)
SELECT {sqltext.country_key_sql('Country')} AS country_key, {sqltext.place_key_sql('City')} AS city_key,
       count(DISTINCT Id) AS hotel_ids, count(*) AS rows,
       CAST(sum(CASE WHEN incomplete THEN 1 ELSE 0 END) AS BIGINT) AS incomplete_rows,
       CAST(sum(CASE WHEN unresolved THEN 1 ELSE 0 END) AS BIGINT) AS unresolved_rows
FROM flags GROUP BY 1, 2"""

COORDINATE_SOURCES_SQL = f"""WITH {sqltext.PARSED_HOTELS}, {sqltext.BEST_ANSWERS},
s AS (
  SELECT h.Id,
         CASE WHEN h.Latitude IS NOT NULL THEN 'input' WHEN b.answer_lat IS NOT NULL THEN 'geocoder' ELSE 'none' END AS lat_source,
         CASE WHEN h.Longitude IS NOT NULL THEN 'input' WHEN b.answer_lng IS NOT NULL THEN 'geocoder' ELSE 'none' END AS lng_source
  FROM parsed_hotels h LEFT JOIN best_answers b
    ON h.Id IS NOT NULL AND (h.Latitude IS NULL OR h.Longitude IS NULL)
   AND b.query = h.Address || ', ' || h.City || ', ' || h.Country)
SELECT Id, lat_source, lng_source,
       (lat_source = 'input' AND lng_source = 'geocoder') OR (lat_source = 'geocoder' AND lng_source = 'input') AS mixed
FROM s"""

QUARANTINED_HOTELS_SQL = f"""WITH {sqltext.PARSED_HOTELS},
conflicts AS ({ID_CONFLICTS_SQL})
SELECT h.*, CASE
  WHEN h.Id IS NULL THEN 'null_id'
  WHEN h.Id IN (SELECT Id FROM conflicts) THEN 'id_conflict'
  WHEN isnan(h.Latitude) OR isnan(h.Longitude) OR NOT (h.Latitude BETWEEN -90 AND 90)
       OR NOT (h.Longitude BETWEEN -180 AND 180) OR (h.Latitude = 0 AND h.Longitude = 0) THEN 'bad_point'
  END AS reason
FROM parsed_hotels h"""

HOTEL_LOOKUP_SQL = f"""WITH {sqltext.REPAIRED_HOTELS}
SELECT Id, Latitude, Longitude FROM repaired_hotels
WHERE Id = (SELECT min(Id) FROM parsed_hotels WHERE Latitude IS NULL OR Longitude IS NULL)"""

HOTELS_IN_DEFAULT_BOX_SQL = f"""WITH {sqltext.REPAIRED_HOTELS}
SELECT * FROM repaired_hotels
WHERE Latitude BETWEEN 46.3 AND 49.1 AND Longitude BETWEEN 9.5 AND 17.2
  AND NOT isnan(Latitude) AND NOT isnan(Longitude)"""

HOTELS_NEAR_DEFAULT_POINT_SQL = f"""WITH {sqltext.REPAIRED_HOTELS},
d AS (SELECT Id, Name, Latitude, Longitude,
             {sqltext.haversine_sql('Latitude', 'Longitude', '48.081', '15.994')} AS distance_km
      FROM repaired_hotels
      WHERE Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180)
SELECT * FROM d WHERE distance_km <= 50.0"""


def upsert_hotel_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the export lines that arrived since the last run (``hotel_exports``) into the hotel master.

    The master lasts from run to run and has one current row per Id, with the content of its
    last version.  Only lines after the last one that it holds are read.
    """
    path = job_path(spark, tables_dir, "hotel_master")
    lines = spark.read.parquet(table_path(tables_dir, "hotel_exports"))
    master = current_snapshot(spark, path)
    if master is None:
        master = write_snapshot(current_hotels(lines), path)
    else:
        new = lines.where(F.col("line_id") > F.lit(master.agg(F.max("line_id")).first()[0] or 0))
        if not new.isEmpty():
            master = write_snapshot(current_hotels(master.unionByName(new.select(*master.columns))), path)
    return master.select("Id", *CONTENT)


def hotel_master_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every version of each hotel in the export history (``hotel_exports``) with its time span."""
    path = job_path(spark, tables_dir, "hotel_history")
    versions = hotel_versions(spark.read.parquet(table_path(tables_dir, "hotel_exports")))
    versions.write.mode("overwrite").parquet(path)
    return spark.read.schema(versions.schema).parquet(path)


HOTEL_HISTORY_SQL = """WITH lines AS (
  SELECT * FROM hotel_exports WHERE Id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Id, exported_at ORDER BY line_id DESC) = 1),
opened AS (
  SELECT * FROM lines WINDOW w AS (PARTITION BY Id ORDER BY exported_at)
  QUALIFY lag(line_id) OVER w IS NULL
       OR Name IS DISTINCT FROM lag(Name) OVER w OR Country IS DISTINCT FROM lag(Country) OVER w
       OR City IS DISTINCT FROM lag(City) OVER w OR Address IS DISTINCT FROM lag(Address) OVER w
       OR Latitude IS DISTINCT FROM lag(Latitude) OVER w OR Longitude IS DISTINCT FROM lag(Longitude) OVER w)
SELECT Id, CAST(row_number() OVER w AS INTEGER) AS version, Name, Country, City, Address, Latitude, Longitude,
       exported_at AS valid_from, lead(exported_at) OVER w AS valid_to
FROM opened WINDOW w AS (PARTITION BY Id ORDER BY exported_at)"""


HOTEL_MASTER_SQL = """SELECT Id, Name, Country, City, Address, Latitude, Longitude FROM hotel_exports WHERE Id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY Id ORDER BY exported_at DESC, line_id DESC) = 1"""

NEAREST_HOTELS_SQL = f"""WITH {sqltext.REPAIRED_HOTELS},
h AS (SELECT DISTINCT Id, Latitude, Longitude FROM repaired_hotels
      WHERE Id IS NOT NULL AND Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180),
pairs AS (SELECT a.Id, a.Latitude, a.Longitude, b.Id AS neighbor_id,
                 min({sqltext.haversine_sql('a.Latitude', 'a.Longitude', 'b.Latitude', 'b.Longitude')}) AS distance_km
          FROM h a JOIN h b ON a.Id <> b.Id GROUP BY ALL)
SELECT Id, Latitude, Longitude,
       CAST(row_number() OVER (PARTITION BY Id, Latitude, Longitude ORDER BY distance_km, neighbor_id) AS INTEGER) AS rank,
       neighbor_id, distance_km
FROM pairs QUALIFY rank <= 5"""
