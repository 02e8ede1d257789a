"""Hotels joined to weather: per-place temperatures, coverage, skew and size checks.

Weather is always reduced to cells (one row per cell and date, or one row per
cell) before it meets hotels, so the joins run against small per-cell tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoenrich.functions import sqltext
from geoenrich.functions.coords import is_usable_point
from geoenrich.functions.geohash import cell_column, cell_from_xy, cell_row
from geoenrich.operators.cells import clean_readings, dated_cell_days
from geoenrich.operators.enrich import join_by_cell
from geoenrich.operators.hotel_checks import hotel_place_keys
from geoenrich.operators.interpolate import estimate_from_others, nearest_value
from geoenrich.operators.nearest import nearest_readings
from geoenrich.plans.climate import GAP_FILL_SQL, cell_days, temperature_gap_fill
from geoenrich.plans.enrichment import (
    TAGGED_HOTEL_COLUMNS,
    enriched,
    kept_readings,
    repaired_hotels,
    tagged_hotels,
    tagged_weather,
    weather,
)
from geoenrich.sources.readers import (
    GEOCODE_SCHEMA,
    HOTEL_SOURCE_SCHEMA,
    PATCH_SCHEMA,
    WEATHER_SCHEMA,
    read_coordinate_patches,
    read_geocode_responses,
    read_hotels_source,
    read_weather,
)
from geoenrich.sources.workspace import checkpoint, job_path, table_path

GRID_COLUMNS = 1024  # columns of the 4-character grid
GRID_ROWS = 1024  # rows of the 4-character grid


def _country_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = hotel_place_keys(tagged_hotels(spark, tables_dir))
    return h.where(F.col("country_key").isNotNull() & F.col("Hotel_Geohash").isNotNull()).select(
        "country_key", F.col("Hotel_Geohash").alias("geohash")
    ).distinct()


def country_daily_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean over the cells where each country's hotels are."""
    cc = _country_cells(spark, tables_dir)
    j = cell_days(spark, tables_dir).join(cc, "geohash")
    return j.groupBy("country_key", "wthr_date").agg(
        F.count(F.lit(1)).alias("cells"), F.avg("avg_tmpr_C").alias("avg_tmpr_C")
    )


def city_monthly_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean of the cell-day means of the cells each city's hotels occupy."""
    h = hotel_place_keys(tagged_hotels(spark, tables_dir))
    cities = h.where(
        F.col("country_key").isNotNull() & F.col("city_key").isNotNull() & F.col("Hotel_Geohash").isNotNull()
    ).select("country_key", "city_key", F.col("Hotel_Geohash").alias("geohash")).distinct()
    days = dated_cell_days(cell_days(spark, tables_dir))
    j = days.join(cities, "geohash")
    return j.groupBy(
        "country_key",
        "city_key",
        F.year("day_date").cast("int").alias("year"),
        F.month("day_date").cast("int").alias("month"),
    ).agg(F.count(F.lit(1)).alias("cell_days"), F.avg("avg_tmpr_C").alias("avg_tmpr_C"))


def approx_temperature_quantiles_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of cell-day means over each country's cells.

    ``percentile_approx`` keeps a mergeable quantile summary per country with
    rank error 1/10000, far inside the one-percent bound asked for.
    """
    cc = _country_cells(spark, tables_dir)
    vals = cell_days(spark, tables_dir).where(F.col("avg_tmpr_C").isNotNull()).join(cc, "geohash")
    return vals.groupBy("country_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("avg_tmpr_C", 0.5, 10000).alias("p50_C"),
        F.percentile_approx("avg_tmpr_C", 0.9, 10000).alias("p90_C"),
    )


def _hotel_cells_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tagged_hotels(spark, tables_dir).where(
        F.col("Id").isNotNull() & F.col("Hotel_Geohash").isNotNull()
    ).select("Id", "Hotel_Geohash").distinct()


def hotel_daily_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each repaired hotel with its cell's average weather on every date that has readings there."""
    hotels = checkpoint(_hotel_cells_distinct(spark, tables_dir))
    per_cell = cell_days(spark, tables_dir).select("geohash", "wthr_date", "readings", "avg_tmpr_C")
    j = join_by_cell(hotels, "Hotel_Geohash", per_cell, "geohash")
    return j.select("Id", "geohash", "wthr_date", "readings", "avg_tmpr_C")


def with_block_cells(df: DataFrame, cell: str, name: str) -> DataFrame:
    """One row per input row and cell of its 3x3 block (fewer next to a pole), the block cell in ``name``.

    The cell's column and row are decoded once, the nine offsets exploded, and
    one cell encoded per exploded row, which keeps each generated method small.
    """
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    xy = df.withColumn("_x", cell_column(cell)).withColumn("_y", cell_row(cell))
    spread = xy.withColumn("_o", F.explode(offsets))
    ny = F.col("_y") + F.col("_o.dy")
    # Without coalesce Spark would look for cells without a row in every input row, before they are summed.
    spread = spread.where(F.coalesce((ny >= 0) & (ny < GRID_ROWS), F.lit(False)))
    nx = F.pmod(F.col("_x") + F.col("_o.dx"), F.lit(GRID_COLUMNS))
    return spread.withColumn(name, cell_from_xy(nx, F.col("_y") + F.col("_o.dy"))).drop("_x", "_y", "_o")


def neighbor_cell_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hotel's daily weather over its cell and the eight around it.

    Readings are summed per (cell, date) and each sum is sent to the blocks of
    the cells it borders; the block totals are then joined to hotels, so the
    large per-hotel output is produced by the last join with no aggregation
    after it.
    """
    clean = clean_readings(weather(spark, tables_dir))
    per_cell = clean.groupBy("geohash", "wthr_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("avg_tmpr_C").alias("s"), F.count("avg_tmpr_C").alias("k")
    )
    hotels = checkpoint(_hotel_cells_distinct(spark, tables_dir))
    centers = hotels.select(F.col("Hotel_Geohash").alias("center")).distinct()
    spread = with_block_cells(per_cell, "geohash", "center")
    spread = spread.join(centers, "center", "left_semi")
    blocks = spread.groupBy("center", "wthr_date").agg(
        F.sum("n").alias("readings"),
        F.count(F.lit(1)).cast("int").alias("cells_with_data"),
        (F.sum("s") / F.sum("k")).alias("avg_tmpr_C"),
    )
    j = join_by_cell(hotels, "Hotel_Geohash", blocks, "center")
    return j.select(
        "Id",
        F.col("Hotel_Geohash").alias("geohash"),
        "wthr_date",
        F.col("readings").cast("long"),
        "cells_with_data",
        "avg_tmpr_C",
    )


def nearest_reading_per_hotel_day(spark: SparkSession, tables_dir: str, radius_km: float = 25.0) -> DataFrame:
    """For each hotel and date, the nearest clean reading within ``radius_km``, ignoring cell edges.

    Each hotel ranks the stations around it once; a date takes the best-ranked
    station with a reading that day (see ``operators.nearest``).
    """
    clean = clean_readings(weather(spark, tables_dir)).where(F.col("avg_tmpr_C").isNotNull())
    h = repaired_hotels(spark, tables_dir).where(F.col("Id").isNotNull() & is_usable_point("Latitude", "Longitude"))
    h = h.select("Id", "Latitude", "Longitude").distinct()
    return nearest_readings(h, clean.select("wthr_date", "lat", "lng", "avg_tmpr_C"), radius_km)


def hotels_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired hotel rows per cell (null cell included) and their share of all hotel rows."""
    tagged = tagged_hotels(spark, tables_dir)
    total = tagged.count()
    agg = tagged.groupBy(F.col("Hotel_Geohash").alias("geohash")).agg(
        F.count(F.lit(1)).alias("hotel_rows"), F.count_distinct("Id").alias("distinct_ids")
    )
    return agg.withColumn("share", F.col("hotel_rows") / F.lit(float(max(total, 1))))


def weather_cells_without_hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells with weather but no hotel, with their readings and days."""
    w = tagged_weather(spark, tables_dir).where(F.col("Weather_Geohash").isNotNull())
    per = w.groupBy(F.col("Weather_Geohash").alias("geohash"), "wthr_date").agg(F.count(F.lit(1)).alias("n"))
    cells = per.groupBy("geohash").agg(F.sum("n").cast("long").alias("readings"), F.count("wthr_date").alias("days"))
    hotel_cells = tagged_hotels(spark, tables_dir).where(F.col("Hotel_Geohash").isNotNull()).select(
        F.col("Hotel_Geohash").alias("geohash")
    )
    return cells.join(hotel_cells, "geohash", "left_anti")


def hotels_without_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct repaired hotel rows that no reading's cell matches, with the reason."""
    tagged = tagged_hotels(spark, tables_dir).select(*TAGGED_HOTEL_COLUMNS).distinct()
    wcells = tagged_weather(spark, tables_dir).where(F.col("Weather_Geohash").isNotNull()).select(
        F.col("Weather_Geohash").alias("_wcell")
    ).distinct()
    no_cell = tagged.where(F.col("Hotel_Geohash").isNull()).withColumn("reason", F.lit("no_cell"))
    no_weather = (
        tagged.where(F.col("Hotel_Geohash").isNotNull())
        .join(wcells, F.col("Hotel_Geohash") == F.col("_wcell"), "left_anti")
        .withColumn("reason", F.lit("no_weather"))
    )
    return no_cell.unionByName(no_weather)


def _cell_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrichment output rows per cell from kept readings and hotel counts, without the join."""
    kept = kept_readings(spark, tables_dir).groupBy("geohash").agg(F.count(F.lit(1)).alias("days"))
    hotels = tagged_hotels(spark, tables_dir).where(F.col("Hotel_Geohash").isNotNull()).groupBy(
        F.col("Hotel_Geohash").alias("geohash")
    ).agg(F.count(F.lit(1)).alias("hotel_rows"))
    j = kept.join(hotels, kept["geohash"].eqNullSafe(hotels["geohash"]), "left").select(
        kept["geohash"], "days", F.coalesce("hotel_rows", F.lit(0)).alias("hotel_rows")
    )
    return j.withColumn("row_count", F.col("days") * F.greatest(F.col("hotel_rows"), F.lit(1)))


def output_rows_per_geohash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrichment output rows per cell: kept readings times max(1, hotel rows in the cell)."""
    return _cell_row_counts(spark, tables_dir).select("geohash", F.col("row_count").cast("long"))


def enrichment_row_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the enrichment's row count with the sum over kept readings of max(1, hotels in cell)."""
    per = _cell_row_counts(spark, tables_dir)
    expected = per.agg(
        F.sum("days").cast("long").alias("kept_readings"),
        F.sum("row_count").cast("long").alias("expected_rows"),
        F.sum(F.when(F.col("hotel_rows") == 0, F.col("days")).otherwise(0)).cast("long").alias("rows_without_hotel"),
    ).withColumn("_k", F.lit(0))
    output = enriched(spark, tables_dir).agg(F.count(F.lit(1)).cast("long").alias("output_rows")).withColumn("_k", F.lit(0))
    j = expected.join(output, "_k")
    return j.select(
        "kept_readings",
        "expected_rows",
        "output_rows",
        "rows_without_hotel",
        (F.col("output_rows") == F.col("expected_rows")).alias("ok"),
    )


def hot_cells_report(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The cells producing the most enrichment rows, with their hotels, days and share."""
    per = checkpoint(_cell_row_counts(spark, tables_dir))
    total = per.agg(F.sum("row_count")).first()[0] or 0
    ranked = per.where(F.col("geohash").isNotNull()).orderBy(F.col("row_count").desc(), F.col("geohash").asc()).limit(top)
    w = Window.orderBy(F.col("row_count").desc(), F.col("geohash").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "geohash",
        F.col("row_count").cast("long"),
        F.col("hotel_rows").cast("long"),
        F.col("days").cast("long"),
        (F.col("row_count") / F.lit(float(max(total, 1)))).alias("share"),
    )


def count_rows_per_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the four input tables and of the enrichment output."""
    parts = [
        ("hotels", read_hotels_source(spark, table_path(tables_dir, "hotels"))),
        ("weather", read_weather(spark, table_path(tables_dir, "weather"))),
        ("geocode_responses", read_geocode_responses(spark, table_path(tables_dir, "geocode_responses"))),
        ("coordinate_patches", read_coordinate_patches(spark, table_path(tables_dir, "coordinate_patches"))),
        ("enriched", enriched(spark, tables_dir)),
    ]
    out = None
    for name, df in parts:
        one = df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = one if out is None else out.unionByName(one)
    return out


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, blank text and NaN in every top-level column of the four input tables.

    One aggregation per table computes all of its columns' counts in a single
    scan; the result is unpivoted to one row per column.
    """
    tables = [
        ("hotels", read_hotels_source(spark, table_path(tables_dir, "hotels"))),
        ("weather", read_weather(spark, table_path(tables_dir, "weather"))),
        ("geocode_responses", read_geocode_responses(spark, table_path(tables_dir, "geocode_responses"))),
        ("coordinate_patches", read_coordinate_patches(spark, table_path(tables_dir, "coordinate_patches"))),
    ]
    out = None
    for name, df in tables:
        aggs = [F.count(F.lit(1)).alias("total_rows")]
        rows = []
        for i, field in enumerate(df.schema.fields):
            c = F.col(field.name)
            t = field.dataType.simpleString()
            blank = F.sum((c.rlike(r"^\s*$")).cast("long")) if t == "string" else F.lit(0).cast("long")
            nan = F.sum(F.isnan(c).cast("long")) if t == "double" else F.lit(0).cast("long")
            aggs += [
                F.sum(c.isNull().cast("long")).alias(f"n{i}"),
                F.coalesce(blank, F.lit(0)).alias(f"b{i}"),
                F.coalesce(nan, F.lit(0)).alias(f"x{i}"),
            ]
            rows.append(
                F.struct(
                    F.lit(field.name).alias("column_name"),
                    F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("long").alias("null_rows"),
                    F.col(f"b{i}").cast("long").alias("blank_rows"),
                    F.col(f"x{i}").cast("long").alias("nan_rows"),
                )
            )
        prof = df.agg(*aggs).select("total_rows", F.explode(F.array(*rows)).alias("p"))
        one = prof.select(
            F.lit(name).alias("table_name"),
            "p.column_name",
            F.col("total_rows").cast("long"),
            "p.null_rows",
            "p.blank_rows",
            "p.nan_rows",
        )
        out = one if out is None else out.unionByName(one)
    return out


def hotel_heat_waves(spark: SparkSession, tables_dir: str, hot_c: float = 25.0, least_days: int = 3) -> DataFrame:
    """Runs of at least ``least_days`` calendar days at ``hot_c`` or more in cells with hotels.

    Days without a reading count with their interpolated temperature.
    """
    hotels = tagged_hotels(spark, tables_dir).where(F.col("Id").isNotNull() & F.col("Hotel_Geohash").isNotNull())
    hotels = hotels.groupBy(F.col("Hotel_Geohash").alias("geohash")).agg(F.count_distinct("Id").alias("hotels"))
    is_hot = (F.round("avg_tmpr_C", 6) >= hot_c) & ~F.isnan("avg_tmpr_C")
    hot = temperature_gap_fill(spark, tables_dir).where(is_hot)
    # Consecutive days have the same difference to their number in order.
    number = F.row_number().over(Window.partitionBy("geohash").orderBy("day_date"))
    runs = hot.withColumn("run", F.date_sub("day_date", number)).groupBy("geohash", "run").agg(
        F.min("day_date").alias("first_day"), F.max("day_date").alias("last_day"), F.count("*").cast("int").alias("days"),
        F.count_if("filled").cast("int").alias("filled_days"), F.max("avg_tmpr_C").alias("peak_C"),
    )
    return runs.where(F.col("days") >= least_days).drop("run").join(hotels, "geohash")


def estimate_missing_hotel_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a temperature for every hotel cell and date, estimated from other cells where there is no reading.

    The mean errors of the estimates and of a simple guess, the nearest other cell's value, are written
    beside it; see ``estimate_errors``.
    """
    is_finite = F.abs("avg_tmpr_C") < float("inf")
    observed = checkpoint(cell_days(spark, tables_dir).where(is_finite).select("geohash", "wthr_date", F.col("avg_tmpr_C").alias("value")))
    cells = tagged_hotels(spark, tables_dir).where("Hotel_Geohash IS NOT NULL").select(F.col("Hotel_Geohash").alias("geohash")).distinct()
    found = estimate_from_others(observed, cells).join(observed.withColumnRenamed("value", "observed_C"), ["geohash", "wthr_date"], "left")
    found = found.select("geohash", "wthr_date", "observed_C", "estimated_C", F.coalesce("observed_C", "estimated_C").alias("avg_tmpr_C"))
    path = job_path(spark, tables_dir, "hotel_cell_temperatures")
    found.write.mode("overwrite").parquet(f"{path}/table")
    stored = spark.read.schema(found.schema).parquet(f"{path}/table")
    tested = stored.where("observed_C IS NOT NULL").join(nearest_value(observed), ["geohash", "wthr_date"]).where("nearest_C IS NOT NULL")
    error = lambda guess: F.avg(F.abs(F.col(guess) - F.col("observed_C")))
    errors = tested.agg(error("estimated_C").alias("estimate_error"), error("nearest_C").alias("nearest_error"), F.count("*").alias("tested"))
    errors.write.mode("overwrite").parquet(f"{path}/errors")
    return stored


def estimate_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the last run of ``estimate_missing_hotel_weather`` found: ``estimate_error, nearest_error, tested``."""
    return spark.read.parquet(f"{job_path(spark, tables_dir, 'hotel_cell_temperatures')}/errors")


# Reference SQL (DuckDB) for the jobs above, over views of the input tables.
_COUNTRY_CELLS = f"""country_cells AS (
  SELECT DISTINCT {sqltext.country_key_sql('Country')} AS country_key, Hotel_Geohash AS geohash FROM tagged_hotels
  WHERE {sqltext.country_key_sql('Country')} IS NOT NULL AND Hotel_Geohash IS NOT NULL)"""

COUNTRY_DAILY_SQL = f"""WITH {sqltext.TAGGED_HOTELS}, {sqltext.CELL_DAYS}, {_COUNTRY_CELLS}
SELECT c.country_key, d.wthr_date, count(*) AS cells, avg(d.avg_tmpr_C) AS avg_tmpr_C
FROM cell_days d JOIN country_cells c ON d.geohash = c.geohash GROUP BY 1, 2"""

CITY_MONTHLY_SQL = f"""WITH {sqltext.TAGGED_HOTELS}, {sqltext.DATED_CELL_DAYS},
city_cells AS (
  SELECT DISTINCT {sqltext.country_key_sql('Country')} AS country_key, {sqltext.place_key_sql('City')} AS city_key,
         Hotel_Geohash AS geohash FROM tagged_hotels WHERE Hotel_Geohash IS NOT NULL)
SELECT c.country_key, c.city_key, CAST(year(d.day_date) AS INTEGER) AS year, CAST(month(d.day_date) AS INTEGER) AS month,
       count(*) AS cell_days, avg(d.avg_tmpr_C) AS avg_tmpr_C
FROM dated_cell_days d JOIN city_cells c ON d.geohash = c.geohash
WHERE c.country_key IS NOT NULL AND c.city_key IS NOT NULL
GROUP BY 1, 2, 3, 4"""

HOTEL_DAILY_SQL = f"""WITH {sqltext.TAGGED_HOTELS}, {sqltext.CELL_DAYS},
h AS (SELECT DISTINCT Id, Hotel_Geohash FROM tagged_hotels WHERE Id IS NOT NULL AND Hotel_Geohash IS NOT NULL)
SELECT h.Id, d.geohash, d.wthr_date, d.readings, d.avg_tmpr_C
FROM h JOIN cell_days d ON h.Hotel_Geohash = d.geohash"""

HOTELS_PER_CELL_SQL = f"""WITH {sqltext.TAGGED_HOTELS}
SELECT Hotel_Geohash AS geohash, count(*) AS hotel_rows, count(DISTINCT Id) AS distinct_ids,
       count(*) / (SELECT count(*) FROM tagged_hotels) AS share
FROM tagged_hotels GROUP BY 1"""

CELLS_WITHOUT_HOTELS_SQL = f"""WITH {sqltext.TAGGED_HOTELS}, {sqltext.TAGGED_WEATHER}
SELECT Weather_Geohash AS geohash, count(*) AS readings, count(DISTINCT wthr_date) AS days
FROM tagged_weather
WHERE Weather_Geohash IS NOT NULL
  AND Weather_Geohash NOT IN (SELECT Hotel_Geohash FROM tagged_hotels WHERE Hotel_Geohash IS NOT NULL)
GROUP BY 1"""

HOTELS_WITHOUT_WEATHER_SQL = f"""WITH {sqltext.TAGGED_HOTELS}, {sqltext.TAGGED_WEATHER}
SELECT DISTINCT *, CASE WHEN Hotel_Geohash IS NULL THEN 'no_cell' ELSE 'no_weather' END AS reason
FROM tagged_hotels
WHERE Hotel_Geohash IS NULL
   OR Hotel_Geohash NOT IN (SELECT Weather_Geohash FROM tagged_weather WHERE Weather_Geohash IS NOT NULL)"""

ROWS_PER_GEOHASH_SQL = f"""WITH {sqltext.TAGGED_HOTELS}, {sqltext.KEPT_READINGS}
SELECT k.geohash, count(*) AS row_count
FROM kept_readings k LEFT JOIN tagged_hotels h ON k.geohash = h.Hotel_Geohash GROUP BY 1"""

ROW_COUNT_CHECK_SQL = f"""WITH {sqltext.TAGGED_HOTELS}, {sqltext.KEPT_READINGS},
hc AS (SELECT Hotel_Geohash AS geohash, count(*) AS h FROM tagged_hotels WHERE Hotel_Geohash IS NOT NULL GROUP BY 1),
k AS (SELECT k.geohash, coalesce(hc.h, 0) AS h FROM kept_readings k LEFT JOIN hc ON k.geohash = hc.geohash),
o AS (SELECT count(*) AS n FROM kept_readings k LEFT JOIN tagged_hotels t ON k.geohash = t.Hotel_Geohash)
SELECT count(*) AS kept_readings, CAST(sum(greatest(h, 1)) AS BIGINT) AS expected_rows,
       (SELECT n FROM o) AS output_rows, CAST(sum(CASE WHEN h = 0 THEN 1 ELSE 0 END) AS BIGINT) AS rows_without_hotel,
       (SELECT n FROM o) = sum(greatest(h, 1)) AS ok
FROM k"""

HOT_CELLS_SQL = f"""WITH {sqltext.TAGGED_HOTELS}, {sqltext.KEPT_READINGS},
out AS (SELECT k.geohash FROM kept_readings k LEFT JOIN tagged_hotels h ON k.geohash = h.Hotel_Geohash),
per AS (SELECT geohash, count(*) AS row_count FROM out GROUP BY 1),
hc AS (SELECT Hotel_Geohash AS geohash, count(*) AS hotel_rows FROM tagged_hotels GROUP BY 1),
days AS (SELECT geohash, count(*) AS days FROM kept_readings GROUP BY 1)
SELECT CAST(rank AS INTEGER) AS rank, geohash, row_count, hotel_rows, days, share FROM (
  SELECT row_number() OVER (ORDER BY p.row_count DESC, p.geohash ASC) AS rank, p.geohash, p.row_count,
         coalesce(hc.hotel_rows, 0) AS hotel_rows, d.days, p.row_count / (SELECT count(*) FROM out) AS share
  FROM per p LEFT JOIN hc ON p.geohash = hc.geohash JOIN days d ON p.geohash = d.geohash
  WHERE p.geohash IS NOT NULL) t
WHERE rank <= 20"""

TABLE_ROW_COUNTS_SQL = f"""WITH {sqltext.TAGGED_HOTELS}, {sqltext.KEPT_READINGS}
SELECT 'hotels' AS table_name, count(*) AS row_count FROM hotels
UNION ALL SELECT 'weather', count(*) FROM weather
UNION ALL SELECT 'geocode_responses', count(*) FROM geocode_responses
UNION ALL SELECT 'coordinate_patches', count(*) FROM coordinate_patches
UNION ALL SELECT 'enriched', count(*) FROM kept_readings k LEFT JOIN tagged_hotels h ON k.geohash = h.Hotel_Geohash"""

NEIGHBOR_WEATHER_SQL = f"""WITH {sqltext.TAGGED_HOTELS}, {sqltext.CLEAN_READINGS},
h AS (SELECT DISTINCT Id, Hotel_Geohash FROM tagged_hotels WHERE Id IS NOT NULL AND Hotel_Geohash IS NOT NULL),
centers AS (SELECT DISTINCT Hotel_Geohash AS center FROM h),
cx AS (SELECT center, {sqltext.cell_xy_sql('center')[0]} AS x, {sqltext.cell_xy_sql('center')[1]} AS y FROM centers),
block AS (
  SELECT center, {sqltext.cell_from_xy_sql('((x + dx + 1024) % 1024)', '(y + dy)')} AS cell
  FROM cx, (VALUES (-1), (0), (1)) a(dx), (VALUES (-1), (0), (1)) b(dy)
  WHERE y + dy BETWEEN 0 AND 1023),
per AS (SELECT b.center, c.wthr_date, count(*) AS readings, count(DISTINCT c.geohash) AS cells_with_data,
               avg(c.avg_tmpr_C) AS avg_tmpr_C
        FROM block b JOIN clean_readings c ON c.geohash = b.cell GROUP BY 1, 2)
SELECT h.Id, h.Hotel_Geohash AS geohash, p.wthr_date, p.readings, CAST(p.cells_with_data AS INTEGER) AS cells_with_data,
       p.avg_tmpr_C
FROM h JOIN per p ON h.Hotel_Geohash = p.center"""

NEAREST_READING_SQL = f"""WITH {sqltext.REPAIRED_HOTELS}, {sqltext.CLEAN_READINGS},
h AS (SELECT DISTINCT Id, Latitude, Longitude FROM repaired_hotels
      WHERE Id IS NOT NULL AND Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180),
p AS (SELECT wthr_date, lat, lng, min(avg_tmpr_C) AS avg_tmpr_C FROM clean_readings
      WHERE avg_tmpr_C IS NOT NULL GROUP BY 1, 2, 3),
d AS (SELECT h.Id, h.Latitude, h.Longitude, p.wthr_date, p.lat, p.lng, p.avg_tmpr_C,
             {sqltext.haversine_sql('h.Latitude', 'h.Longitude', 'p.lat', 'p.lng')} AS distance_km
      FROM h JOIN p ON abs(h.Latitude - p.lat) <= 0.25)
SELECT Id, Latitude, Longitude, wthr_date,
       arg_min(distance_km, (distance_km, lat, lng, avg_tmpr_C)) AS distance_km,
       arg_min(lat, (distance_km, lat, lng, avg_tmpr_C)) AS reading_lat,
       arg_min(lng, (distance_km, lat, lng, avg_tmpr_C)) AS reading_lng,
       arg_min(avg_tmpr_C, (distance_km, lat, lng, avg_tmpr_C)) AS avg_tmpr_C
FROM d WHERE distance_km <= 25.0 GROUP BY 1, 2, 3, 4"""


def _null_profile_sql() -> str:
    parts = []
    tables = [
        ("hotels", HOTEL_SOURCE_SCHEMA),
        ("weather", WEATHER_SCHEMA),
        ("geocode_responses", GEOCODE_SCHEMA),
        ("coordinate_patches", PATCH_SCHEMA),
    ]
    for table, schema in tables:
        for f in schema.fields:
            t = f.dataType.typeName()
            blank = f"sum(CASE WHEN regexp_matches({f.name}, '^\\s*$') THEN 1 ELSE 0 END)" if t == "string" else "0"
            nan = f"sum(CASE WHEN isnan({f.name}) THEN 1 ELSE 0 END)" if t == "double" else "0"
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS total_rows, "
                f"count(*) - count({f.name}) AS null_rows, CAST(coalesce({blank}, 0) AS BIGINT) AS blank_rows, "
                f"CAST(coalesce({nan}, 0) AS BIGINT) AS nan_rows FROM {table}"
            )
    return "\nUNION ALL ".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()

HEAT_WAVES_SQL = f"""WITH {sqltext.TAGGED_HOTELS}, gap_fill AS ({GAP_FILL_SQL}),
cells AS (SELECT Hotel_Geohash AS geohash, count(DISTINCT Id) AS hotels FROM tagged_hotels
          WHERE Id IS NOT NULL AND Hotel_Geohash IS NOT NULL GROUP BY 1),
marked AS (SELECT *, round(avg_tmpr_C, 6) >= 25 AND NOT isnan(avg_tmpr_C) AS hot FROM gap_fill WHERE geohash IN (SELECT geohash FROM cells)),
numbered AS (SELECT *, count(*) FILTER (WHERE NOT hot) OVER (PARTITION BY geohash ORDER BY day_date) AS breaks FROM marked)
SELECT geohash, min(day_date) AS first_day, max(day_date) AS last_day, CAST(count(*) AS INTEGER) AS days,
       CAST(count(*) FILTER (WHERE filled) AS INTEGER) AS filled_days, max(avg_tmpr_C) AS peak_C, any_value(hotels) AS hotels
FROM numbered JOIN cells USING (geohash) WHERE hot GROUP BY geohash, breaks HAVING count(*) >= 3"""
