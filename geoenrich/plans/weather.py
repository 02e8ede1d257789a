"""Jobs over the weather readings: loading, writing, validation, profiles and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoenrich.functions import sqltext
from geoenrich.functions.geohash import geohash
from geoenrich.operators.cells import bring_together, cell_day_average, clean_readings, tag_weather
from geoenrich.operators.weather_checks import date_mismatches, quarantine_weather, unit_mismatches
from geoenrich.operators.weather_repair import repair_readings
from geoenrich.plans.enrichment import weather
from geoenrich.sources.readers import (
    PARTITION_COLUMNS,
    WEATHER_COLUMNS,
    WEATHER_SCHEMA,
    read_partitioned,
    write_partitioned,
)
from geoenrich.sources.workspace import job_path

WEATHER_STORED_SCHEMA = T.StructType(
    [f for f in WEATHER_SCHEMA.fields if f.name not in PARTITION_COLUMNS]
    + [f for f in WEATHER_SCHEMA.fields if f.name in PARTITION_COLUMNS]
)


def load_weather_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather readings in the fixed eight-column schema."""
    return weather(spark, tables_dir)


def repair_weather_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mend dates, longitudes and temperatures of the readings and write the mended table."""
    path = job_path(spark, tables_dir, "mended_weather")
    mended = repair_readings(weather(spark, tables_dir))
    mended.write.mode("overwrite").parquet(path)
    return spark.read.schema(mended.schema).parquet(path)


def write_weather_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the readings by year/month/day, replacing the target, and read them back."""
    path = job_path(spark, tables_dir, "weather_by_day")
    write_partitioned(weather(spark, tables_dir), path)
    return read_partitioned(spark, path, WEATHER_STORED_SCHEMA)


def drop_repeated_weather_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct reading with how many input rows equal it."""
    return bring_together(weather(spark, tables_dir), *WEATHER_COLUMNS).groupBy(*WEATHER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def weather_cell_day_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperatures of the distinct clean readings of each cell and date."""
    return cell_day_average(clean_readings(weather(spark, tables_dir))).select(
        "wthr_date", "geohash", "readings", "avg_tmpr_C", "avg_tmpr_f"
    )


def quarantine_weather_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate readings; write valid rows and quarantined rows (with their reason) to two tables."""
    checked = quarantine_weather(weather(spark, tables_dir))
    valid_path = job_path(spark, tables_dir, "weather_valid")
    quarantine_path = job_path(spark, tables_dir, "weather_quarantine")
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(valid_path)
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    valid = spark.read.schema(WEATHER_SCHEMA).parquet(valid_path).withColumn("reason", F.lit(None).cast("string"))
    return valid.unionByName(spark.read.parquet(quarantine_path))


def temperature_unit_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose Celsius value does not match their Fahrenheit value."""
    return unit_mismatches(weather(spark, tables_dir))


def weather_date_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose date text and date parts disagree or cannot be read."""
    return date_mismatches(weather(spark, tables_dir))


def daily_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, cells and unusable points of each year/month/day partition before writing.

    Cells and dates are each counted from rows that are one per partition and value, so no
    task holds all values of a partition.
    """
    part = ["year", "month", "day"]
    tagged = tag_weather(weather(spark, tables_dir)).select(*part, "Weather_Geohash", "wthr_date")
    cells = bring_together(tagged.drop("wthr_date"), *part, "Weather_Geohash").groupBy(*part, "Weather_Geohash").agg(F.count(F.lit(1)).alias("n"))
    per_part = cells.groupBy(*part).agg(
        F.sum("n").cast("long").alias("rows"),
        F.count("Weather_Geohash").alias("distinct_cells"),
        F.sum(F.when(F.col("Weather_Geohash").isNull(), F.col("n")).otherwise(0)).cast("long").alias("null_cell_rows"),
    )
    dates = tagged.select(*part, "wthr_date").distinct().groupBy(*(F.col(c).alias(f"_{c}") for c in part)).agg(F.count("wthr_date").alias("dates"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in part]
    return per_part.join(dates, same).select(*per_part.columns, "dates")


def fit_unit_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of Celsius over Fahrenheit across distinct, valid readings.

    Spark's covariance and variance aggregates merge partial moments stably,
    so the fit is one partially combined aggregation.  Slope and intercept are
    null if all Fahrenheit values are equal.
    """
    w = weather(spark, tables_dir).dropDuplicates()
    f, c = F.col("avg_tmpr_f"), F.col("avg_tmpr_C")
    usable = f.isNotNull() & c.isNotNull() & ~F.isnan(f) & ~F.isnan(c) & (f != -999.9) & (c != -999.9)
    m = w.where(usable).agg(
        F.covar_pop(f, c).alias("cov"),
        F.var_pop(f).alias("var_f"),
        F.var_pop(c).alias("var_c"),
        F.avg(f).alias("mean_f"),
        F.avg(c).alias("mean_c"),
        F.count(F.lit(1)).alias("rows"),
    )
    slope = F.try_divide("cov", "var_f")
    r2 = F.when(F.col("var_c") > 0, F.try_divide(F.col("cov") * F.col("cov"), F.col("var_f") * F.col("var_c"))).otherwise(
        F.lit(1.0)
    )
    return m.select(
        slope.alias("slope"),
        (F.col("mean_c") - slope * F.col("mean_f")).alias("intercept"),
        r2.alias("r2"),
        F.col("rows").cast("long").alias("rows"),
    )


def geohash_encode(spark: SparkSession, tables_dir: str, precision: int = 4) -> DataFrame:
    """Every distinct weather point with its geohash at ``precision`` (1 to 12)."""
    points = weather(spark, tables_dir).select("lat", "lng").distinct()
    return points.select(
        "lat", "lng", F.lit(precision).cast("int").alias("precision"), geohash("lat", "lng", precision).alias("geohash")
    )


def approx_distinct_cells_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct cells per date with a HyperLogLog sketch (1% standard error, nearly exact for few cells).

    Each task keeps one small sketch per date, so the shuffle is tiny whatever
    the number of readings.
    """
    tagged = tag_weather(weather(spark, tables_dir)).where(F.col("wthr_date").isNotNull())
    return tagged.groupBy("wthr_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("Weather_Geohash", 14)).cast("double").alias("approx_cells")
    )


def approx_heavy_reading_points(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Points delivering at least ``share`` of all readings: the join keys that skew.

    Counts per point are combined on the map side before the shuffle, so
    the busy station costs one partial count per task; the total comes from
    a row count.
    """
    w = weather(spark, tables_dir)
    total = w.count()
    counts = w.where(F.col("lng").isNotNull() & F.col("lat").isNotNull()).groupBy("lng", "lat").agg(
        F.count(F.lit(1)).alias("n")
    )
    heavy = counts.where(F.col("n") >= F.lit(share * total))
    return heavy.select(
        "lng",
        "lat",
        F.col("n").cast("double").alias("approx_rows"),
        (F.col("n") / F.lit(float(total))).alias("share"),
    )


def sample_readings_per_day(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A reproducible sample of readings drawn at the same rate within every date.

    Each row is kept when a hash of its values and the seed falls below the
    fraction, so the sample is the same on every rerun and under any input
    partitioning, and every date is sampled at the same rate.
    """
    w = weather(spark, tables_dir)
    u = F.pmod(F.xxhash64(F.lit(seed), *WEATHER_COLUMNS), F.lit(1_000_003)) / F.lit(1_000_003.0)
    return w.where(u < F.lit(fraction)).withColumn("sample_fraction", F.lit(fraction))


# Reference SQL (DuckDB) for the jobs above, over views of the input tables.
WEATHER_SQL = "SELECT lng, lat, avg_tmpr_f, avg_tmpr_C, wthr_date, year, month, day FROM weather"

WEATHER_BY_DAY_SQL = "SELECT lng, lat, avg_tmpr_f, avg_tmpr_C, wthr_date, year, month, day FROM weather"

DISTINCT_READINGS_SQL = """SELECT lng, lat, avg_tmpr_f, avg_tmpr_C, wthr_date, year, month, day, count(*) AS copies
FROM weather GROUP BY ALL"""

CELL_DAY_AVERAGE_SQL = f"WITH {sqltext.CELL_DAYS} SELECT wthr_date, geohash, readings, avg_tmpr_C, avg_tmpr_f FROM cell_days"

_DATE = sqltext.iso_date_sql("wthr_date")
_DATE_PROBLEM = f"""CASE WHEN {_DATE} IS NULL THEN 'bad_date'
  WHEN year IS NULL OR month IS NULL OR day IS NULL THEN 'null_parts'
  WHEN year(({_DATE})) <> year OR month(({_DATE})) <> month OR day(({_DATE})) <> day THEN 'parts_differ' END"""

QUARANTINED_READINGS_SQL = f"""SELECT lng, lat, avg_tmpr_f, avg_tmpr_C, wthr_date, year, month, day, CASE
  WHEN ({_DATE_PROBLEM}) = 'bad_date' THEN 'bad_date'
  WHEN ({_DATE_PROBLEM}) IS NOT NULL THEN 'date_parts'
  WHEN NOT coalesce(lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180, false) THEN 'bad_point'
  WHEN coalesce(avg_tmpr_f IS NULL OR avg_tmpr_C IS NULL OR avg_tmpr_f = -999.9 OR avg_tmpr_C = -999.9
       OR abs(avg_tmpr_C - (avg_tmpr_f - 32.0) * 5.0 / 9.0) > 0.06, true) THEN 'bad_temperature'
  END AS reason
FROM weather"""

UNIT_MISMATCH_SQL = """SELECT lng, lat, avg_tmpr_f, avg_tmpr_C, wthr_date, year, month, day,
  (avg_tmpr_f - 32.0) * 5.0 / 9.0 AS expected_C,
  CASE WHEN avg_tmpr_f = -999.9 OR avg_tmpr_C = -999.9 THEN 'fault_code'
       WHEN avg_tmpr_C = avg_tmpr_f THEN 'same_value' ELSE 'other' END AS kind
FROM weather
WHERE avg_tmpr_f IS NOT NULL AND avg_tmpr_C IS NOT NULL AND NOT isnan(avg_tmpr_f) AND NOT isnan(avg_tmpr_C)
  AND abs(avg_tmpr_C - (avg_tmpr_f - 32.0) * 5.0 / 9.0) > 0.06"""

DATE_MISMATCH_SQL = f"""SELECT * FROM (
  SELECT lng, lat, avg_tmpr_f, avg_tmpr_C, wthr_date, year, month, day, {_DATE_PROBLEM} AS problem FROM weather) t
WHERE problem IS NOT NULL"""

PARTITION_STATS_SQL = f"""WITH {sqltext.TAGGED_WEATHER}
SELECT year, month, day, count(*) AS rows, count(DISTINCT Weather_Geohash) AS distinct_cells,
       CAST(sum(CASE WHEN Weather_Geohash IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_cell_rows,
       count(DISTINCT wthr_date) AS dates
FROM tagged_weather GROUP BY year, month, day"""

UNIT_FIT_SQL = """WITH t AS (
  SELECT DISTINCT * FROM weather
  WHERE avg_tmpr_f IS NOT NULL AND avg_tmpr_C IS NOT NULL AND NOT isnan(avg_tmpr_f) AND NOT isnan(avg_tmpr_C)
    AND avg_tmpr_f <> -999.9 AND avg_tmpr_C <> -999.9)
SELECT regr_slope(avg_tmpr_C, avg_tmpr_f) AS slope, regr_intercept(avg_tmpr_C, avg_tmpr_f) AS intercept,
       regr_r2(avg_tmpr_C, avg_tmpr_f) AS r2, count(*) AS rows FROM t"""

POINT_CELLS_SQL = f"""SELECT lat, lng, 4 AS precision, {sqltext.geohash_sql('lat', 'lng')} AS geohash
FROM (SELECT DISTINCT lat, lng FROM weather) p"""

MENDED_READINGS_SQL = """WITH t AS (
  SELECT *,
         CASE WHEN regexp_full_match(wthr_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(wthr_date AS DATE) END AS written,
         try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS from_parts,
         CASE WHEN avg_tmpr_f <> -999.9 AND NOT isnan(avg_tmpr_f) THEN avg_tmpr_f END AS f,
         CASE WHEN avg_tmpr_C <> -999.9 AND NOT isnan(avg_tmpr_C) THEN avg_tmpr_C END AS c
  FROM weather),
m AS (
  SELECT *,
         CASE WHEN lng > 180 AND lng <= 540 THEN lng - 360 WHEN lng < -180 AND lng >= -540 THEN lng + 360 ELSE lng END AS new_lng,
         coalesce(f, c * 9 / 5 + 32) AS new_f,
         CASE WHEN f IS NULL OR abs(c - (f - 32) * 5 / 9) <= 0.06 THEN c ELSE (f - 32) * 5 / 9 END AS new_c,
         CASE WHEN written IS NULL AND from_parts IS NOT NULL THEN strftime(from_parts, '%Y-%m-%d') ELSE wthr_date END AS new_date,
         CAST(coalesce(year(written), year) AS INTEGER) AS new_year,
         CAST(coalesce(month(written), month) AS INTEGER) AS new_month,
         CAST(coalesce(day(written), day) AS INTEGER) AS new_day
  FROM t)
SELECT new_lng AS lng, lat, new_f AS avg_tmpr_f, new_c AS avg_tmpr_C, new_date AS wthr_date,
       new_year AS year, new_month AS month, new_day AS day,
       (new_lng, new_f, new_c, new_date, new_year, new_month, new_day)
         IS DISTINCT FROM (lng, avg_tmpr_f, avg_tmpr_C, wthr_date, year, month, day) AS changed
FROM m"""
