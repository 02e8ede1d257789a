"""The enrichment job and its stages, each runnable over a folder of input tables.

Every function here takes ``(spark, tables_dir)``: ``tables_dir`` holds
``hotels.parquet``, ``weather.parquet``, ``geocode_responses.parquet`` and
``coordinate_patches.parquet``.  Stages that the job persists (the repaired and
tagged hotel tables, the tagged weather table, the enriched output) are written
below the session's shared checkpoint folder and returned as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoenrich.functions import sqltext
from geoenrich.operators.cells import dedup_per_cell_day, tag_hotels, tag_weather
from geoenrich.operators.enrich import ENRICHED_COLUMNS, WRITE_SETTINGS, join_readings_hotels, write_readings_hotels
from geoenrich.operators.repair import repair_coordinates
from geoenrich.sources.readers import (
    HOTEL_COLUMNS,
    HOTEL_SCHEMA,
    PARTITION_COLUMNS,
    WEATHER_COLUMNS,
    WEATHER_SCHEMA,
    read_geocode_responses,
    read_hotels,
    read_partitioned,
    read_weather,
    replace_partitions,
    write_partitioned,
)
from geoenrich.sources.workspace import checkpoint, job_path, session_settings, table_path

ENRICHED_SCHEMA = T.StructType(
    [f for f in WEATHER_SCHEMA.fields]
    + [T.StructField("geohash", T.StringType())]
    + [f for f in HOTEL_SCHEMA.fields]
)
# The enriched output as stored: partition columns last.
ENRICHED_STORED_SCHEMA = T.StructType(
    [f for f in ENRICHED_SCHEMA.fields if f.name not in PARTITION_COLUMNS]
    + [f for f in ENRICHED_SCHEMA.fields if f.name in PARTITION_COLUMNS]
)
TAGGED_HOTEL_COLUMNS = [*HOTEL_COLUMNS, "Hotel_Geohash"]


def hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_hotels(spark, table_path(tables_dir, "hotels"))


def weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_weather(spark, table_path(tables_dir, "weather"))


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_geocode_responses(spark, table_path(tables_dir, "geocode_responses"))


def repaired_hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotels with missing coordinates filled from the geocoder's best answers (lazy)."""
    return repair_coordinates(hotels(spark, tables_dir), responses(spark, tables_dir))


def tagged_hotels(spark: SparkSession, tables_dir: str, precision: int = 4) -> DataFrame:
    """Repaired hotels with their ``Hotel_Geohash`` cell (lazy)."""
    return tag_hotels(repaired_hotels(spark, tables_dir), precision)


def tagged_weather(spark: SparkSession, tables_dir: str, precision: int = 4) -> DataFrame:
    """Weather readings with their ``Weather_Geohash`` cell (lazy)."""
    return tag_weather(weather(spark, tables_dir), precision)


def kept_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole reading per (wthr_date, cell), with the cell as ``geohash`` (lazy)."""
    return dedup_per_cell_day(tagged_weather(spark, tables_dir))


def _write_table(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repair_hotel_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill missing hotel coordinates from the geocoder cache and write the repaired table."""
    return _write_table(repaired_hotels(spark, tables_dir), job_path(spark, tables_dir, "repaired_hotels"))


def tag_hotel_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag repaired hotels with their 4-character cell and write the tagged hotel table."""
    return _write_table(tagged_hotels(spark, tables_dir), job_path(spark, tables_dir, "tagged_hotels"))


def tag_weather_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag every reading with its 4-character cell and write the tagged weather table."""
    return _write_table(tagged_weather(spark, tables_dir), job_path(spark, tables_dir, "tagged_weather"))


def dedup_weather_per_cell_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep one whole reading per date and 4-character cell."""
    return kept_readings(spark, tables_dir)


def join_weather_hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left join kept readings to hotels of their cell by the hotels' own coordinates (no repair)."""
    raw_tagged = checkpoint(tag_hotels(hotels(spark, tables_dir)))
    return join_readings_hotels(kept_readings(spark, tables_dir), raw_tagged)


def enriched(spark: SparkSession, tables_dir: str, hotel_table: DataFrame | None = None) -> DataFrame:
    """The enriched rows: repaired, tagged hotels joined to kept readings (16 columns).

    The tagged hotel table is checkpointed once: both the join and the anti
    join against hotel cells read it, and the repair upstream is not rerun.
    """
    tagged = hotel_table if hotel_table is not None else checkpoint(tagged_hotels(spark, tables_dir))
    return join_readings_hotels(kept_readings(spark, tables_dir), tagged)


def run_enrichment(spark: SparkSession, tables_dir: str, output_path: str) -> DataFrame:
    """Write the enriched rows to ``output_path`` by year/month/day, replacing it; return them as read back."""
    tagged = checkpoint(tagged_hotels(spark, tables_dir))
    write_readings_hotels(checkpoint(kept_readings(spark, tables_dir)), tagged, output_path)
    return read_partitioned(spark, output_path, ENRICHED_STORED_SCHEMA)


def enrich_files(
    spark: SparkSession, hotels_path: str, weather_path: str, answers_path: str, output_path: str, hotels_format: str = "csv"
) -> DataFrame:
    """The whole job from separate places: hotel exports (a glob of CSV files), weather and geocoder answers.

    Empty text in the export counts as missing.  The target is replaced, written by
    year/month/day, and returned as read back.
    """
    export = read_hotels(spark, hotels_path, hotels_format, multi_line=True)
    export = export.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in ("Name", "Country", "City", "Address")})
    tagged = checkpoint(tag_hotels(repair_coordinates(export, read_geocode_responses(spark, answers_path))))
    kept = dedup_per_cell_day(tag_weather(read_weather(spark, weather_path)))
    write_readings_hotels(checkpoint(kept), tagged, output_path)
    return read_partitioned(spark, output_path, ENRICHED_STORED_SCHEMA)


def enrichment_output_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the enrichment job run over ``tables_dir`` writes its output."""
    return job_path(spark, tables_dir, "enriched")


def enrich_weather_with_hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job: repair, tag, keep one reading per date and cell, left join, write by date."""
    stored = run_enrichment(spark, tables_dir, enrichment_output_path(spark, tables_dir))
    return stored.select(*ENRICHED_COLUMNS)


def read_partitioned_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job, then read its output folder with year, month and day from folder names."""
    return run_enrichment(spark, tables_dir, enrichment_output_path(spark, tables_dir))


def enrich_days(
    spark: SparkSession,
    tables_dir: str,
    dates: list[str],
    target: str,
) -> DataFrame:
    """Recompute the enrichment for readings dated in ``dates`` and replace only the partitions they touch.

    Only weather rows of those dates are read (the filter reaches the Parquet
    scan); hotels and answers are used whole.  A reading's date parts can name another day than its
    date, so a partition can hold rows of several dates: those of other dates stay.
    Partitions without a row of ``dates``, before or after, are left as they are, and
    rerunning the same dates changes nothing.
    """
    in_batch = F.coalesce(F.col("wthr_date").isin(list(dates)), F.lit(False))
    batch = tag_weather(weather(spark, tables_dir).where(in_batch))
    tagged = checkpoint(tagged_hotels(spark, tables_dir))
    rows = checkpoint(join_readings_hotels(dedup_per_cell_day(batch), tagged)).select(*ENRICHED_COLUMNS)
    stored = read_partitioned(spark, target, ENRICHED_STORED_SCHEMA).select(*ENRICHED_COLUMNS)
    replace_touched(stored.where(in_batch), stored.where(~in_batch), rows, target)
    return rows


def replace_touched(gone: DataFrame, staying: DataFrame, new: DataFrame, target: str) -> None:
    """Replace rows of a partitioned table: ``gone`` by ``new``, rewriting only partitions that hold rows of either.

    ``gone`` and ``staying`` together are the rows of the table.
    """
    parts = [F.coalesce(F.col(c), F.lit(-1)).alias(f"_{c}") for c in PARTITION_COLUMNS]
    names = [f"_{c}" for c in PARTITION_COLUMNS]
    # One row per partition folder.
    touched = checkpoint(gone.select(*parts).unionByName(new.select(*parts)).distinct())
    same = [F.coalesce(staying[c], F.lit(-1)) == touched[f"_{c}"] for c in PARTITION_COLUMNS]
    after = staying.join(F.broadcast(touched), same, "left_semi").unionByName(new.hint("rebalance", *PARTITION_COLUMNS))
    if touched.join(after.select(*parts).distinct(), names, "left_anti").isEmpty():
        # Readings with wrong date parts can touch every partition.  Rows that stay are copied from file to file.
        with session_settings(new.sparkSession, WRITE_SETTINGS):
            replace_partitions(after, target, rebalance=False)
    else:
        # A partition that loses all its rows can only go with a new write of the whole table.
        write_partitioned(checkpoint(staying.unionByName(new)), target)


def latest_dates(spark: SparkSession, tables_dir: str, n: int = 7) -> list[str]:
    """The ``n`` latest distinct wthr_date values (one small aggregate, at most one row per date)."""
    dates = (
        weather(spark, tables_dir)
        .where(F.col("wthr_date").isNotNull())
        .select("wthr_date")
        .distinct()
        .orderBy(F.col("wthr_date").desc())
        .limit(n)
    )
    return [r[0] for r in dates.collect()]


def enrich_days_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the enrichment output for the newest week of readings, replacing only those days.

    The output folder is first built by the whole job unless a finished build is there;
    Spark marks one with a ``_SUCCESS`` file, which a stopped build lacks.
    """
    target = enrichment_output_path(spark, tables_dir)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(target, "_SUCCESS")
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        run_enrichment(spark, tables_dir, target)
    return enrich_days(spark, tables_dir, latest_dates(spark, tables_dir), target)




# Reference SQL (DuckDB) for the jobs above, over views of the four input tables.
_ENRICHED_SELECT = """
  k.lng, k.lat, k.avg_tmpr_f, k.avg_tmpr_C, k.wthr_date, k.year, k.month, k.day, k.geohash,
  h.Id, h.Name, h.Country, h.City, h.Address, h.Latitude, h.Longitude"""

REPAIRED_HOTELS_SQL = f"WITH {sqltext.REPAIRED_HOTELS} SELECT * FROM repaired_hotels"

TAGGED_HOTELS_SQL = f"WITH {sqltext.TAGGED_HOTELS} SELECT * FROM tagged_hotels"

TAGGED_WEATHER_SQL = f"WITH {sqltext.TAGGED_WEATHER} SELECT * FROM tagged_weather"

KEPT_READINGS_SQL = f"WITH {sqltext.KEPT_READINGS} SELECT * FROM kept_readings"

ENRICHED_ROWS_SQL = f"""WITH {sqltext.TAGGED_HOTELS}, {sqltext.KEPT_READINGS}
SELECT {_ENRICHED_SELECT}
FROM kept_readings k LEFT JOIN tagged_hotels h ON k.geohash = h.Hotel_Geohash"""

ENRICHED_STORED_SQL = f"""SELECT lng, lat, avg_tmpr_f, avg_tmpr_C, wthr_date, geohash, Id, Name, Country, City,
  Address, Latitude, Longitude, year, month, day FROM ({ENRICHED_ROWS_SQL}) e"""

UNREPAIRED_JOIN_SQL = f"""WITH {sqltext.PARSED_HOTELS},
raw_tagged AS (SELECT *, {sqltext.geohash_sql('Latitude', 'Longitude')} AS Hotel_Geohash FROM parsed_hotels),
{sqltext.KEPT_READINGS}
SELECT {_ENRICHED_SELECT}
FROM kept_readings k LEFT JOIN raw_tagged h ON k.geohash = h.Hotel_Geohash"""

LATEST_WEEK_ENRICHED_SQL = f"""SELECT * FROM ({ENRICHED_ROWS_SQL}) e
WHERE wthr_date IN (SELECT DISTINCT wthr_date FROM weather WHERE wthr_date IS NOT NULL
                    ORDER BY wthr_date DESC LIMIT 7)"""
