"""Readers and writers for the hotel, weather, geocoder-answer and patch tables.

Every reader applies a fixed schema, so no file is sampled for inference and
Parquet column pruning and filter pushdown reach the scan.  Paths are passed to
Spark unchanged: a file, a folder, a glob or any Hadoop filesystem URI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoenrich.functions.coords import parse_coordinate

HOTEL_COLUMNS = ["Id", "Name", "Country", "City", "Address", "Latitude", "Longitude"]
WEATHER_COLUMNS = ["lng", "lat", "avg_tmpr_f", "avg_tmpr_C", "wthr_date", "year", "month", "day"]
PARTITION_COLUMNS = ["year", "month", "day"]

# The hotel export as stored: coordinates are raw text.
HOTEL_SOURCE_SCHEMA = T.StructType(
    [T.StructField("Id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in HOTEL_COLUMNS[1:]]
)

# The hotel table after coordinate text is read as numbers.
HOTEL_SCHEMA = T.StructType(
    [T.StructField("Id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in HOTEL_COLUMNS[1:5]]
    + [T.StructField(c, T.DoubleType()) for c in HOTEL_COLUMNS[5:]]
)

HOTEL_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in HOTEL_COLUMNS])

WEATHER_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType()) for c in WEATHER_COLUMNS[:4]]
    + [T.StructField("wthr_date", T.StringType())]
    + [T.StructField(c, T.IntegerType()) for c in PARTITION_COLUMNS]
)

GEOCODE_SCHEMA = T.StructType(
    [
        T.StructField("query", T.StringType()),
        T.StructField("result_rank", T.IntegerType()),
        T.StructField(
            "geometry",
            T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lng", T.DoubleType())]),
        ),
        T.StructField("confidence", T.IntegerType()),
        T.StructField("formatted", T.StringType()),
        T.StructField(
            "components",
            T.StructType(
                [
                    T.StructField("country_code", T.StringType()),
                    T.StructField("city", T.StringType()),
                    T.StructField("road", T.StringType()),
                ]
            ),
        ),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

PATCH_SCHEMA = T.StructType(
    [
        T.StructField("rawDfId", T.LongType()),
        T.StructField("rawDfLatitude", T.DoubleType()),
        T.StructField("rawDfLongitude", T.DoubleType()),
    ]
)


def _reader(spark: SparkSession, schema: T.StructType, fmt: str, multi_line: bool = False):
    """CSV fields are quoted with doubled inner quotes; ``multi_line`` allows line breaks in them."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(header=True, mode="PERMISSIVE", quote='"', escape='"', multiLine=multi_line)
    return reader


def read_hotels_source(
    spark: SparkSession, path: str | list[str], fmt: str = "parquet", multi_line: bool = False
) -> DataFrame:
    """The hotel export as stored: Id as bigint, every other column as text.

    Set ``multi_line`` for CSV files whose fields hold line breaks; each such file is
    read by one task, so export several.
    """
    if fmt == "csv":
        raw = _reader(spark, HOTEL_TEXT_SCHEMA, fmt, multi_line).load(path)
        return raw.withColumn("Id", F.col("Id").try_cast("long"))
    return _reader(spark, HOTEL_SOURCE_SCHEMA, fmt).load(path)


def parse_hotels(raw: DataFrame) -> DataFrame:
    """Typed hotels: text columns copied unchanged, coordinate text read as doubles."""
    return raw.select(
        F.col("Id").cast("long").alias("Id"),
        *[F.col(c).cast("string").alias(c) for c in HOTEL_COLUMNS[1:5]],
        parse_coordinate("Latitude").alias("Latitude"),
        parse_coordinate("Longitude").alias("Longitude"),
    )


def read_hotels(
    spark: SparkSession, path: str | list[str], fmt: str = "parquet", multi_line: bool = False
) -> DataFrame:
    """Hotels in the fixed seven-column schema with numeric coordinates."""
    return parse_hotels(read_hotels_source(spark, path, fmt, multi_line))


def read_hotels_text(
    spark: SparkSession, path: str | list[str], fmt: str = "parquet", multi_line: bool = False
) -> DataFrame:
    """Hotels with every column as text, the way an untyped CSV read sees them."""
    if fmt == "csv":
        return _reader(spark, HOTEL_TEXT_SCHEMA, fmt, multi_line).load(path)
    raw = read_hotels_source(spark, path, fmt)
    return raw.select(*[F.col(c).cast("string").alias(c) for c in HOTEL_COLUMNS])


def read_weather(
    spark: SparkSession, path: str | list[str], fmt: str = "parquet", recursive: bool = False
) -> DataFrame:
    """Weather readings in the fixed eight-column schema, columns bound by name.

    A folder may be partitioned (``month=08``), which fills those columns.  Set
    ``recursive`` for plain subfolders; folder names then fill no column.  A path
    without any file is an error.
    """
    readings = _reader(spark, WEATHER_SCHEMA, fmt).option("recursiveFileLookup", recursive).load(path)
    # Only a read without rows has its files listed, to tell no file from empty ones.
    if readings.isEmpty() and not readings.inputFiles():
        raise FileNotFoundError(f"no {fmt} files in {path}; plain subfolders need recursive=True")
    return readings.select(*WEATHER_COLUMNS)


def read_geocode_responses(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Cached geocoder answers, one row per candidate."""
    return spark.read.schema(GEOCODE_SCHEMA).parquet(path)


def read_coordinate_patches(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """A coordinate patch file keyed by hotel id."""
    return _reader(spark, PATCH_SCHEMA, fmt).load(path)


def write_partitioned(
    df: DataFrame, path: str, partition_columns: list[str] | None = None, rebalance: bool = True
) -> None:
    """Write Parquet partitioned by date parts, replacing everything the target held.

    Rows are rebalanced on the partition columns first, so each date lands in a
    few well-sized files while AQE still splits a date that is too large for one
    task.  Overwrite is pinned to static mode so a session setting cannot turn
    it into a partial replace.  Pass ``rebalance=False`` when the rows are
    already clustered by the partition columns.
    """
    cols = partition_columns or PARTITION_COLUMNS
    (
        (df.hint("rebalance", *cols) if rebalance else df)
        .write.mode("overwrite")
        .option("compression", "zstd")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*cols)
        .parquet(path)
    )


def replace_partitions(
    df: DataFrame, path: str, partition_columns: list[str] | None = None, rebalance: bool = True
) -> None:
    """Write Parquet and replace only the partitions that ``df`` has rows for.

    The former files go when all new ones are written, so ``df`` may read from ``path``.
    ``rebalance`` is as for ``write_partitioned``.
    """
    cols = partition_columns or PARTITION_COLUMNS
    (
        (df.hint("rebalance", *cols) if rebalance else df)
        .write.mode("overwrite")
        .option("compression", "zstd")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned Parquet folder; partition columns come from folder names.

    ``schema`` lists the data columns followed by the partition columns, so
    ``month=08`` reads as the integer 8 and the default partition as null.
    """
    return spark.read.schema(schema).parquet(path)
