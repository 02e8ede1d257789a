"""Incomplete hotel lines that wait on a stream for the geocoder's answer to their address.

Export lines and geocoder answers arrive as two file streams, in any order.  A line is
released by the answer known when it was exported, else by the first one within 30 days,
else unfilled after those 30 days.  Only the times in the data decide, so late files
correct earlier decisions: there is no watermark that would drop them.

Lines and answers lie in a store beside the stream's checkpoint, in one folder per
micro-batch.  Each micro-batch settles again the lines of the addresses that it brings
something for, and writes its decisions into a folder of its own; the latest one counts.
A batch that is repeated after a stop overwrites its folders, so no line is lost or doubled.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from geoenrich.functions.coords import parse_coordinate
from geoenrich.functions.sqltext import parse_coordinate_sql
from geoenrich.operators.geocode import needs_geocoding, with_query
from geoenrich.sources.readers import GEOCODE_SCHEMA, HOTEL_SOURCE_SCHEMA
from geoenrich.sources.workspace import job_path, table_path
from geoenrich.streaming.jobs import _run, _stream_source

WAIT_DAYS = 30
#: Over how many tasks the lines of one address are spread; its answers go to each of them.
PARTS = 16

EXPORT_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("exported_at", T.TimestampType()), *HOTEL_SOURCE_SCHEMA.fields]
)
#: A line (``line_id`` set, ``at`` its export time) or an answer (``at`` its fetch time).
EVENT_SCHEMA = "line_id long, Id long, query string, Latitude double, Longitude double, at timestamp"
RELEASE_SCHEMA = (
    "line_id long, Id long, query string, Latitude double, Longitude double, status string, released_at timestamp"
)


def waiting_lines(exports: DataFrame) -> DataFrame:
    """The export lines that lack a coordinate and can be looked up, as events."""
    typed = exports.withColumns({c: parse_coordinate(c) for c in ("Latitude", "Longitude")})
    lines = with_query(needs_geocoding(typed)).where(F.col("Id").isNotNull() & F.col("query").isNotNull())
    return lines.select("line_id", "Id", "query", "Latitude", "Longitude", F.col("exported_at").alias("at"))


def first_candidates(responses: DataFrame) -> DataFrame:
    """The geocoder's first candidate of each answer, as events."""
    none = F.lit(None).cast("long")
    return responses.where(F.col("result_rank") == 0).select(
        none.alias("line_id"), none.alias("Id"), "query",
        F.col("geometry.lat").alias("Latitude"), F.col("geometry.lng").alias("Longitude"), F.col("fetched_at").alias("at"),
    )


def deadline(exported_at: Column) -> Column:
    """The end of the wait, in days of 24 hours whatever the session's time zone."""
    return F.timestamp_micros(F.unix_micros(exported_at) + WAIT_DAYS * 86_400_000_000)


def settle_lines(events: DataFrame) -> DataFrame:
    """When and how each line among ``events`` is released, and its coordinates then.

    Lines meet their answers by running once forwards and once backwards in time over
    each address, not by pairs.  Among answers fetched at the same time the smallest
    latitude counts, then the smallest longitude, nulls last.
    """
    lat, lng = F.col("Latitude"), F.col("Longitude")
    point = F.struct(lat.isNull().alias("no_lat"), lat.alias("lat"), lng.isNull().alias("no_lng"), lng.alias("lng"))
    answers = events.where("line_id is null").groupBy("query", "at").agg(F.min(point).alias("point"))
    answers = answers.select("query", "at", F.struct("at", "point.lat", "point.lng").alias("answer"))
    answers = answers.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    lines = events.where("line_id is not null")
    lines = lines.withColumn("part", F.pmod(F.xxhash64("line_id"), F.lit(PARTS)).cast("int"))
    both = lines.unionByName(answers, allowMissingColumns=True)

    # An answer fetched at the time of the export was known then, so it comes before the line.
    is_line, group = F.col("line_id").isNotNull(), Window.partitionBy("query", "part")
    latest = F.last("answer", ignorenulls=True)
    until = latest.over(group.orderBy("at", is_line).rowsBetween(Window.unboundedPreceding, 0))
    after = latest.over(group.orderBy(F.desc("at"), is_line.desc()).rowsBetween(Window.unboundedPreceding, 0))
    met = both.withColumns({"known": until, "next": after}).where(is_line)

    in_time = F.col("next.at") <= deadline(F.col("at"))
    used = F.coalesce("known", F.when(in_time, F.col("next")))
    status = F.when(F.col("known").isNotNull(), "known").when(in_time, "answered").otherwise("expired")
    released = F.when(F.col("known").isNotNull(), F.col("at")).when(in_time, F.col("next.at")).otherwise(deadline(F.col("at")))
    return met.select(
        "line_id", "Id", "query", F.coalesce("Latitude", used["lat"]).alias("Latitude"),
        F.coalesce("Longitude", used["lng"]).alias("Longitude"), status.alias("status"), released.alias("released_at"),
    )


def run_waiting_hotels(
    exports: DataFrame, responses: DataFrame, store: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the stream; ``read_releases`` gives its result from ``store`` at any time."""

    def settle_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = f"{store}/events/batch={batch_id}"
        batch.write.mode("overwrite").parquet(arrived)
        touched = spark.read.schema(EVENT_SCHEMA).parquet(arrived).select("query").distinct()
        events = spark.read.schema(f"{EVENT_SCHEMA}, batch long").parquet(f"{store}/events")
        events = events.where(F.col("batch") <= batch_id).drop("batch").join(touched, "query", "left_semi")
        settle_lines(events).write.mode("overwrite").parquet(f"{store}/releases/batch={batch_id}")

    events = waiting_lines(exports).unionByName(first_candidates(responses))
    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(settle_batch)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_releases(spark: SparkSession, store: str, now: datetime | None = None) -> DataFrame:
    """One row per line that had to wait, by the latest decision.

    At the time ``now``, lines whose wait is not over have the status ``waiting`` and no
    ``released_at``.  Without it the streams count as ended, and those lines as expired.
    """
    log = spark.read.schema(f"{RELEASE_SCHEMA}, batch long").parquet(f"{store}/releases")
    columns = [c for c in log.columns if c not in ("line_id", "batch")]
    latest = log.groupBy("line_id").agg(F.max_by(F.struct(*columns), "batch").alias("r")).select("line_id", "r.*")
    if now is None:
        return latest
    waits = (F.col("status") == "expired") & (F.col("released_at") > F.lit(now))
    return latest.select(
        "line_id", "Id", "query", "Latitude", "Longitude",
        F.when(waits, "waiting").otherwise(F.col("status")).alias("status"),
        F.when(~waits, F.col("released_at")).alias("released_at"),
    )


def stream_hotels_awaiting_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the hotel exports and the geocoder's answers, and release each incomplete line once."""
    base = job_path(spark, tables_dir, "stream_hotels_awaiting_answers")
    exports = _stream_source(spark, table_path(tables_dir, "hotel_exports"), EXPORT_SCHEMA, None)
    responses = _stream_source(spark, table_path(tables_dir, "geocode_responses"), GEOCODE_SCHEMA, None)
    _run(run_waiting_hotels(exports, responses, f"{base}/store", f"{base}/checkpoint"))
    return read_releases(spark, f"{base}/store")


# Reference SQL (DuckDB): how each line is released once both streams have ended.
RELEASED_LINES_SQL = f"""WITH lines AS (
  SELECT line_id, Id, exported_at, Address || ', ' || City || ', ' || Country AS query,
         {parse_coordinate_sql('Latitude')} AS Latitude, {parse_coordinate_sql('Longitude')} AS Longitude
  FROM hotel_exports),
answers AS (
  SELECT query, fetched_at, geometry.lat AS lat, geometry.lng AS lng FROM geocode_responses WHERE result_rank = 0
  QUALIFY row_number() OVER (PARTITION BY query, fetched_at
                             ORDER BY geometry.lat NULLS LAST, geometry.lng NULLS LAST) = 1),
met AS (
  SELECT l.*, a.fetched_at, a.lat, a.lng, a.fetched_at <= l.exported_at AS known
  FROM lines l LEFT JOIN answers a ON a.query = l.query AND a.fetched_at <= l.exported_at + INTERVAL {WAIT_DAYS * 24} HOURS
  WHERE l.Id IS NOT NULL AND l.query IS NOT NULL AND (l.Latitude IS NULL OR l.Longitude IS NULL))
SELECT line_id, Id, query, coalesce(Latitude, lat) AS Latitude, coalesce(Longitude, lng) AS Longitude,
       CASE WHEN known THEN 'known' WHEN NOT known THEN 'answered' ELSE 'expired' END AS status,
       CASE WHEN known THEN exported_at WHEN NOT known THEN fetched_at
            ELSE exported_at + INTERVAL {WAIT_DAYS * 24} HOURS END AS released_at
FROM met
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY known DESC NULLS LAST,
                           CASE WHEN known THEN -epoch_us(fetched_at) ELSE epoch_us(fetched_at) END) = 1"""
