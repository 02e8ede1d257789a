"""Joins of per-cell rows (readings, cell-day averages) to the hotels of each cell.

Per-cell tables hold at most one row per (date, cell), so they are small next to
the hotel table, while one crowded cell may hold a large share of all hotels.
The joins here therefore never shuffle hotels by cell alone:

* When the per-cell rows fit under a row limit (counted on a checkpoint, not
  guessed), they are broadcast and every hotel partition joins locally; no
  hotel row moves, and a hot cell costs nothing extra.
* Beyond the limit both sides are shuffled on (cell, salt).  A cell's hotels
  are spread over ``ceil(hotels / hotels_per_task)`` salts and its per-cell
  rows are copied once per salt, so a crowded cell is split across tasks.

The enrichment join adds the readings of cells without hotels, and of the null
cell, from an anti join against the distinct hotel cells.

``write_readings_hotels`` stores the same rows in folders.  They are far more than the
readings and hotels that they are made of, so both are brought to the task that
writes a folder and joined there; the joined rows are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoenrich.sources.readers import HOTEL_COLUMNS, PARTITION_COLUMNS, WEATHER_COLUMNS, replace_partitions, write_partitioned
from geoenrich.sources.workspace import SHUFFLE_CLEANUP, checkpoint, session_settings

ENRICHED_COLUMNS = [*WEATHER_COLUMNS, "geohash", *HOTEL_COLUMNS]

DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
DEFAULT_HOTELS_PER_TASK = 200_000

#: A task writes to so many folders, so a hotel is shuffled once for as many of its output rows.
FOLDERS_PER_TASK = 7
#: If they have few rows, to more.
MOST_FOLDERS_PER_TASK = 28
ROWS_PER_TASK = 1_500_000
#: Stands for the cell of readings that meet no hotel; no geohash is empty.
NO_CELL = ""

WRITE_SETTINGS = {
    # Lets the join use the tasks that its sides were dealt to.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Keeps a task's few folders open at once; else it would first sort its rows by folder, on disk if they are many.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    SHUFFLE_CLEANUP: "true",
}


# Bytes per value assumed when sizing a broadcast, as Spark's own estimates do: fixed
# widths for primitives and 20 bytes for a string.
_WIDTHS = {"boolean": 1, "byte": 1, "short": 2, "int": 4, "integer": 4, "long": 8, "bigint": 8,
           "float": 4, "double": 8, "date": 4, "timestamp": 8, "timestamp_ntz": 8, "string": 20}


def estimated_bytes(df: DataFrame, rows: int) -> int:
    """Rows times the schema's assumed width, plus an 8-byte row header."""
    width = 8 + sum(_WIDTHS.get(f.dataType.typeName(), 64) for f in df.schema.fields)
    return rows * width


def fits_broadcast(df: DataFrame, rows: int, max_rows: int, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Whether ``rows`` rows of ``df`` stay under both broadcast limits."""
    return 0 < max_rows and rows <= max_rows and estimated_bytes(df, rows) <= max_bytes


def hotel_cell_counts(hotels: DataFrame, cell: str) -> DataFrame:
    """Hotel rows per non-null cell as (_cell, _hotels); at most one row per grid cell."""
    return hotels.where(F.col(cell).isNotNull()).groupBy(F.col(cell).alias("_cell")).agg(
        F.count(F.lit(1)).alias("_hotels")
    )


def choose_strategy(hotels: DataFrame, cell: str, per_cell: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> str:
    """How to join: ``broadcast_hotels``, ``broadcast_cells`` or ``salted``, from counted sizes."""
    if broadcast_rows <= 0:
        return "salted"
    with_cell = hotels.where(F.col(cell).isNotNull())
    n_cells, n_hotels = per_cell.count(), with_cell.count()
    cells_fit = fits_broadcast(per_cell, n_cells, broadcast_rows)
    hotels_fit = fits_broadcast(with_cell, n_hotels, broadcast_rows)
    if hotels_fit and (not cells_fit or n_hotels <= n_cells):
        return "broadcast_hotels"
    return "broadcast_cells" if cells_fit else "salted"


def join_by_cell(
    hotels: DataFrame,
    cell: str,
    per_cell: DataFrame,
    per_cell_key: str = "geohash",
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    hotels_per_task: int = DEFAULT_HOTELS_PER_TASK,
    materialize: bool = True,
    strategy: str | None = None,
) -> DataFrame:
    """Inner join of hotels to per-cell rows on ``hotels[cell] == per_cell[per_cell_key]``.

    Returns every column of ``per_cell`` followed by every column of ``hotels``.
    ``per_cell`` is checkpointed first when ``materialize`` is set: that cuts
    its lineage and yields the exact row count for the broadcast decision.
    """
    if materialize:
        per_cell = checkpoint(per_cell)
    left_cols = [per_cell[c] for c in per_cell.columns]
    with_cell = hotels.where(F.col(cell).isNotNull())
    cond = with_cell[cell] == per_cell[per_cell_key]
    strategy = strategy or choose_strategy(hotels, cell, per_cell, broadcast_rows)
    if strategy == "broadcast_hotels":
        # The hotel side is the smaller one: each per-cell row finds its hotels
        # locally and the result keeps the per-cell side's partitioning.
        joined = F.broadcast(with_cell).join(per_cell, cond, "inner")
        return joined.select(*left_cols, *[with_cell[c] for c in hotels.columns])
    if strategy == "broadcast_cells":
        joined = with_cell.join(F.broadcast(per_cell), cond, "inner")
        return joined.select(*left_cols, *[with_cell[c] for c in hotels.columns])

    salts = hotel_cell_counts(with_cell, cell).select(
        "_cell",
        F.greatest(F.lit(1), F.ceil(F.col("_hotels") / F.lit(hotels_per_task))).cast("int").alias("_salts"),
    )
    rows = per_cell.join(salts, per_cell[per_cell_key] == salts["_cell"], "inner")
    rows = rows.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))).drop("_cell", "_salts")
    # One salt count per grid cell: at most 2^20 rows at precision 4, a proven size bound.
    spread = with_cell.join(F.broadcast(salts), with_cell[cell] == salts["_cell"], "inner")
    spread = spread.withColumn("_salt", F.pmod(F.xxhash64(*hotels.columns), F.col("_salts")).cast("int"))
    spread = spread.drop("_cell", "_salts")
    joined = spread.join(
        rows,
        (spread[cell] == rows[per_cell_key]) & (spread["_salt"] == rows["_salt"]),
        "inner",
    )
    return joined.select(*[rows[c] for c in per_cell.columns], *[spread[c] for c in hotels.columns])


def join_readings_hotels(
    kept: DataFrame,
    hotels: DataFrame,
    cell: str = "Hotel_Geohash",
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    hotels_per_task: int = DEFAULT_HOTELS_PER_TASK,
    materialize: bool = True,
    strategy: str | None = None,
) -> DataFrame:
    """Left join kept readings (with ``geohash``) to hotels tagged with ``cell``.

    Per kept reading: one row per hotel row of the same non-null cell, or one
    row with null hotel columns.  Output columns are ``ENRICHED_COLUMNS``.
    """
    if materialize:
        kept = checkpoint(kept)
    hotels = hotels.select(*HOTEL_COLUMNS, cell)
    matched = join_by_cell(
        hotels, cell, kept.select(*WEATHER_COLUMNS, "geohash"), "geohash",
        broadcast_rows, hotels_per_task, materialize=False, strategy=strategy,
    )
    # Distinct hotel cells: at most one row per grid cell (2^20 at precision 4), a proven bound.
    cells = F.broadcast(hotel_cell_counts(hotels, cell))
    lonely = kept.join(cells, kept["geohash"] == cells["_cell"], "left_anti").select(
        *WEATHER_COLUMNS,
        "geohash",
        F.lit(None).cast("long").alias("Id"),
        *[F.lit(None).cast("string").alias(c) for c in HOTEL_COLUMNS[1:5]],
        *[F.lit(None).cast("double").alias(c) for c in HOTEL_COLUMNS[5:]],
    )
    return matched.select(*ENRICHED_COLUMNS).unionByName(lonely)


def write_readings_hotels(
    kept: DataFrame,
    hotels: DataFrame,
    path: str,
    rows_per_task: int = ROWS_PER_TASK,
    folder: list[str] | None = None,
    hotel_columns: list[str] | None = None,
    whole: bool = True,
) -> None:
    """Write the rows of ``join_readings_hotels`` to ``path`` by year/month/day, replacing everything it held.

    ``kept`` and ``hotels`` (with ``Hotel_Geohash``) are stored tables, as both are read more than once.
    The number of rows of each folder is known before the join.  A batch of folders gets as many tasks as
    its rows need; each has a share of every cell's hotels, so a crowded cell is split.

    ``folder`` names other columns of ``kept`` to write by, and ``hotel_columns`` what is stored of a hotel.
    Without ``whole`` only the folders that get rows are replaced.  Where hotels hold for some days only, they have
    ``from_day`` and ``to_day`` (both included); a reading then has its ``_day`` and, if no hotel of its cell holds
    on it, ``_alone``.
    """
    folder, hotel_columns = folder or PARTITION_COLUMNS, hotel_columns or HOTEL_COLUMNS
    dated = "from_day" in hotels.columns
    alone = F.col("_alone") if dated else F.lit(False)
    # At most one row per grid cell.
    sizes = F.broadcast(hotel_cell_counts(hotels, "Hotel_Geohash"))
    sized = kept.join(sizes, (F.col("geohash") == F.col("_cell")) & ~alone, "left").drop("_cell")

    # One row per folder, then one per batch of folders with the numbers of its tasks.
    folders = checkpoint(sized.groupBy(*folder).agg(F.sum(F.coalesce("_hotels", F.lit(1))).alias("_rows")))
    mean = folders.agg(F.avg("_rows")).first()[0] or 1
    together = int(min(max(rows_per_task / mean, FOLDERS_PER_TASK), MOST_FOLDERS_PER_TASK))
    place = F.row_number().over(Window.orderBy(*folder)) - 1
    folders = checkpoint(folders.withColumn("_batch", F.floor(place / together)))
    batches = folders.groupBy("_batch").agg(F.ceil(F.sum("_rows") / rows_per_task).alias("_tasks"))
    batches = checkpoint(batches.withColumn("_first", F.sum("_tasks").over(Window.orderBy("_batch")) - F.col("_tasks")))
    tasks = batches.agg(F.sum("_tasks")).first()[0] or 1
    folders = folders.join(F.broadcast(batches), "_batch").select(*(F.col(c).alias(f"_in_{c}") for c in folder), "_first", "_tasks")

    same = [F.col(c).eqNullSafe(F.col(f"_in_{c}")) for c in folder]
    placed = sized.join(F.broadcast(folders), same).drop(*(f"_in_{c}" for c in folder))
    any_task = F.array(F.col("_first") + F.pmod(F.xxhash64("geohash", "wthr_date"), F.col("_tasks")))
    every_task = F.sequence(F.col("_first"), F.col("_first") + F.col("_tasks") - 1)
    goes_to = F.when(F.col("_hotels").isNull(), any_task).otherwise(every_task)
    # Readings without hotels meet a row of nulls that each task has.
    meets = F.when(F.col("_hotels").isNull(), F.lit(NO_CELL)).otherwise(F.col("geohash")).alias("_meets")
    readings = placed.select(*kept.columns, meets, F.explode(goes_to).alias("_task"))

    # One row per grid cell with hotels and readings.
    days = [F.min("_day").alias("_from"), F.max("_day").alias("_to")] if dated else [F.lit(0).alias("_from")]
    wanted = placed.where("_hotels IS NOT NULL").groupBy(F.col("geohash").alias("_cell"), "_first", "_tasks").agg(*days)
    wanted = wanted.groupBy("_cell").agg(F.collect_list(F.struct(*(c for c in wanted.columns if c != "_cell"))).alias("_batches"))
    stored = hotels.select(*hotel_columns, "Hotel_Geohash", *(("from_day", "to_day") if dated else ()))
    copies = stored.join(F.broadcast(wanted), F.col("Hotel_Geohash") == F.col("_cell")).withColumn("_b", F.explode("_batches"))
    if dated:
        copies = copies.where("from_day <= _b._to AND to_day >= _b._from")
    share = F.pmod(F.xxhash64(*hotel_columns), F.col("_b._tasks"))
    copies = copies.withColumn("_at", F.col("_b._first") + share).drop("_b", "_batches", "Hotel_Geohash")
    nobody = kept.sparkSession.range(tasks).select(F.lit(NO_CELL).alias("_cell"), F.col("id").alias("_at"))
    copies = copies.unionByName(nobody, allowMissingColumns=True)

    # Twice as many partitions as tasks, so that few of them get several.  A hotel's rows follow each other, by date:
    # what repeats in a file takes little space there.
    readings = readings.repartition(2 * tasks, "_task").sortWithinPartitions("_task", "_meets", "wthr_date")
    met = (F.col("_task") == F.col("_at")) & (F.col("_meets") == F.col("_cell"))
    joined = copies.repartition(2 * tasks, "_at").hint("merge").join(readings, met)
    if dated:
        joined = joined.where("from_day IS NULL OR _day BETWEEN from_day AND to_day")
    columns = [*WEATHER_COLUMNS, "geohash", *hotel_columns]
    rows = joined.select(*columns, *(c for c in folder if c not in columns))
    # With a higher default number of partitions, the planner would deal the rows anew.
    with session_settings(rows.sparkSession, WRITE_SETTINGS | {"spark.sql.shuffle.partitions": str(2 * tasks)}):
        (write_partitioned if whole else replace_partitions)(rows, path, folder, rebalance=False)
