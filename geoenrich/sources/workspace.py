"""Where jobs keep the tables they write and the checkpoints that cut lineage.

Everything goes below the session's ``spark.checkpoint.dir``, which on a
cluster names a folder every executor can reach.  Only a local session with no
such setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

TABLES = ("hotels", "weather", "geocode_responses", "coordinate_patches")

#: Makes Spark delete a statement's shuffle files when it ends, not when the driver's memory is next cleaned.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_LOCAL_FALLBACK: dict[str, str] = {}


def table_path(tables_dir: str, name: str) -> str:
    """Path of one input table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir``; a local session without the setting
    gets one temporary folder for its lifetime, a cluster session must set it.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        key = sc.applicationId
        if key not in _LOCAL_FALLBACK:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="geoenrich-")
        configured = _LOCAL_FALLBACK[key]
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path for a job's own output below the shared checkpoint folder."""
    return "/".join([checkpoint_dir(spark), "geoenrich", *parts])


def job_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The output folder of job ``name`` run over ``tables_dir``.

    The input folder is part of the name, so runs over different inputs (and
    streaming checkpoints in particular) never share state.
    """
    digest = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return work_path(spark, f"{name}-{digest}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read of the table, not a
    recompute of everything upstream.  Unlike ``DataFrame.checkpoint`` the plan
    runs once (no second pass to write the checkpoint), and the read-back gives
    the planner exact sizes for its join choices.
    """
    return _write_table(df, work_path(df.sparkSession, "materialized", uuid.uuid4().hex))


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside the ``with`` block; the caller's own come back after it."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _write_table(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with session_settings(spark, {SHUFFLE_CLEANUP: "true"}):
        df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """A ``checkpoint`` for tables that only the steps inside the ``with`` block read.

    At the end of the block the tables are emptied, which frees their space; ``keep(df, former)`` empties
    ``former`` as soon as ``df`` is written.  What the block hands on must be written by ``checkpoint`` before.
    """
    tables = []

    def empty(path: str) -> None:
        spark.range(0).write.mode("overwrite").parquet(path)

    def keep(df: DataFrame, former: DataFrame | None = None) -> DataFrame:
        path = work_path(spark, "materialized", uuid.uuid4().hex)
        tables.append((None, path))
        tables[-1] = (_write_table(df, path), path)
        for n, (table, gone) in enumerate(tables):
            if former is not None and table is former:
                del tables[n]
                empty(gone)
                break
        return tables[-1][0]

    try:
        yield keep
    finally:
        for _, path in tables:
            empty(path)
