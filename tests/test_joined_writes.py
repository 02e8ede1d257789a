"""Jobs that store joined rows join them where they are written, so these are never shuffled."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import types as T

from geoenrich.operators import enrich
from geoenrich.plans import enrichment
from geoenrich.sources.readers import HOTEL_SCHEMA, WEATHER_SCHEMA

# Made up: days of a crowded cell, of one without hotels and of the null cell.
READINGS = [(16.0, 48.0, 50.0, 10.0, f"2024-01-0{d}", 2024, 1, d, c) for d in range(1, 5) for c in ("u2ed", "u2ef", None)]
HOTELS = [(i, f"H{i}", "AT", "Wien", None, 48.0, 16.0, "u2ed") for i in range(9)]


@pytest.fixture
def tables(spark):
    kept = spark.createDataFrame(READINGS, T.StructType([*WEATHER_SCHEMA.fields, T.StructField("geohash", T.StringType())]))
    return kept, spark.createDataFrame(HOTELS, T.StructType([*HOTEL_SCHEMA.fields, T.StructField("Hotel_Geohash", T.StringType())]))


@pytest.fixture
def plans(monkeypatch):
    """The plans of the rows that are written, by the function that writes them."""
    found = []
    for name in ("write_partitioned", "replace_partitions"):
        def watched(rows, *args, write=getattr(enrich, name), name=name, **kwargs):
            found.append((name, rows._jdf.queryExecution().executedPlan().toString()))
            write(rows, *args, **kwargs)

        monkeypatch.setattr(enrich, name, watched)
    return found


def check(plans, *names):
    assert [name for name, _ in plans] == [*names]
    for _, plan in plans:
        assert "SortMergeJoin" in plan and "Exchange" not in plan.split("SortMergeJoin")[0]


def test_rows_that_stay_are_not_shuffled(spark, tables, monkeypatch, tmp_path):
    kept, hotels = tables
    enrich.write_readings_hotels(kept, hotels, str(tmp_path))
    stored = spark.read.schema(enrichment.ENRICHED_STORED_SCHEMA).parquet(str(tmp_path)).select(*enrich.ENRICHED_COLUMNS)
    seen, write = [], enrichment.replace_partitions

    def watched(rows, *args, **kwargs):
        seen.append((kwargs, rows._jdf.queryExecution().executedPlan().toString()))
        write(rows, *args, **kwargs)

    monkeypatch.setattr(enrichment, "replace_partitions", watched)
    before = sorted(map(repr, stored.collect()))
    in_batch = stored["geohash"].eqNullSafe("u2ed")
    new = spark.createDataFrame(stored.where(in_batch).collect(), stored.schema)
    enrichment.replace_touched(stored.where(in_batch), stored.where(~in_batch), new, str(tmp_path))
    again = spark.read.schema(enrichment.ENRICHED_STORED_SCHEMA).parquet(str(tmp_path)).select(*enrich.ENRICHED_COLUMNS)
    assert sorted(map(repr, again.collect())) == before
    # Only the new rows are dealt by date; those that stay are read from the target itself.
    assert seen[0][0] == {"rebalance": False} and len(re.findall(r"Exchange hashpartitioning\(year", seen[0][1])) == 1
