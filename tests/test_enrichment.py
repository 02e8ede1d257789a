"""The enrichment job and its stages against the reference SQL, on the small and the odd tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoenrich.plans import enrichment as E
from tests.compare import assert_same
from tests.conftest import duck


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_repair_matches_reference(spark, tables):
    assert_same(E.repair_hotel_coordinates(spark, tables), duck(tables), E.REPAIRED_HOTELS_SQL)


def test_tagged_hotels_match_reference(spark, tables):
    assert_same(E.tag_hotel_cells(spark, tables), duck(tables), E.TAGGED_HOTELS_SQL)


def test_tagged_weather_match_reference(spark, tables):
    assert_same(E.tag_weather_cells(spark, tables), duck(tables), E.TAGGED_WEATHER_SQL)


def test_kept_readings_match_reference(spark, tables):
    assert_same(E.dedup_weather_per_cell_day(spark, tables), duck(tables), E.KEPT_READINGS_SQL)


def test_enrichment_matches_reference(spark, tables):
    out = E.enrich_weather_with_hotels(spark, tables)
    assert out.columns == E.ENRICHED_COLUMNS
    assert_same(out, duck(tables), E.ENRICHED_ROWS_SQL)


def test_unrepaired_join_matches_reference(spark, tables):
    assert_same(E.join_weather_hotels(spark, tables), duck(tables), E.UNREPAIRED_JOIN_SQL)


def test_read_back_puts_partitions_last(spark, tables):
    out = E.read_partitioned_output(spark, tables)
    assert out.columns[-3:] == ["year", "month", "day"]
    assert_same(out, duck(tables), E.ENRICHED_STORED_SQL)


def test_incremental_replaces_only_touched_days(spark, small_dir):
    parts = ["year", "month", "day"]
    E.enrich_weather_with_hotels(spark, small_dir)
    target = E.enrichment_output_path(spark, small_dir)

    def per_partition():
        stored = spark.read.schema(E.ENRICHED_STORED_SCHEMA).parquet(target)
        return {tuple(r[:3]): r[3] for r in stored.groupBy(*parts).count().collect()}

    before = per_partition()
    rows = E.enrich_days_incremental(spark, small_dir)
    assert_same(rows, duck(small_dir), E.LATEST_WEEK_ENRICHED_SQL)
    touched = {tuple(r): n for r, n in [(r[:3], r[3]) for r in rows.groupBy(*parts).count().collect()]}
    after = per_partition()
    for key, n in before.items():
        if key not in touched:
            assert after.get(key) == n
    for key, n in touched.items():
        assert after[key] == n
    E.enrich_days_incremental(spark, small_dir)
    assert per_partition() == after


def test_rerun_gives_identical_output(spark, small_dir):
    # repr, not tuples: rows with a NaN coordinate must compare equal to themselves.
    first = sorted(repr(tuple(r)) for r in E.enrich_weather_with_hotels(spark, small_dir).collect())
    second = sorted(repr(tuple(r)) for r in E.enrich_weather_with_hotels(spark, small_dir).collect())
    assert first == second
    assert spark.range(1).count() == 1  # the session is still usable


def test_salted_join_equals_broadcast_join(spark, odd_dir):
    from geoenrich.operators.enrich import join_readings_hotels

    kept = E.kept_readings(spark, odd_dir)
    hotels = E.tagged_hotels(spark, odd_dir)
    wide = join_readings_hotels(kept, hotels)
    salted = join_readings_hotels(kept, hotels, broadcast_rows=0, hotels_per_task=3)
    a = sorted(map(repr, map(tuple, wide.collect())))
    b = sorted(map(repr, map(tuple, salted.collect())))
    assert a == b


def test_stored_rows_are_joined_where_they_are_written(spark, tmp_path, monkeypatch):
    from geoenrich.operators import enrich
    from geoenrich.sources.readers import HOTEL_SCHEMA, WEATHER_SCHEMA

    plans, write = [], enrich.write_partitioned

    def watched(rows, *args, **kwargs):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(rows, *args, **kwargs)

    monkeypatch.setattr(enrich, "write_partitioned", watched)
    # Made up: nine days with a crowded cell, one with a single hotel, one without hotels and the null cell.
    readings = [(1.0, 2.0, 50.0, 10.0, f"2024-01-0{d}", 2024, 1, d if d < 9 else None, c) for d in range(1, 10) for c in ("u2ed", "u2ee", "u2ef", None)]
    hotels = [(i // 2, f"H{i // 2}", "AT", "Wien", None, 48.0, 16.0, "u2ed") for i in range(20)] + [(99, "L", "AT", "Graz", "A", 47.0, 15.0, "u2ee")]
    hotels += [(None, None, None, None, None, None, None, None), (98, "N", "AT", "Linz", "B", 48.0, 14.0, "zzzz")]
    kept = spark.createDataFrame(readings, T.StructType([*WEATHER_SCHEMA.fields, T.StructField("geohash", T.StringType())]))
    places = spark.createDataFrame(hotels, T.StructType([*HOTEL_SCHEMA.fields, T.StructField("Hotel_Geohash", T.StringType())]))
    enrich.write_readings_hotels(kept, places, str(tmp_path / "out"), rows_per_task=50)
    stored = spark.read.schema(E.ENRICHED_STORED_SCHEMA).parquet(str(tmp_path / "out")).select(*E.ENRICHED_COLUMNS)
    joined = sorted(repr((*r, *(h[:7] if h else [None] * 7))) for r in readings for h in [h for h in hotels if r[8] and h[7] == r[8]] or [None])
    assert sorted(repr(tuple(r)) for r in stored.collect()) == joined and len(joined) == 9 * 23
    # Each side is shuffled once, by task, and the joined rows are not.
    assert "SortMergeJoin" in plans[0] and "Exchange" not in plans[0].split("SortMergeJoin")[0]
    assert sorted(re.findall(r"hashpartitioning\((_task|_at)#\d+L, \d+\)", plans[0])) == ["_at", "_task"]
