"""Lasting tables: the hotel master, the store of geocoder answers and the output kept up to date with hotel exports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from geoenrich.operators.answer_store import geocode_and_repair
from geoenrich.operators.geocode import resolve_queries
from geoenrich.plans import enrichment, hotels
from geoenrich.sources.readers import GEOCODE_SCHEMA, HOTEL_SCHEMA
from geoenrich.sources.workspace import job_path, table_path
from tests.compare import assert_same
from tests.conftest import duck


@pytest.mark.parametrize("which", ["small", "odd"])
def test_master_grows_with_each_export(spark, small_dir, odd_dir, tmp_path, which):
    tables = small_dir if which == "small" else odd_dir
    lines = spark.read.parquet(table_path(tables, "hotel_exports"))
    half = lines.agg(F.percentile_approx("line_id", 0.5)).first()[0]
    source = f"{tmp_path}/hotel_exports.parquet"
    lines.where(F.col("line_id") <= half).write.parquet(source)
    hotels.upsert_hotel_master(spark, str(tmp_path))
    lines.where(F.col("line_id") > half).write.mode("append").parquet(source)
    assert_same(hotels.upsert_hotel_master(spark, str(tmp_path)), duck(tables), hotels.HOTEL_MASTER_SQL)
    last = hotels.hotel_master_history(spark, tables).where("valid_to IS NULL").select("Id", *hotels.CONTENT)
    assert hotels.upsert_hotel_master(spark, str(tmp_path)).exceptAll(last).isEmpty()


def test_the_service_is_asked_once(spark, tmp_path):
    """The answers and the service are made up for the test."""
    rows = [(1, "A", "AT", "Wien", "Ring 1", None, None), (2, "B", "AT", "Wien", "Ring 1", 48.0, None), (3, "C", "AT", "Graz", "Gasse 2", None, None)]
    rows += [(4, "D", "AT", "Graz", None, None, None), (5, "E", "AT", "Linz", "Weg 3", 1.0, 2.0), (6, "F", "AT", "Linz", "Weg 4", None, None), (None, "G", "AT", "Linz", "Weg 5", None, None)]
    places = spark.createDataFrame(rows, HOTEL_SCHEMA)
    cached = spark.sql("SELECT 'Gasse 2, Graz, AT' query, 0 result_rank, named_struct('lat', 47D, 'lng', 15D) geometry, 9 confidence, '' formatted, "
                       "named_struct('country_code', '', 'city', '', 'road', '') components, timestamp'2024-01-01' fetched_at").to(GEOCODE_SCHEMA)
    asked = []

    def ask(queries):
        asked.append(sorted(r["query"] for r in queries.collect()))
        return resolve_queries(queries, lambda q: [(48.2, 16.4, 9, q)] if q.startswith("Ring") else [])

    for _ in range(2):
        found = {r.Id: (r.Latitude, r.Longitude, r.answer_source) for r in geocode_and_repair(places, cached, ask, f"{tmp_path}/store").collect()}
        assert found == {
            1: (48.2, 16.4, "service"), 2: (48.0, 16.4, "service"), 3: (47.0, 15.0, "cache"), 4: (None, None, None),
            5: (1.0, 2.0, None), 6: (None, None, None), None: (None, None, None),
        }
    assert asked == [["Ring 1, Wien, AT", "Weg 4, Linz, AT"]]


def test_days_keep_rows_of_other_dates(spark, small_dir):
    """Readings whose date parts name another day share its partition and stay there."""
    target = job_path(spark, small_dir, "enriched_days")
    enrichment.run_enrichment(spark, small_dir, target)
    enrichment.enrich_days(spark, small_dir, ["2024-03-05", "2024-12-31"], target)
    assert_same(spark.read.schema(enrichment.ENRICHED_STORED_SCHEMA).parquet(target), duck(small_dir), enrichment.ENRICHED_STORED_SQL)
