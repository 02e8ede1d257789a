"""Jobs without an exact SQL statement: estimates against exact values, brute force and round trips."""

from __future__ import annotations

import math
import os
import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from geoenrich.operators.geocode import resolve_queries
from geoenrich.plans import climate, enrichment, grid, places, weather
from geoenrich.sources.readers import read_hotels, read_hotels_text
from tests.compare import assert_same
from tests.conftest import duck


def test_approx_distinct_cells_within_five_percent(spark, odd_dir):
    est = {r[0]: r[1] for r in weather.approx_distinct_cells_per_day(spark, odd_dir).collect()}
    tagged = enrichment.tagged_weather(spark, odd_dir).where(F.col("wthr_date").isNotNull())
    exact = {r[0]: r[1] for r in tagged.groupBy("wthr_date").agg(F.count_distinct("Weather_Geohash")).collect()}
    assert est.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * n


def test_heavy_points_bounds(spark, odd_dir):
    w = enrichment.weather(spark, odd_dir)
    n = w.count()
    got = {(r.lng, r.lat): r.approx_rows for r in weather.approx_heavy_reading_points(spark, odd_dir).collect()}
    exact = {(r[0], r[1]): r[2] for r in w.where("lng IS NOT NULL AND lat IS NOT NULL").groupBy("lng", "lat").count().collect()}
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.009 * n:
            assert p not in got
    for p, c in got.items():
        assert abs(c - exact[p]) <= 0.001 * n


def test_quantiles_within_rank_error(spark, small_dir):
    got = places.approx_temperature_quantiles_by_country(spark, small_dir).collect()
    cc = places._country_cells(spark, small_dir)
    vals = climate.cell_days(spark, small_dir).where("avg_tmpr_C IS NOT NULL").join(cc, "geohash")
    per = defaultdict(list)
    for r in vals.select("country_key", "avg_tmpr_C").collect():
        per[r[0]].append(r[1])
    for r in got:
        xs = sorted(per[r.country_key])
        assert r.n == len(xs)
        for q, v in ((0.5, r.p50_C), (0.9, r.p90_C)):
            lo = min(max(math.ceil((q - 0.01) * len(xs)), 1), len(xs))
            hi = min(max(math.ceil((q + 0.01) * len(xs)), 1), len(xs))
            assert xs[lo - 1] <= v <= xs[hi - 1]


def test_sample_is_reproducible_and_stratified(spark, small_dir):
    a = weather.sample_readings_per_day(spark, small_dir, fraction=0.2)
    b = weather.sample_readings_per_day(spark, small_dir, fraction=0.2)
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    total = enrichment.weather(spark, small_dir).count()
    assert 0.1 * total < a.count() < 0.3 * total


def test_seasonal_model_predicts_every_day(spark, small_dir):
    m = climate.seasonal_temperature_model(spark, small_dir)
    assert m.where("predicted_C IS NULL").count() == 0
    keys = m.select("geohash", "day_date")
    assert keys.count() == keys.distinct().count()


def test_clusters_match_breadth_first_search(spark, small_dir):
    got = {r.geohash: (r.cluster, r.cluster_cells) for r in grid.hotel_cell_clusters(spark, small_dir).collect()}
    nodes = set(got)
    adj = {r.geohash: set() for r in grid.neighbors(spark.createDataFrame([(c,) for c in nodes], "geohash string")).collect()}
    for r in grid.neighbors(spark.createDataFrame([(c,) for c in nodes], "geohash string")).collect():
        if r.neighbor in nodes:
            adj.setdefault(r.geohash, set()).add(r.neighbor)
            adj.setdefault(r.neighbor, set()).add(r.geohash)
    seen = {}
    for start in sorted(nodes):
        if start in seen:
            continue
        comp, stack = set(), [start]
        while stack:
            c = stack.pop()
            if c in comp:
                continue
            comp.add(c)
            stack.extend(adj.get(c, ()))
        for c in comp:
            seen[c] = (min(comp), len(comp))
    assert got == seen


def test_csv_export_reads_like_parquet(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="csv-")
    text = read_hotels_text(spark, f"{small_dir}/hotels.parquet")
    text.coalesce(2).write.option("header", True).option("emptyValue", "").csv(os.path.join(folder, "export"))
    typed = read_hotels(spark, os.path.join(folder, "export", "*.csv"), fmt="csv")
    untyped = read_hotels_text(spark, os.path.join(folder, "export"), fmt="csv")
    assert typed.count() == text.count() == untyped.count()
    assert typed.schema == read_hotels(spark, f"{small_dir}/hotels.parquet").schema


def test_fake_resolver_fills_like_the_cache(spark, small_dir):
    # Answers are made up for the test: a deterministic point per query text.
    def resolver(q):
        h = sum(map(ord, q))
        return [((h % 170) - 85 + 0.5, (h % 350) - 175 + 0.25, 9, q)]

    calls = []

    def flaky(q):
        calls.append(q)
        if len(calls) == 1:
            raise ConnectionError("made-up transient failure")
        return resolver(q)

    hotels = enrichment.hotels(spark, small_dir)
    queries = hotels.select(F.concat("Address", F.lit(", "), "City", F.lit(", "), "Country").alias("query"))
    answers = resolve_queries(queries, resolver)
    distinct = queries.where("query IS NOT NULL").distinct().count()
    assert answers.where("result_rank = 0").count() == distinct
    one = resolve_queries(queries.limit(3), flaky, retries=2, backoff_seconds=0.0)
    assert one.count() == 3


def test_quarantine_splits_into_two_tables(spark, small_dir):
    out = weather.quarantine_weather_rows(spark, small_dir)
    assert out.count() == enrichment.weather(spark, small_dir).count()
    assert_same(out, duck(small_dir), weather.QUARANTINED_READINGS_SQL)


def test_partitioned_write_keeps_null_parts_and_replaces(spark, odd_dir):
    first = weather.write_weather_partitioned(spark, odd_dir)
    n = first.count()
    assert first.where("year IS NULL").count() == enrichment.weather(spark, odd_dir).where("year IS NULL").count()
    again = weather.write_weather_partitioned(spark, odd_dir)
    assert again.count() == n
