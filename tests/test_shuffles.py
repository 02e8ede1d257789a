"""How often the weather jobs read and shuffle readings, and what they return for a few of them."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from geoenrich.operators.cells import cell_day_average, clean_readings, parse_iso_date
from geoenrich.operators.level_shifts import cut_alike, cut_levels
from geoenrich.operators.weather_checks import quarantine_weather
from geoenrich.plans import climate, enrichment, grid, places, weather
from geoenrich.sources.readers import GEOCODE_SCHEMA, HOTEL_SOURCE_SCHEMA, WEATHER_SCHEMA


def reading(day: int, celsius: float, lat: float = 48.1, lng: float = 16.1):
    date = dt.date(2024, 1, 1) + dt.timedelta(day)
    return (lng, lat, celsius * 9 / 5 + 32, celsius, date.isoformat(), date.year, date.month, date.day)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [reading(d, 10 * math.cos(d / 58)) for d in range(40) if d not in (5, 6, 20)]
    rows += [reading(0, c, 48.11) for c in (9.0, 11.0, 30.0)] + [reading(3, 1.0, 10.0), reading(3, 1.0, 10.0)]
    rows += [(16.1, None, 50.0, 10.0, "2024-02-30", 2024, 2, None)]
    hotels = [(1, "A", "AT", "Wien", "Ring 1", "48.1", "16.1"), (2, "B", "AT", "Wien", "Ring 2", None, None)]
    for name, data, schema in (("weather", rows, WEATHER_SCHEMA), ("hotels", hotels, HOTEL_SOURCE_SCHEMA), ("geocode_responses", [], GEOCODE_SCHEMA)):
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_averages_shuffle_readings_once(spark, tables):
    assert plan(cell_day_average(clean_readings(enrichment.weather(spark, tables)))).count("Exchange") == 1


def test_repeated_rows_are_counted_after_the_shuffle(spark, tables):
    found = weather.drop_repeated_weather_rows(spark, tables)
    assert "Aggregate" not in plan(found).split("Exchange")[1]
    assert sorted(r.copies for r in found.collect())[-2:] == [1, 2]


def test_partition_stats_count_without_copies_of_rows(spark, tables):
    found = weather.daily_partition_stats(spark, tables)
    assert "Expand" not in plan(found)
    rows = {(r.month, r.day): (r.rows, r.distinct_cells, r.null_cell_rows, r.dates) for r in found.collect()}
    assert rows[1, 4] == (3, 2, 0, 1) and rows[2, None] == (1, 0, 1, 1)


def test_coverage_counts_dates_without_a_set_of_them(spark, tables):
    found = climate.cell_coverage_gaps(spark, tables)
    assert "distinct" not in plan(found)
    assert sorted((r.days_with_data, r.missing_days, r.longest_gap) for r in found.collect()) == [(1, 0, 0), (37, 3, 2)]


def test_seasonal_model_reads_readings_once(spark, tables):
    found = climate.seasonal_temperature_model(spark, tables)
    assert plan(found).count("FileScan") == 1
    rows = sorted(found.where("geohash LIKE 'u%'").collect(), key=lambda r: r.day_date)
    assert len(rows) == 40 and [i for i, r in enumerate(rows) if r.filled] == [5, 6, 20]
    # The least squares fit of the same days.
    seen = [r for r in rows if not r.filled]
    t = np.array([(r.day_date - dt.date(1970, 1, 1)).days for r in seen]) * 2 * math.pi / 365.25
    x = np.stack([np.ones(len(t)), np.cos(t), np.sin(t)], axis=1)
    y = np.array([r.avg_tmpr_C for r in seen])
    left = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    assert [r.residual_C for r in seen] == pytest.approx(left.tolist(), abs=1e-4)
    assert rows[0].sigma_C == pytest.approx(math.sqrt((left**2).sum() / (len(t) - 3)), abs=1e-4)


def test_outliers_read_readings_once(spark, tables):
    found = climate.temperature_outliers(spark, tables)
    assert plan(found).count("FileScan") == 1
    assert [(r.avg_tmpr_C, r.median_C) for r in found.collect()] == [(30.0, 10.5)]


def test_checks_look_at_the_form_of_a_date_once(spark, tables):
    found = quarantine_weather(enrichment.weather(spark, tables))
    assert plan(found).count("RLIKE") == 1
    assert [r.reason for r in found.where("reason IS NOT NULL").collect()] == ["bad_date"]


def test_dates_are_read_only_in_their_full_form(spark):
    texts = ["2024-02-29", "2023-02-29", "2024-2-9", "2024-02-29\n", " 2024-2-29", "2024-2-29T", "2024-13-01", "٢٠٢٤-01-01", "", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_iso_date("t")).collect()
    assert [r[0] for r in found] == [dt.date(2024, 2, 29)] + [None] * 9


def test_neighbours_are_decoded_from_distinct_cells_only(spark, tables):
    found = grid.cell_neighbors(spark, tables)
    assert "translate" not in plan(found).split("Exchange", 1)[1]
    assert found.count() == 16


@pytest.mark.parametrize("job", [places.hotel_daily_weather, places.neighbor_cell_weather, enrichment.join_weather_hotels])
def test_hotels_are_repaired_once(spark, tables, job):
    text = job(spark, tables)._jdf.queryExecution().toString()
    assert "hotels.parquet" not in text and "regexp_replace" not in text


def test_series_of_different_lengths_are_cut_alike():
    rng = np.random.default_rng(5)
    series = [rng.normal(0, 1, n) + 8 * (np.arange(n) > n // 2) for n in (10, 25, 40)]
    values = np.zeros((3, 40))
    for row, one in zip(values, series, strict=True):
        row[: len(one)] = one
    found = cut_alike(values, np.array([10, 25, 40]))
    assert found == [cut_levels(one) for one in series]
    assert found == [[10], [13, 25], [21, 40]]
