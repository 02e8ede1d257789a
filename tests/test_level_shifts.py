"""Levels of stations against a search through all ways to cut, and planted shifts."""

from __future__ import annotations

import datetime as dt
import random
from functools import cache

import numpy as np
import pytest

from geoenrich.operators.level_shifts import cut_levels, level_shifts, station_values
from geoenrich.plans.enrichment import weather


def test_cuts_are_the_cheapest():
    rng = random.Random(3)
    for _ in range(60):
        values = np.array([rng.gauss(rng.choice([0, 0, 3]), 1) for _ in range(rng.randrange(2, 13))])

        @cache
        def best(at):
            if at == len(values):
                return 0.0
            ends = range(at + 2, len(values) + 1)
            return min((4 + np.var(values[at:e]) * (e - at) + best(e) for e in ends), default=np.inf)

        ends = cut_levels(values, 4, 2)
        runs = [values[a:b] for a, b in zip([0, *ends], ends)]
        assert min(map(len, runs)) >= 2
        assert sum(4 + np.var(r) * len(r) for r in runs) == pytest.approx(best(0))


def test_planted_shifts_are_found_and_steady_stations_stay_whole(spark):
    rng = random.Random(4)
    day = lambda i: dt.date(2024, 1, 1) + dt.timedelta(i)
    mood = [rng.gauss(10, 5) for _ in range(120)]  # the weather that all share
    rows = [(48 + s / 100, 16.0, day(i), mood[i] + s / 5 + rng.gauss(0, 0.5) + (6 if s == 3 and i >= 70 else 0)) for s in range(8) for i in range(120)]
    rows += [(48.5, 16.0, day(i), 1.0) for i in range(9)] + [(10.0, 16.0, day(i), 1.0) for i in range(50)]
    found = level_shifts(spark.createDataFrame(rows, "lat double, lng double, date date, value double")).collect()
    levels = {}
    for r in found:
        levels.setdefault(round(r.lat, 2), []).append(r)
    assert set(levels) == {48 + s / 100 for s in range(8)}
    shifted = sorted(levels.pop(48.03), key=lambda r: r.level_no)
    assert [(r.first_date, r.last_date, r.dates) for r in shifted] == [(day(0), day(69), 70), (day(70), day(119), 50)]
    assert shifted[1].level_C - shifted[0].level_C == pytest.approx(6, abs=0.5)
    assert all(len(r) == 1 and r[0].dates == 120 for r in levels.values())


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stored_readings(spark, small_dir, odd_dir, which):
    found = level_shifts(station_values(weather(spark, small_dir if which == "small" else odd_dir))).collect()
    assert all(r.dates >= 10 and r.first_date < r.last_date for r in found)
