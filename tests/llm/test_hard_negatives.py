"""Hard negatives against a comparison of all rows, and the Hilbert curve against its definition."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoenrich.llm import hard_negatives
from geoenrich.llm.hard_negatives import curve_places, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain_negatives(rows, is_anchor):
    usable = [
        (i, [math.floor(256 * float(x)) for x in v], k) for i, v, k, _ in rows
        if None not in (i, v, k) and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for i, v, k in usable:
        if is_anchor(i):
            dot = lambda w: sum(a * b for a, b in zip(v, w))
            scored = sorted((-dot(w), j, other == k) for j, w, other in usable if j != i)
            for s, j, _ in [x for x in scored if x[2]][:5]:
                fits = [(t, n) for t, n, same in scored if not same and 80 * -s <= 100 * -t <= 100 * -s]
                out += [(i, j, rank + 1, n, -s, -t) for rank, (t, n) in enumerate(fits[:5])]
    return sorted(out)


def vectors(rng, n, dims, labels, near):
    centres = [[rng.gauss(0, 1) for _ in range(dims)] for _ in range(4)]
    # Values are exact as 32-bit floats, like those of the table.
    return [(i, [float(np.float32(c + rng.gauss(0, near))) for c in rng.choice(centres)], rng.randrange(labels), "other") for i in range(n)]


@pytest.mark.parametrize("dims,near", [(3, 0.1), (16, 0.5)])
def test_negatives_match_all_pairs(spark, monkeypatch, dims, near):
    for name, value in {"BLOCK": 8, "FILE_ROWS": 64, "GROUP": 16}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rng = random.Random(dims)
    rows = vectors(rng, 500, dims, 3, near)
    rows += [(1000 + i, rows[5][1], i % 3, None) for i in range(60)]  # equal vectors: ties
    rows += [(2000, None, 1, None), (2001, rows[0][1], None, None), (2002, [math.nan] * dims, 1, None), (2003, [None] + [1.0] * (dims - 1), 1, None)]
    rows += [(2010, [math.inf] * dims, 1, None), (2020, [0.0] * dims, 2, None), (None, rows[0][1], 1, None)]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, lambda i: i % 10 == 0)


def test_few_rows(spark):
    rows = [(10, [1.0, 0.0], 1, None), (11, [0.9, 0.1], 1, None), (12, [0.8, 0.3], 2, None)]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 10)
    assert list(map(tuple, got.collect())) == plain_negatives(rows, lambda i: i == 10)
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 10).collect() == []


@pytest.mark.parametrize("dims,bits", [(2, 4), (3, 3), (5, 2)])
def test_the_curve_visits_every_cell_and_moves_one_step_at_a_time(dims, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
    places = curve_places(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    walk = cells[np.argsort(places)]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()
