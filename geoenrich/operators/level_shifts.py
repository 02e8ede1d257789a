"""Finds stations whose temperature level jumps for good, as after a sensor change or a move.

A station is compared with the other stations of its latitude band on the same date, which
takes out the weather.  What is left is cut into runs of a constant level, so
that the squared deviations from the levels plus a price per run are as small as possible.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoenrich.functions.geohash import geohash
from geoenrich.operators.cells import bring_together, parse_iso_date
from geoenrich.sources.readers import WEATHER_COLUMNS
from geoenrich.sources.workspace import checkpoint

BAND_DEGREES = 5
RUN_PRICE = 150.0
LEAST_DATES = 10
#: Series that are cut together, few enough for the processor's cache.
SERIES_AT_ONCE = 128
#: How far Celsius and Fahrenheit may disagree by rounding.
ROUNDING = 0.06


def station_values(weather: DataFrame) -> DataFrame:
    """Per station (a distinct point) and date its mean temperature: ``lat, lng, date, value``.

    Repeated rows count once; readings without a real date, a valid point or with
    temperatures that don't match each other are left out.
    """
    # A busy station's rows go to many tasks, by date.
    rows = bring_together(weather.select(*WEATHER_COLUMNS), "lat", "lng", "wthr_date").distinct().withColumn("date", parse_iso_date("wthr_date"))
    matches = F.abs(F.col("avg_tmpr_C") - (F.col("avg_tmpr_f") - 32) * 5 / 9) <= ROUNDING
    usable = F.col("date").isNotNull() & geohash("lat", "lng").isNotNull() & matches
    return rows.where(usable).groupBy("lat", "lng", "date").agg(F.avg("avg_tmpr_C").alias("value"))


def cut_levels(values: np.ndarray, price: float = RUN_PRICE, least: int = LEAST_DATES) -> list[int]:
    """Where the runs end that make squared deviations from their means, plus ``price`` per run, smallest.

    Each run has at least ``least`` values, as ``values`` must.
    """
    return cut_alike(np.asarray(values)[None, :], np.array([len(values)]), price, least)[0]


def cut_alike(values: np.ndarray, lengths: np.ndarray, price: float = RUN_PRICE, least: int = LEAST_DATES) -> list[list[int]]:
    """``cut_levels`` for many series at once: the rows of ``values``, each filled up after its length."""
    rows, n = values.shape
    start = np.zeros((rows, 1))
    sums = np.concatenate([start, np.cumsum(values, axis=1)], axis=1)
    squares = np.concatenate([start, np.cumsum(values * values, axis=1)], axis=1)
    best = np.full((rows, n + 1), np.inf)
    best[:, 0] = 0.0
    came_from = np.zeros((rows, n + 1), dtype=int)
    every = np.arange(rows)
    for end in range(least, n + 1):
        until = end - least + 1
        spread = squares[:, end, None] - squares[:, :until] - (sums[:, end, None] - sums[:, :until]) ** 2 / (end - np.arange(until))
        costs = best[:, :until] + spread + price
        came_from[:, end] = np.argmin(costs, axis=1)
        best[:, end] = costs[every, came_from[:, end]]
    found = []
    for row, length in enumerate(lengths):
        ends = [int(length)]
        while came_from[row, ends[-1]]:
            ends.append(int(came_from[row, ends[-1]]))
        found.append(ends[::-1])
    return found


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def run_ends(series: pd.Series) -> pd.Series:
    """``cut_levels`` of each series, for those of about the same length together."""
    lengths = series.str.len().to_numpy()
    order = np.argsort(lengths, kind="stable")
    found = [None] * len(series)
    for at in range(0, len(order), SERIES_AT_ONCE):
        some = order[at : at + SERIES_AT_ONCE]
        values = np.zeros((len(some), lengths[some[-1]]))
        for row, i in enumerate(some):
            values[row, : lengths[i]] = series.iloc[i]
        for i, ends in zip(some, cut_alike(values, lengths[some]), strict=True):
            found[i] = ends
    return pd.Series(found)


def level_shifts(values: DataFrame) -> DataFrame:
    """The levels of each station: ``lat, lng, level_no, first_date, last_date, dates, level_C``.

    ``values`` is like the result of ``station_values``.  Dates without another station in the band don't count,
    and stations with fewer than ``LEAST_DATES`` others are left out.
    """
    values = checkpoint(values.withColumn("band", F.floor(F.col("lat") / BAND_DEGREES)))
    bands = values.groupBy("date", "band").agg(F.sum("value").alias("total"), F.count("*").alias("stations")).where("stations > 1")
    others = (F.col("total") - F.col("value")) / (F.col("stations") - 1)
    # One row per date and band of latitude: at most 37 for a date.
    anomalies = values.join(F.broadcast(bands), ["date", "band"]).select("lat", "lng", "date", (F.col("value") - others).alias("anomaly"))

    series = anomalies.groupBy("lat", "lng").agg(F.sort_array(F.collect_list(F.struct("date", "anomaly"))).alias("days"))
    series = series.where(F.size("days") >= LEAST_DATES).withColumn("ends", run_ends("days.anomaly"))
    runs = series.select("lat", "lng", "days", "ends", F.posexplode("ends").alias("at", "end"))
    runs = runs.withColumn("start", F.when(F.col("at") == 0, F.lit(0)).otherwise(F.try_element_at("ends", F.col("at"))))
    run = F.slice("days", F.col("start") + 1, F.col("end") - F.col("start"))
    runs = runs.select("lat", "lng", (F.col("at") + 1).alias("level_no"), run.alias("run"))
    total = F.aggregate("run", F.lit(0.0), lambda so_far, day: so_far + day["anomaly"])
    return runs.select(
        "lat", "lng", "level_no", F.element_at("run", 1)["date"].alias("first_date"), F.element_at("run", -1)["date"].alias("last_date"),
        F.size("run").alias("dates"), (total / F.size("run")).alias("level_C"),
    )
