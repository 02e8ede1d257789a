"""Estimates a cell's temperature from other cells only.

Blocks of cells of growing size, up to the whole globe, give means over a few days before and after a date.
Starting from the largest, each smaller block draws the estimate towards its own mean, the
more so the more values it has.  A cell's own values are taken out of every block
that it lies in.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.geohash import axis_bits, cell_bounds, cell_column, cell_row
from geoenrich.sources.workspace import checkpoint

PRECISION = 4
#: Days before and after a date whose values count for it.
DAYS = 10
#: So many values of a block weigh as much as the estimate from larger blocks.
EVEN_VALUES = 10
#: Radians of latitude in which the nearest cell is looked for first.
FIRST_WIDTH = 0.01
#: A date's text that is no real date has no neighbours in time.
FAR = 1_000_000


def _blocks(cells: DataFrame) -> DataFrame:
    """Per row the blocks that its ``geohash`` lies in: ``level`` 0 is the cell, each next one twice as wide."""
    levels = F.explode(F.sequence(F.lit(0), F.lit(max(axis_bits(PRECISION)))))
    spread = cells.withColumns({"_x": cell_column("geohash", PRECISION), "_y": cell_row("geohash", PRECISION)}).withColumn("level", levels)
    at = lambda c: F.call_function("shiftright", F.col(c), F.col("level"))
    return spread.withColumn("block", at("_x") * 4096 + at("_y")).drop("_x", "_y")


def estimate_from_others(observed: DataFrame, cells: DataFrame) -> DataFrame:
    """An estimate for each of ``cells`` (``geohash``) and each date with any value: ``geohash, wthr_date, estimated_C``.

    ``observed`` has one finite ``value`` per ``geohash`` and ``wthr_date``.  Estimates use no
    value of the cell itself, on any date; without a value elsewhere they are null.
    """
    dates = observed.select("wthr_date").distinct().withColumn("number", F.unix_date(F.try_to_date("wthr_date", "yyyy-MM-dd"))).toPandas()
    dates = dates.sort_values(["number", "wthr_date"], ignore_index=True)
    unreal = dates["number"].isna()
    numbers = np.where(unreal, FAR * (1 + unreal.cumsum()), dates["number"].fillna(0)).astype(np.int64)
    low, high = np.searchsorted(numbers, numbers - DAYS), np.searchsorted(numbers, numbers + DAYS, side="right")
    texts = dates["wthr_date"].to_numpy()
    places = observed.sparkSession.createDataFrame([(text, i) for i, text in enumerate(texts)], "wthr_date string, at int")

    sums = _blocks(observed).groupBy("level", "block", "wthr_date").agg(F.sum("value").alias("total"), F.count("*").cast("double").alias("n"))
    # A block's series has one entry per date.
    series = sums.join(F.broadcast(places), "wthr_date").groupBy("level", "block").agg(F.collect_list("at").alias("dates"), F.collect_list("total").alias("totals"), F.collect_list("n").alias("ns"))
    wanted = _blocks(cells.select("geohash").distinct()).join(checkpoint(series), ["level", "block"])

    def estimate(cell: pd.DataFrame) -> pd.DataFrame:
        table = {}
        for row in cell.itertuples():
            both = np.zeros((2, len(texts)))
            both[:, row.dates] = row.totals, row.ns
            table[row.level] = both
        own = table.pop(0, np.zeros((2, len(texts))))
        total, n = (table[max(table)] - own).sum(axis=1)
        if n < 0.5:
            return pd.DataFrame({"geohash": cell["geohash"].iloc[0], "wthr_date": texts, "estimated_C": None})
        found = np.full(len(texts), total / n)
        for level in sorted(table, reverse=True):
            upto = np.concatenate([np.zeros((2, 1)), np.cumsum(table[level] - own, axis=1)], axis=1)
            total, n = upto[:, high] - upto[:, low]
            found = (total + EVEN_VALUES * found) / (n + EVEN_VALUES)
        return pd.DataFrame({"geohash": cell["geohash"].iloc[0], "wthr_date": texts, "estimated_C": found})

    return wanted.groupBy("geohash").applyInPandas(estimate, "geohash string, wthr_date string, estimated_C double")


def nearest_value(observed: DataFrame) -> DataFrame:
    """Per ``geohash`` and ``wthr_date`` the value of the nearest other cell on that date, as ``nearest_C``.

    A date has at most one value per cell of the grid.  Cells are compared with those of a belt of latitude
    around them, and with those of a wider one only if there is none so near.
    """
    b = cell_bounds("geohash", PRECISION)
    points = observed.select("geohash", "wthr_date", "value", F.radians(b["lat_center"]).alias("lat"), F.radians(b["lng_center"]).alias("lng"))

    def nearest(day: pd.DataFrame) -> pd.DataFrame:
        day = day.sort_values("geohash", ignore_index=True)
        lat, lng = day["lat"].to_numpy(), day["lng"].to_numpy()
        at = np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], axis=1)
        best, left, width = np.zeros(len(day), dtype=int), np.argsort(lat, kind="stable"), FIRST_WIDTH
        by_lat, lats = left, lat[left]
        while len(left) and len(day) > 1:
            open_ones = []
            for block in np.array_split(left, len(left) // 500 + 1):
                # No cell outside this belt is nearer than ``width``.
                ends = np.searchsorted(lats, [lat[block[0]] - width, lat[block[-1]] + width])
                belt = np.sort(by_lat[ends[0] : ends[1]])
                alike = at[block] @ at[belt].T
                alike[np.arange(len(block)), np.searchsorted(belt, block)] = -2
                best[block] = belt[alike.argmax(axis=1)]
                sure = alike.max(axis=1) > np.cos(width) if width < np.pi else np.ones(len(block), dtype=bool)
                open_ones.append(block[~sure])
            left, width = np.concatenate(open_ones), min(width * 4, np.pi)
        values = day["value"].to_numpy()[best] if len(day) > 1 else None
        return pd.DataFrame({"geohash": day["geohash"], "wthr_date": day["wthr_date"], "nearest_C": values})

    return points.groupBy("wthr_date").applyInPandas(nearest, "geohash string, wthr_date string, nearest_C double")
