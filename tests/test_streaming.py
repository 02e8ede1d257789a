"""Streaming jobs over a folder that receives files in several batches, with a restart between."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from geoenrich.plans import enrichment as E
from geoenrich.sources.readers import WEATHER_SCHEMA


def _split_weather(spark, tables, folder, parts=3):
    w = E.weather(spark, tables).withColumn("_part", F.pmod(F.xxhash64("lng", "lat", "wthr_date"), F.lit(parts)))
    for i in range(parts):
        w.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"batch{i}"))
    return [os.path.join(folder, f"batch{i}") for i in range(parts)]


def _stage(src_dirs, dest, upto):
    os.makedirs(dest, exist_ok=True)
    for i, d in enumerate(src_dirs[:upto]):
        for name in os.listdir(d):
            if name.endswith(".parquet") and not os.path.exists(os.path.join(dest, f"{i}-{name}")):
                os.link(os.path.join(d, name), os.path.join(dest, f"{i}-{name}"))


def test_weather_schema_is_not_mutated():
    assert [f.name for f in WEATHER_SCHEMA.fields][-1] == "day"
