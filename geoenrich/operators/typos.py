"""Finds the known text that a misspelled one stands for, by an exact join on edit distance.

Each known text is cut into five parts.  One edit spoils at most one of them, so within two edits
any three parts have one that the typed text still holds, at most two characters away
from its place.  The three parts that are rarest among the known texts are looked up, so a common ending, such as a large city,
brings no candidates.  Only candidates are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoenrich.functions.text import nfc
from geoenrich.sources.workspace import checkpoint

EDITS = 2
PARTS = 5


def spelling(text: Column | str) -> Column:
    """What is compared of a text: composed Unicode, lower case, without spaces, tabs and line breaks."""
    return F.regexp_replace(F.lower(nfc(text)), r"[ \t\r\n]", "")


def _part_starts(length: Column) -> list[Column]:
    return [F.floor(length * i / PARTS).cast("int") for i in range(PARTS + 1)]


def closest_spelling(typed: DataFrame, known: DataFrame) -> DataFrame:
    """Per distinct ``typed`` text the known one within two edits: ``typed, known, distance``.

    ``typed`` and ``known`` have one text column each, of these names.  The smallest distance counts, ties go to the first
    known text in code point order.  Without any, ``known`` and ``distance`` are null.
    """
    asked = checkpoint(typed.where("typed IS NOT NULL").distinct().withColumn("t", spelling("typed")))
    # Texts with the same spelling differ in no distance, so the first stands for all.
    texts = known.where("known IS NOT NULL").groupBy(spelling("known").alias("k")).agg(F.min("known").alias("known"))
    texts = checkpoint(texts)

    length = F.length("k")
    starts = _part_starts(length)
    cut = [F.struct(F.lit(i).alias("part"), F.substring("k", starts[i] + 1, starts[i + 1] - starts[i]).alias("piece")) for i in range(PARTS)]
    pieces = texts.select("k", length.alias("size"), F.explode(F.array(*cut)).alias("p")).select("k", "size", "p.*")
    frequent = pieces.groupBy("size", "part", "piece").agg(F.count("*").alias("n"))
    rare = F.row_number().over(Window.partitionBy("k").orderBy("n", "part")) <= EDITS + 1
    index = pieces.join(frequent.hint("merge"), ["size", "part", "piece"]).withColumn("rare", rare).where("rare").drop("rare", "n")

    # Where a part may lie in the typed text, for each length of a known text.
    shifts = F.array(*(F.lit(d) for d in range(-EDITS, EDITS + 1)))
    sizes = asked.select("t").distinct().select("t", F.explode(F.transform(shifts, lambda d: F.length("t") + d)).alias("size")).where("size >= 0")
    bounds = _part_starts(F.col("size"))
    spots = F.array(*(F.struct(F.lit(i).alias("part"), bounds[i].alias("at"), (bounds[i + 1] - bounds[i]).alias("n")) for i in range(PARTS)))
    spots = sizes.select("t", "size", F.explode(spots).alias("s")).select("t", "size", "s.*", F.explode(shifts).alias("shift"))
    at = F.col("at") + F.col("shift")
    spots = spots.where((at >= 0) & (at + F.col("n") <= F.length("t")))
    probes = spots.select("t", "size", "part", F.substring("t", at + 1, F.col("n")).alias("piece"))

    # A text has about a hundred such spots, which the planner's estimate leaves out: it would broadcast them.
    pairs = probes.join(index.hint("merge"), ["size", "part", "piece"]).select("t", "k").distinct()
    near = pairs.withColumn("distance", F.levenshtein("t", "k", EDITS)).where("distance >= 0").join(texts, "k")
    best = near.groupBy("t").agg(F.min(F.struct("distance", "known")).alias("best"))
    return asked.join(best, "t", "left").select("typed", "best.known", "best.distance")


def match_answers(typed: DataFrame, answers: DataFrame) -> DataFrame:
    """The geocoder's answer for each distinct, possibly misspelled ``typed`` address: ``typed, known_query, distance, lat, lng``.

    ``answers`` has one row per ``query`` with its point; answers without a point don't count.
    """
    usable = checkpoint(answers.where("lat IS NOT NULL AND lng IS NOT NULL").select("query", "lat", "lng"))
    found = closest_spelling(typed, usable.select(F.col("query").alias("known")))
    joined = found.join(usable, F.col("known") == F.col("query"), "left")
    return joined.select("typed", F.col("known").alias("known_query"), "distance", "lat", "lng")
