"""Quality rules with thresholds that adapt to each language and source.

Texts are measured (symbols, word length, repeated lines and word runs).  Mergeable KLL
quantile sketches of each measure are built per language and source, and a text is
dropped where a measure lies far outside its group's middle half.  The fewer texts a group
has, the more its quartiles are drawn towards those of its language, and these towards
those of all texts.  There every source has a say that its size raises only up to a bound.

Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.sources.workspace import checkpoint

SPACE = r"[\x20\x09-\x0D]+"
RUN = 8
#: For each adaptive measure: the least spread that counts as normal, and how many spreads from the quartiles are too far.
MEASURES = {
    "mark_share": (0.015, 5.0),
    "capital_share": (0.03, 5.0),
    "word_length": (1.0, 5.0),
    "repeat_share": (0.05, 5.0),
    "dup_line_share": (0.08, 5.0),
}
#: A group of so many texts counts as much as what it is blended with.
EVEN_GROUP = 200
#: With how many evenly spaced values a source takes part in its language's quartiles at most.
POINTS = 20


def repeated_run_words(ordered: str) -> Column:
    """Words that lie in runs found twice or more; ``ordered`` holds the sorted pairs of a run's hash and place."""
    twin = lambda pair, i: (pair["h"] == F.get(ordered, i - 1)["h"]) | (pair["h"] == F.get(ordered, i + 1)["h"])
    marked = F.filter(ordered, lambda pair, i: F.coalesce(twin(pair, i), F.lit(False)))
    places = F.sort_array(F.transform(marked, lambda pair: pair["at"]))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-RUN).alias("last"))
    covered = F.aggregate(
        places, start,
        lambda a, at: F.struct((a["n"] + F.least(F.lit(RUN), at - a["last"])).alias("n"), at.alias("last")),
        lambda a: a["n"],
    )
    return F.coalesce(covered, F.lit(0).cast("long"))


def measure_texts(documents: DataFrame) -> DataFrame:
    """Per document its id, language and source with the counts that the rules use.

    Words end at ASCII white space.  ``n_repeat_words`` counts words in runs of eight
    that occur twice or more in the text; runs are told apart by 64-bit hashes.
    """
    text = F.coalesce("text", F.lit(""))
    cut = documents.select(
        "doc_id", "lang", "source", text.alias("text"), F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    hashed = cut.select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        F.regexp_count("text", F.lit(r"[^\p{L}\s]")).alias("n_marks"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    # Hashes of runs of 2, 4 and 8 words, each made of two runs of half the length.
    runs = hashed
    for half in (1, 2, 4):
        rest = F.slice("hashes", F.lit(half + 1), F.greatest(F.size("hashes") - half, F.lit(0)))
        front = F.slice("hashes", F.lit(1), F.greatest(F.size("hashes") - half, F.lit(0)))
        runs = runs.withColumn("hashes", F.zip_with(front, rest, lambda x, y: F.xxhash64(x, y)))
    pairs = F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("at")))
    repeated = F.size("hashes") > F.size(F.array_distinct("hashes"))
    ordered = runs.withColumn("ordered", F.when(repeated, F.sort_array(pairs))).drop("hashes")
    return ordered.withColumn("n_repeat_words", repeated_run_words("ordered")).drop("ordered")


def add_shares(measured: DataFrame) -> DataFrame:
    """The adaptive measures, each independent of the text's length."""
    per = lambda n, of: F.col(n) / F.greatest(F.col(of), F.lit(1))
    return measured.withColumns({
        "mark_share": per("n_marks", "word_chars"), "capital_share": per("n_capitals", "word_chars"),
        "word_length": per("word_chars", "n_words"), "repeat_share": per("n_repeat_words", "n_words"),
        "dup_line_share": per("n_dup_lines", "n_lines"),
    })


def quantile(sketch: str | Column, rank: float) -> Column:
    return F.kll_sketch_get_quantile_double(sketch, F.lit(rank))


def blend(n: str, own: Column, wider: Column) -> Column:
    """``own``, drawn towards ``wider`` the more the fewer texts (``n``) it rests on."""
    weight = F.col(n) / (F.col(n) + EVEN_GROUP)
    return weight * own + (1 - weight) * wider


def language_sketches(sketches: DataFrame) -> DataFrame:
    """Per ``lang`` its number of texts ``n_wide`` and a sketch of each measure over its sources.

    A source takes part with 1 to ``POINTS`` evenly spaced values, more for more texts, so
    that one very large source doesn't set its language's quartiles alone.
    """
    points = F.ceil(POINTS * F.col("n") / (F.col("n") + EVEN_GROUP)).cast("int")
    ranks = F.array(*(F.lit((i + 0.5) / POINTS) for i in range(POINTS)))
    values = sketches.select("lang", "n", points.alias("points"), *(F.kll_sketch_get_quantile_double(m, ranks).alias(m) for m in MEASURES))
    values = values.select("*", F.explode(F.sequence(F.lit(0), F.col("points") - 1)).alias("i"))
    at = F.floor((F.col("i") + 0.5) * POINTS / F.col("points")).cast("int")
    return values.groupBy("lang").agg(
        F.sum(F.when(F.col("i") == 0, F.col("n"))).alias("n_wide"),
        *(F.kll_sketch_agg_double(F.get(m, at)).alias(f"{m}_wide") for m in MEASURES),
    )


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """The lowest and highest normal value of each measure for each ``lang`` and ``source``.

    Texts that fail the fixed rules don't take part; without any other there are no limits.
    """
    good = measured.where(~F.col("base_failed"))
    sketches = good.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)
    )
    sketches = checkpoint(sketches)
    by_lang = checkpoint(language_sketches(sketches))
    every = by_lang.agg(*(F.kll_merge_agg_double(f"{m}_wide").alias(m) for m in MEASURES)).first()
    if sketches.isEmpty():
        return sketches.select("lang", "source", *(F.lit(None).cast("double").alias(f"{m}_{end}") for m in MEASURES for end in ("low", "high")))
    joined = sketches.join(by_lang.withColumnRenamed("lang", "of_lang"), F.col("lang").eqNullSafe(F.col("of_lang")))
    limits = []
    for name, (least, far) in MEASURES.items():
        low, high = (
            blend("n", quantile(name, q), blend("n_wide", quantile(f"{name}_wide", q), quantile(F.lit(every[name]), q)))
            for q in (0.25, 0.75)
        )
        spread = far * F.greatest(high - low, F.lit(least))
        limits += [(low - spread).alias(f"{name}_low"), (high + spread).alias(f"{name}_high")]
    return joined.select("lang", "source", *limits)


def judge_quality(documents: DataFrame) -> DataFrame:
    """Per document its counts, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of them in repeated runs.
    ``kept``: not failed, and every measure within the limits of its language and
    source.  Null texts have no words and fail.  Null languages and sources form groups of
    their own; repeated rows stay repeated; other columns are ignored.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = checkpoint(add_shares(measure_texts(documents)).withColumn("base_failed", failed))
    limits = checkpoint(adaptive_limits(measured)).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    normal = F.lit(True)
    for name in MEASURES:
        normal = normal & F.col(name).between(F.col(f"{name}_low"), F.col(f"{name}_high"))
    judged = measured.join(limits, same, "left")
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(normal, F.lit(True)))
