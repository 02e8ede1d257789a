"""Token counts, quality rules, source mixing and the corpus stages on small made-up tables."""

import os
import random
import re
from collections import Counter

import sentencepiece

from pyspark.sql import functions as F

import corpus_pipeline
from geoenrich.llm.mixing import mix_sources
from geoenrich.llm.quality_rules import MEASURES, adaptive_limits, judge_quality
from geoenrich.llm.token_counts import count_tokens

ODD = [None, "", "  ", " a b  c ", "▁ a ▁b", "a \n b", "<s> x </s>", "日本 語 😀", "z" * 20_000, "a b " * 20_000]


def test_tokens_as_the_library_counts(spark):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices(" ▁ab\n<s>é.1", k=rng.randrange(30))) for _ in range(300)]
    rows = count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), limit=9).collect()
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert len(rows) == len(texts)
    for r in rows:
        n = len(model.encode(texts[r.doc_id] or ""))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((texts[r.doc_id] or "").encode()), n, n > 9)


def test_rules_as_counted_in_plain_python(spark):
    rng = random.Random(2)
    texts = ODD + [rng.choice([" ", "\n"]).join(rng.choices(["ab", "c#", "é", "d", "|"], k=rng.randrange(60))) for _ in range(150)]
    texts += ["one two three four five six seven eight nine ten " * 3, "same line\n" * 40]
    schema = "doc_id long, text string, lang string, source string, kept int"
    rows = judge_quality(spark.createDataFrame([(i, t, None, "s", 1) for i, t in enumerate(texts)], schema)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(runs)
        again = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words)) and not (r.base_failed and r.kept)


def test_rules_where_no_text_is_good(spark):
    documents = spark.createDataFrame([(1, "too short", "en", "s"), (2, None, None, None)], "doc_id long, text string, lang string, source string")
    assert [(r.base_failed, r.kept) for r in judge_quality(documents).collect()] == [(True, False)] * 2
    assert judge_quality(documents.limit(0)).collect() == []


def test_limits_follow_the_size_of_a_group_smoothly(spark):
    sizes = {"huge": (9_000, 0.0), "b": (300, 1.0), "c": (300, 1.0), "d": (300, 1.0), "few": (199, 0.5), "more": (200, 0.5), "one": (1, 0.5)}
    rows = [("en", source, False, *[value] * len(MEASURES)) for source, (n, value) in sizes.items() for _ in range(n)]
    measured = spark.createDataFrame(rows, ["lang", "source", "base_failed", *MEASURES])
    limits = {r.source: r for r in adaptive_limits(measured).collect()}
    assert limits.keys() == sizes.keys()
    for name in MEASURES:
        for end in (f"{name}_low", f"{name}_high"):
            assert abs(limits["few"][end] - limits["more"][end]) < 0.02
        # The texts of one very large source don't outweigh three other sources.
        assert limits["one"][f"{name}_high"] > 1


def test_mix_meets_its_weights(spark):
    rows = [(i, "x" * 10, "big" if i % 4 else None, 7) for i in range(8_000)] + [(None, None, "empty", 7), (1, "", "empty", 7)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int")
    mixed = mix_sources(documents, {"big": 1.0, None: 1.0})
    count = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(count) == {"big", None} and all(abs(n - 4_000) < 300 for n in count.values())
    assert mixed.exceptAll(mix_sources(documents, {"big": 1.0, None: 1.0})).isEmpty()
    assert mix_sources(documents.limit(0)).isEmpty()


def test_rows_without_an_id_draw_by_their_text(spark):
    rows = [(None, f"text {i}", "none") for i in range(3_000)] + [(i, "same", "ids") for i in range(3_000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), {"none": 1.0, "ids": 1.0})
    sizes = {r.source: (r.rows, r.texts) for r in mixed.groupBy("source").agg(F.count("*").alias("rows"), F.count_distinct("text").alias("texts")).collect()}
    assert abs(sizes["none"][0] * 9 - sizes["ids"][0] * 4) < 2_500 and sizes["none"][1] > 800


def test_corpus_stages_take_odd_rows(spark, tmp_path):
    rows = [(i if i else None, t, None, None, 3) for i, t in enumerate(ODD + ["some good text with ten words in it, as written"] * 3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, 1, 0), (None, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("a", None), (None, "b")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, documents, str(tmp_path))
        assert kept.columns == documents.columns and 0 < kept.count() <= documents.count(), name
        assert stage(spark, documents.limit(0), str(tmp_path)).isEmpty(), name


def test_different_texts_with_one_id_are_kept_apart(spark):
    a, b, c = (" ".join(f"{letter}{i * i}" for i in range(60)) for letter in "abc")
    rows = [(1, a), (2, a), (2, b), (2, c), (3, c), (4, None), (5, ""), (None, a), (2, b)]
    kept = corpus_pipeline.keep_one_of_similar(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, a), (1, a), (2, b), (2, c), (4, None)]
