"""Language, quality and toxicity on small made-up tables, odd rows included."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoenrich.llm import language_id, quality_classifier, toxicity

ODD = [None, "", " \n ", "123 !?", "x" * 300_000, "é"]
WORDS = {"en": ["the", "water", "thing", "with", "other"], "de": ["der", "wasser", "nicht", "schön", "auch"]}


def table(spark, texts, labels):
    rows = [(i if i else None, t, y, 0.5) for i, (t, y) in enumerate(zip(texts, labels))]
    return spark.createDataFrame(rows, f"doc_id long, text string, {'lang string' if isinstance(labels[0], str) else 'label int'}, score double")


def test_language(spark):
    rng = random.Random(1)
    langs = [rng.choice(["en", "de"]) for _ in range(80)]
    texts = [" ".join(rng.choices(WORDS[k], k=12)) for k in langs]
    documents = table(spark, texts + ODD, langs + [None] * len(ODD))
    trees = language_id.train(documents, F.col("doc_id") % 2 == 0)
    rows = {r.doc_id or 0: r for r in language_id.identify_language(documents, trees).collect()}
    assert [rows[i].lang_pred for i in range(80)] == langs
    assert [rows[80 + i].lang_pred for i in range(4)] == ["und"] * 4
    assert len(rows) == len(texts) + len(ODD) and all(0 <= r.score <= 1 for r in rows.values())
    nothing = language_id.train(documents.limit(0), F.lit(True))
    assert {r.lang_pred for r in language_id.identify_language(documents, nothing).collect()} == {"und"}


def test_long_texts_are_summed_in_pieces(monkeypatch):
    rng = np.random.default_rng(6)
    n = 4000
    trees = language_id.ContextTrees(["a", "b"], rng.integers(0, 2, n), rng.integers(0, 30, n) * 155**3 + rng.integers(0, 155**2, n), np.ones(n, int), 500)
    data, offsets = rng.integers(97, 123, 1000).astype(np.uint8), np.array([0, 0, 10, 450, 1000])
    whole = trees.code_lengths(data, offsets)
    monkeypatch.setattr(language_id, "SUMMED", 7)
    assert trees.code_lengths(data, offsets) == pytest.approx(whole)


def test_quality(spark):
    rng = random.Random(2)
    labels = [rng.randrange(2) for _ in range(120)]
    texts = [" ".join(w if y else f"{w}###" for w in rng.choices(WORDS["en"], k=rng.randrange(20, 300))) for y in labels]
    documents = table(spark, texts + ODD, labels + [1] * len(ODD))
    model = quality_classifier.train(documents.where("doc_id < 80").select("text", "label"), steps=150)
    rows = {r.doc_id or 0: r.score for r in quality_classifier.score_quality(documents, model).collect()}
    assert [int(rows[i] >= 0.3) for i in range(80, 120)] == labels[80:]
    assert len(rows) == len(texts) + len(ODD) and all(0 <= s <= 1 for s in rows.values())
    assert quality_classifier.train(documents.where("label = 1").select("text", "label")) is None


def test_attention_gradients():
    rng = np.random.default_rng(3)
    x, first, label = rng.normal(size=(9, quality_classifier.FEATURES)), np.array([0, 2, 3, 9]), np.array([1, 0, 1])
    shapes = {"encode": (x.shape[1], 4), "encode_0": (4,), "value": (4, 4), "gate": (4, 4), "attend": (4,), "score": (4,), "score_0": (1,)}
    model = quality_classifier.AttentionModel({k: rng.normal(size=s) / 3 for k, s in shapes.items()} | {"mean": np.zeros(x.shape[1]), "scale": np.ones(x.shape[1])})

    def loss():
        p = model.forward(x, first)[0]
        return -np.mean(label * np.log(p) + (1 - label) * np.log(1 - p))

    for name, gradient in model.gradients(x, first, label).items():
        weight = model.weights[name].reshape(-1)
        base = loss()
        weight[0] += 1e-6
        assert (loss() - base) / 1e-6 == pytest.approx(gradient.reshape(-1)[0], abs=1e-4), name
        weight[0] -= 1e-6


def test_toxicity(spark):
    rng = random.Random(4)
    labels = [int(rng.random() < 0.3) for _ in range(200)]
    # Made-up insults stand for toxic words.
    draw = lambda n: [w + str(rng.randrange(40)) for w in rng.choices(WORDS["en"], k=n)]
    texts = [" ".join(draw(60) + ["blorg", "snarf"] * y + draw(20)) for y in labels]
    documents = table(spark, texts + ODD, labels + [0] * len(ODD))
    model = toxicity.train(documents.where("doc_id < 150").select("text", "label"))
    rows = {r.doc_id or 0: r for r in toxicity.score_toxicity(documents, model).collect()}
    assert [int(rows[i].score >= 0.7) for i in range(150, 200)] == labels[150:]
    assert all(not rows[200 + i].segments and rows[200 + i].score < 0.5 for i in range(len(ODD)))
    assert not len(toxicity.train(documents.where("label = 0").select("text", "label")).tokens)


def test_maximal_segments():
    """The best segment of all, then the best in what is left of it on either side, and so on."""
    rng = random.Random(5)

    def best(scores, low, high):
        sums = [(sum(scores[a:b]), a - b, -a, b) for a in range(low, high) for b in range(a + 1, high + 1)]
        if not sums or max(sums)[0] <= 0:
            return []
        total, _, a, b = max(sums)
        return [*best(scores, low, -a), (-a, b - 1, total), *best(scores, b, high)]

    for _ in range(200):
        scores = [rng.choice([-0.5, -0.5, -0.5, -1.9, 1.37, 0.71, 2.11]) + 0.0 for _ in range(rng.randrange(14))]
        at = np.array([i for i, s in enumerate(scores) if s != -0.5], dtype=int)
        found = toxicity.maximal_segments(at, np.array([scores[i] for i in at]), 0.5)
        wanted = best(scores, 0, len(scores))
        assert [(a, b) for a, b, _ in found] == [(a, b) for a, b, _ in wanted]
        assert [s for *_, s in found] == pytest.approx([s for *_, s in wanted])


def test_the_segment_scan_is_linear():
    """Spread-out hits that never merge; looking back over all earlier ones would take minutes."""
    at = np.arange(0, 6_000_000, 20)
    began = time.process_time()
    assert len(toxicity.maximal_segments(at, np.full(len(at), 0.5), 0.05)) == len(at)
    assert time.process_time() - began < 30
