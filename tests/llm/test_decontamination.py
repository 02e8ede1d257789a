"""Benchmark search against a plain search of every window in every text."""

import random
import re

from geoenrich.llm.decontamination import find_benchmark_items, mark_contaminated

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(text, items, window):
    words = WORD.findall(lower(text))
    hit, found = set(), set()
    for item, passage in items:
        of = WORD.findall(lower(passage))
        for i in range(max(1, len(of) - window + 1) if of else 0):
            part = of[i : i + window]
            for at in range(len(words) - len(part) + 1):
                if words[at : at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    if item is not None:
                        found.add(str(item))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


def compare(spark, texts, items, window, **settings):
    documents = spark.createDataFrame([(i // 2, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, hits int, n_words string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = mark_contaminated(find_benchmark_items(documents, benchmark, window, **settings)).collect()
    got = sorted((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows)
    assert got == sorted((i // 2, *expected(t, items, window)) for i, t in enumerate(texts))


def test_same_as_plain_search(spark):
    rng = random.Random(3)
    draw = lambda n: " ".join(rng.choice(["a", "b", "Ä", "c3", "DD", "e", "-", ",x"]) for _ in range(n))
    items = [(rng.randrange(6), draw(rng.randrange(9))) for _ in range(14)] + [(None, "a b a b"), (9, None), (8, ""), (7, "!")]
    texts = [draw(rng.randrange(60)) for _ in range(40)] + [None, "", "a", items[3][1], "e" * 70_000 + " a b", draw(30_000)]
    compare(spark, texts, items, 4)
    compare(spark, texts, items, 4, block_bytes=60)


def test_empty_tables(spark):
    compare(spark, ["a b c"], [], 4)
    compare(spark, [], [(1, "a b c")], 4)
