"""Misspelled addresses against a comparison with every known one.  All addresses are made up for the test."""

from __future__ import annotations

import random
import re
import unicodedata

from geoenrich.operators.typos import closest_spelling, match_answers


def spelling(text):
    return re.sub("[ \t\r\n]", "", unicodedata.normalize("NFC", text).lower())


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_matches_are_those_of_all_pairs(spark):
    rng = random.Random(11)
    streets = ["Hauptstraße", "Ringweg", "Käsgasse", "Am Bach", "O", "Lindenallee"]
    known = sorted({f"{rng.choice(streets)} {rng.randrange(60)}, {rng.choice(['Wien', 'Graz', 'Übelbach'])}, AT" for _ in range(150)} | {"ab", "a", "", "abc", "Käsgasse 1, Wien, AT"})
    typed = ["", "b", "abcd", "xyz", "completely different", unicodedata.normalize("NFD", "KÄSGASSE 1,Wien, AT"), None]
    for text in known * 2:
        letters = list(text)
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(letters) + 1)
            letters[at : at + rng.randrange(2)] = rng.choice(["", "x", "1"])
        typed.append("".join(letters))
    answers = [(q, float(i), 1.0) for i, q in enumerate(known)] + [("no point", None, 1.0)]
    found = match_answers(
        spark.createDataFrame([(t,) for t in typed], "typed string"), spark.createDataFrame(answers, "query string, lat double, lng double")
    ).collect()
    expected = {}
    for text in {t for t in typed if t is not None}:
        distance, query = min((edits(spelling(text), spelling(q)), q) for q in known)
        expected[text] = (query, distance, float(known.index(query)), 1.0) if distance <= 2 else (None,) * 4
    assert {r.typed: tuple(r[1:]) for r in found} == expected and len(found) == len(expected)
    assert sum(v[0] is not None for v in expected.values()) > 100


def test_pieces_of_texts_are_never_broadcast(spark):
    texts = spark.createDataFrame([("Ringweg 1, Graz, AT",)], "typed string")
    found = closest_spelling(texts, texts.select(texts.typed.alias("known")))
    joins = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Join [" in line and "piece" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
