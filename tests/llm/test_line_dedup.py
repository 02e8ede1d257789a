"""Removed lines against a comparison of every line with all earlier ones."""

import random
import re

from geoenrich.llm.line_dedup import add_prefix, may_have_match, remove_repeated_lines, split_lines


def shingles(line):
    words = [word for word in re.split(r"[ \t\v\f\r]+", line) if word]
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def expected(documents):
    seen, same, out = [], set(), {}
    for doc, text in sorted(documents, key=lambda d: d[0]):
        kept = []
        for line in (text or "").split("\n"):
            tokens = shingles(line)
            similar = tokens and any(5 * len(tokens & t) >= 4 * len(tokens | t) for t in seen)
            if not line.strip(" \t\v\f\r") or not (line in same or similar):
                kept.append(line)
            same.add(line)
            if tokens:
                seen.append(tokens)
        out[doc] = None if text is None else "\n".join(kept)
    return out


def test_same_as_comparing_all_lines(spark):
    rng = random.Random(4)
    draw = lambda n: [rng.choice("abcdefgh") + str(rng.randrange(40)) for _ in range(n)]
    lines = [" ".join(draw(rng.randrange(1, 90))) for _ in range(30)]
    for line in list(lines):
        for _ in range(5):
            words = line.split(" ")
            words[rng.randrange(len(words))] = "x"
            lines.append(" ".join(words if rng.random() < 0.7 else words[: len(words) * 9 // 10]))
    documents = [(i, "\n".join(rng.choice([*lines, "", "a b", "  "]) for _ in range(rng.randrange(7)))) for i in range(60)]
    documents += [(100, None), (101, ""), (102, "q r s t u " * 8_000), (103, "q r s t u " * 8_000), (104, "é " * 9)]
    rows = remove_repeated_lines(spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, removed int")).collect()
    assert {r.doc_id: r.text for r in rows} == expected(documents)
    assert len(rows) == len(documents) and all(r.removed == 1 for r in rows)


def test_short_lines_and_words_parted_by_tabs_or_not_at_all(spark):
    short, tabs, unparted = "Read more", "\t".join("abcdefghijklmnopqrst"), "今天天气很好，我们去公园散步。"
    first = "\n".join([short, "", tabs, unparted, " \t"])
    later = "\n".join([unparted, "", "Read  more", tabs + "\tu", short, " \t", "new"])
    rows = remove_repeated_lines(spark.createDataFrame([(1, first), (2, later)], "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.lines_removed) for r in rows} == {1: (first, 0), 2: ("\nRead  more\n \t\nnew", 3)}


def test_a_common_phrase_alone_makes_no_candidates(spark):
    rng = random.Random(5)
    # Made up: 200 lines with one phrase in common, and a near copy of the first.
    lines = [" ".join(["all in one same phrase", *(f"w{rng.randrange(10**6)}" for _ in range(40))]) for _ in range(200)]
    documents = spark.createDataFrame(list(enumerate([*lines, lines[0] + " more"])), "doc_id long, text string")
    prefixes = add_prefix(split_lines(documents))
    found = {r.doc_id for r in prefixes.where(may_have_match(prefixes)(prefixes["key"])).select("doc_id").collect()}
    assert {0, 200} <= found and len(found) < 10


def test_similar_lines_of_few_or_repeated_runs(spark):
    # Made up: lines of one to six runs of five words, and lines whose runs all begin with few different words.
    lines = [" ".join(f"{n}{c}" for c in "abcdefghij"[: n + 4]) for n in range(1, 7)]
    lines += ["x y " * 9 + "z", "x x x y " * 12, "x " * 30]
    documents = [(i, line) for i, line in enumerate([*lines, *(line + " " for line in lines), lines[5] + " k", "x " * 31])]
    rows = remove_repeated_lines(spark.createDataFrame(documents, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == expected(documents)


def test_rows_without_or_with_equal_ids(spark):
    line = "one two three four five six"
    rows = remove_repeated_lines(spark.createDataFrame([(None, line), (1, line), (1, line), (2, f"x\n{line}")], "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text) for r in rows.collect()) == [(0, line), (1, ""), (1, ""), (2, "x")]


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
