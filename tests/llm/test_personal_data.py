"""Settled spans against plain regular expressions, and what the classifier adds.

All personal data here is made up for the test.
"""

import re

from geoenrich.llm.personal_data import find_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    number = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        twice = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
        return 14 <= len(number) <= 19 and sum(d - 9 * (d > 9) for d in twice) % 10 == 0
    return kind == "email" or 10 <= len(number) <= 15


def expected(text):
    order = list(PLAIN)
    found = [(m.start(), order.index(k), m.end(), k) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(k, m[0])]
    return [(k, a, b) for a, _, b, k in sorted(found)]


TEXTS = [
    "😀 write to ann.b+c@mail.example.com_x@y.org, or ip 10.0.0.255 and 1.2.3.4.5.6.7.8, not 300.1.1.1",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 and 4111111111111111 é 378282246310005",
    "+1 (162) 555-6820 ndnd +43 1 5550100. +1 (( no +123456789012345678",
    'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" thhantou',
    "a@b a@b.c.d. @x.y .@x.y 0001.002.3.0255 12", "", None, "x" * 60_000 + "@" + "a." * 5_000 + "b", "1 " * 30_000, "7" * 40_000,
    " ".join(f"u{i}@example.org" for i in range(3_000)),
]


def test_settled_spans_and_tokens(spark):
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, spans string")
    rows = {r.doc_id: r.spans for r in find_personal_data(documents).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert [(s.kind, s.start, s.end) for s in rows[i] if s.base] == expected(text), i
    assert [(s.kind, s.start, s.end) for s in rows[3] if not s.base] == [("secret", 9, 49)]


def test_failed_checksums_are_no_cards_by_their_format(spark):
    numbers = [f"{4000_0000_0000_0000 + 7 * i}" for i in range(300)]
    documents = spark.createDataFrame([(i, f"order {n} was sent") for i, n in enumerate(numbers)], "doc_id long, text string")
    for row in find_personal_data(documents).collect():
        assert [s.kind for s in row.spans] == ["card"] * valid("card", numbers[row.doc_id])


def test_nothing_to_find(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    assert find_personal_data(spark.createDataFrame([(None, "plain words")], "doc_id long, text string")).first().spans == []
