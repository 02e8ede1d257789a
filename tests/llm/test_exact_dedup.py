"""Exact copies against a plain dictionary, with batches added one after the other."""

import hashlib
import uuid

import pytest

from geoenrich.llm import exact_dedup, queries

SCHEMA = "doc_id long, text string, digest string"


@pytest.fixture
def index(spark):
    table = f"digests_{uuid.uuid4().hex}"
    exact_dedup.create_index(spark, table, buckets=4)
    yield table
    spark.sql(f"DROP TABLE {table}")


def copies(spark, index, rows):
    digests = exact_dedup.text_digests(spark.createDataFrame(rows, SCHEMA))
    exact_dedup.add_to_index(digests, index, 4)
    found = exact_dedup.find_copies(digests, index).collect()
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.kept, bytes(r.digest).hex()) for r in found), key=repr)


def expected(rows, kept_before=()):
    keep, size = dict(kept_before), {}
    for doc_id, text, _ in rows:
        size[text or ""] = size.get(text or "", 0) + 1
    for text in size:
        ids = [r[0] for r in rows if (r[1] or "") == text and r[0] is not None]
        keep.setdefault(text, max(ids, default=None))
    return sorted(
        ((i, keep[t or ""], size[t or ""], i == keep[t or ""], hashlib.sha256((t or "").encode()).hexdigest()) for i, t, _ in rows), key=repr
    )


def test_copies_within_a_batch(spark, index):
    texts = ["a", "a ", "A", None, "", "é" * 50_000, "é", "a\n"]
    rows = [(i, texts[i % 7 % len(texts)], "x") for i in range(40)] + [(3, "a", None), (3, "a", None), (None, "alone", None), (None, "a", None)]
    assert copies(spark, index, rows) == expected(rows)


def test_a_later_batch_meets_the_index(spark, index):
    first = [(10, "a", None), (11, "b", None), (12, "a", None)]
    later = [(20, "a", None), (21, "c", None), (22, "c", None)]
    copies(spark, index, first)
    assert copies(spark, index, later) == expected(later, {"a": 12, "b": 11})
    assert copies(spark, index, later) == expected(later, {"a": 12, "b": 11})
    assert spark.table(index).count() == 3


def test_empty_table(spark, index):
    assert copies(spark, index, []) == []


def test_query_keeps_the_newest_of_equal_texts(spark, tmp_path):
    rows = [(i, f"text {i % 9}" if i % 5 else "common", "x") for i in range(200)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.exact_copies(spark, str(tmp_path))
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, got.collect()), key=repr) == expected(rows)
