"""Fingerprints and groups against definitions worked out one by one."""

import random
import re

import numpy as np
import xxhash

from geoenrich.llm.simhash import near_duplicate_groups, trie_self_join


def fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, ids, budget=3):
    label = list(range(len(prints)))
    find = lambda i: i if label[i] == i else find(label[i])
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= budget:
                label[find(i)] = find(j)
    least = {}
    for i, doc in enumerate(ids):
        if doc is not None:
            least[find(i)] = min(doc, least.get(find(i), doc))
    return [least.get(find(i)) for i in range(len(prints))]


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        words = [rng.choice(["the", "Of", "é", "x1", "tion", "a,"]) + str(rng.randrange(30)) for _ in range(rng.randrange(1, 300))]
        for _ in range(rng.randrange(1, 7)):
            texts.append(rng.choice([" ", "\n ", "\t"]).join(words))
            words[rng.randrange(len(words))] = "edit"
    texts += [None, "", "  ", "one", "One", "one two", "y" * 50_000, "a b " * 20_000]
    ids = [rng.randrange(10_000) for _ in texts]
    ids[3] = ids[4] = None
    documents = spark.createDataFrame(list(zip(ids, texts, ids)), "doc_id long, text string, fingerprint long")
    rows = near_duplicate_groups(documents).collect()
    prints = [fingerprint(t) for t in texts]
    got = sorted((str(r.doc_id), r.fingerprint % 2**64, str(r.component_id)) for r in rows)
    assert got == sorted((str(i), p, str(c)) for i, p, c in zip(ids, prints, components(prints, ids)))


def test_trie_join_links_all_near_pairs():
    rng = random.Random(6)
    centres = [rng.getrandbits(64) for _ in range(6)]
    prints = sorted({c ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(5))) & (2**64 - 1) for c in centres for _ in range(60)})
    label = trie_self_join(np.array(prints, dtype=np.uint64), np.array([0, len(prints)]), 3)
    assert label.tolist() == components(prints, range(len(prints)))


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
