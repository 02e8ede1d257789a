"""Near-duplicate documents by SimHash and a binary trie self-join.

A document's 64-bit fingerprint holds, bit by bit, the majority of its shingles'
hashes.  Fingerprints within a few differing bits are linked, and linked documents form
groups.

Equal fingerprints are joined first, so thousands of exact copies cost one entry.  To
spread the search, each fingerprint goes to one subtree per choice of a 16-bit block and a
12-bit block of the rest: with at most 3 differing bits, at least one such choice agrees
fully.  Inside a subtree the fingerprints are a binary trie that is joined with itself:
node pairs descend together, add up their differing bits, and are dropped once these
exceed the budget or when both sides are linked already.  Only the links of a spanning forest
leave the task, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.llm.textbuffers import LOWER, NON_SPACE, by_bytes, keyed_schema, text_buffer, word_spans
from geoenrich.operators.components import connected_components
from geoenrich.sources.workspace import checkpoint

BITS = 64
#: The blocks of the search allow for this many differing bits.
MOST_BITS = 3
FRONTIER = 1 << 18


def text_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """The SimHash of each text over the XXH64 hashes (seed 42) of its word shingles."""
    from xxhash import xxh64_intdigest

    data, offsets = text_buffer(texts)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, NON_SPACE)
    sizes = ends - starts
    at = np.cumsum(sizes + 1) - sizes - 1
    joined = np.full(int((sizes + 1).sum()), 0x20, dtype=np.uint8)
    joined[np.arange(int(sizes.sum())) + np.repeat(np.arange(len(sizes)), sizes)] = data[NON_SPACE[data]]

    words = np.diff(first)
    count = np.where(words > 0, np.maximum(words - shingle_words + 1, 1), 0)
    text = np.repeat(np.arange(len(words)), count)
    low = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + first[text]
    high = np.minimum(low + shingle_words, first[text + 1]) - 1
    buffer = joined.tobytes()
    hashes = np.fromiter(
        (xxh64_intdigest(buffer[a:b], 42) for a, b in zip(at[low].tolist(), (at[high] + sizes[high]).tolist(), strict=True)),
        dtype="<u8", count=len(low),
    )
    out = np.zeros(len(words), dtype=np.uint64)
    some = np.flatnonzero(count)
    if len(some):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ends = np.cumsum(count)[some]
        ones = np.stack([bits[a:b].sum(axis=0, dtype=np.int64) for a, b in zip(ends - count[some], ends, strict=True)])
        out[some] = np.packbits(2 * ones > count[some][:, None], axis=1, bitorder="little").view("<u8").ravel()
    return out


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Per document ``doc_id`` and ``fingerprint`` (a long).

    Words end at ASCII white space, and A-Z are lower-cased.  A text of fewer words than a shingle
    is one shingle; null texts and those without words get fingerprint 0.
    """

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", 1 << 20):
            prints = text_fingerprints(batch.column("text"), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints)], names=["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(hash_texts, keyed_schema(documents, "fingerprint long"))


def subtree_keys(fingerprint: str) -> Column:
    """The 16 subtrees in which a fingerprint is searched, each named by the bits that must agree."""
    keys = []
    for i in range(4):
        turned = F.col(fingerprint) if i == 0 else F.shiftleft(fingerprint, 16 * i).bitwiseOR(F.shiftrightunsigned(fingerprint, 64 - 16 * i))
        for j in range(4):
            block = F.shiftrightunsigned(turned, 48)
            rest = F.shiftrightunsigned(turned, 36 - 12 * j).bitwiseAND(F.lit(0xFFF).cast("long"))
            keys.append(F.shiftleft(F.shiftleft(F.lit(4 * i + j).cast("long"), 16).bitwiseOR(block), 12).bitwiseOR(rest))
    return F.array(*keys)


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of a[i] and b[i]; every member's label is its set's smallest member."""
    while True:
        x, y = label[a], label[b]
        differ = x != y
        if not differ.any():
            return label
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]


def trie_self_join(prints: np.ndarray, groups: np.ndarray, budget: int) -> np.ndarray:
    """Label each fingerprint with the first one that it is linked to, within its group.

    ``prints`` (unsigned, different within a group) are sorted in each group, and
    ``groups`` holds where each group starts, and the end.
    """
    n = len(prints)
    label = np.arange(n)
    ones: dict[int, np.ndarray] = {}
    low, high = groups[:-1], groups[1:]
    some = high - low > 1
    zero = np.zeros(int(some.sum()), dtype=np.int64)
    # A frontier: the next bit, the two nodes of each pair as ranges, and the bits that differ so far.
    stack = [(BITS - 1, np.stack([low[some], high[some], low[some], high[some], zero]))]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, half:]), (bit, pairs[:, :half])]
            continue
        # Pairs whose members are all linked to each other have nothing to add.
        change = np.cumsum(np.append(False, label[1:] != label[:-1]))
        a, a_end, b, b_end, differ = pairs
        linked = (change[a] == change[a_end - 1]) & (change[b] == change[b_end - 1]) & (label[a] == label[b])
        a, a_end, b, b_end, differ = pairs = pairs[:, ~linked]
        if not pairs.shape[1]:
            continue
        near = differ + bit + 1 <= budget
        if near.any():
            for start, end in ((a[near], a_end[near]), (b[near], b_end[near])):
                size = end - start
                member = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size) + np.repeat(start, size)
                label = _merge(label, np.repeat(a[near], size), member)
            a, a_end, b, b_end, differ = pairs = pairs[:, ~near]
            if not pairs.shape[1]:
                continue
        if bit not in ones:
            ones[bit] = np.append(0, np.cumsum((prints >> np.uint64(bit)) & np.uint64(1))).astype(np.int64)
        a_mid = a_end - (ones[bit][a_end] - ones[bit][a])
        b_mid = b_end - (ones[bit][b_end] - ones[bit][b])
        same = a == b
        children = np.concatenate([
            np.stack([a, a_mid, b_mid, b_end, differ + 1]),
            np.stack([a_mid, a_end, b, b_mid, differ + 1])[:, ~same],
            np.stack([a, a_mid, b, b_mid, differ]),
            np.stack([a_mid, a_end, b_mid, b_end, differ]),
        ], axis=1)
        a, a_end, b, b_end, differ = children
        alive = (a < a_end) & (b < b_end) & (differ <= budget) & ((a != b) | (a_end - a > 1))
        stack.append((bit - 1, children[:, alive]))
    return label


def linked_fingerprints(distinct: DataFrame, budget: int) -> DataFrame:
    """Links ``(src, dst)`` that connect all fingerprints within ``budget`` differing bits."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)]
        for batch in batches:
            key, prints = (np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns, strict=True))
            # The last subtree may go on in the next batch.
            cut = int(np.searchsorted(key, key[-1])) if len(key) else 0
            held = [key[cut:], prints[cut:]]
            yield link(key[:cut], prints[:cut])
        yield link(*held)

    def link(key: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        groups = np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else [], len(key)).astype(np.int64)
        size = np.diff(groups)
        keep = np.repeat(size > 1, size)
        prints = prints[keep]
        groups = np.append(0, np.cumsum(size[size > 1]))
        order = np.lexsort((prints.view(np.uint64), np.repeat(np.arange(len(groups) - 1), np.diff(groups))))
        prints = prints[order]
        label = trie_self_join(prints.view(np.uint64), groups, budget)
        linked = label != np.arange(len(label))
        return pa.RecordBatch.from_arrays([pa.array(prints[label[linked]]), pa.array(prints[linked])], names=["src", "dst"])

    keyed = distinct.select(F.explode(subtree_keys("fingerprint")).alias("subtree"), "fingerprint")
    return keyed.repartition("subtree").sortWithinPartitions("subtree").mapInArrow(join, "src long, dst long").distinct()


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, budget: int = MOST_BITS) -> DataFrame:
    """Per document ``doc_id, fingerprint, component_id``.

    Documents are linked if their fingerprints differ in at most ``budget`` bits (up to
    3); ``component_id`` is the smallest ``doc_id`` that links lead to, itself included.
    Texts without words are linked like any other.  Rows without a ``doc_id`` link others
    too and are named by their group's smallest id, null if there is none; repeated
    rows stay repeated.
    """
    if not 0 <= budget <= MOST_BITS:
        raise ValueError(f"budget must be 0 to {MOST_BITS}")
    prints = checkpoint(fingerprints(documents, shingle_words))
    distinct = checkpoint(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    links = checkpoint(linked_fingerprints(distinct.select("fingerprint"), budget))
    nodes = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    groups = connected_components(nodes, links).withColumnRenamed("node", "fingerprint")
    groups = groups.join(distinct, "fingerprint")
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    linked = groups.join(least, "component").select("fingerprint", "component_id")
    alone = distinct.join(linked, "fingerprint", "left_anti").select("fingerprint", F.col("least").alias("component_id"))
    return prints.join(checkpoint(linked.union(alone)), "fingerprint").select("doc_id", "fingerprint", "component_id")
