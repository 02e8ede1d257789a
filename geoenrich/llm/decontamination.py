"""Finds benchmark passages in documents: a prefix-filtered set join on word shingles.

Each benchmark item is cut into windows of 13 words.  A document that holds a window
holds all its shingles, so one shingle per window is a sufficient prefix: the rarest
one, by its count over all documents.  Where that shingle occurs, the window can start
at one place only; windows that would cross the text's bounds are dropped, and the rest
are verified word by word.

The benchmark is taken in blocks of bounded size.  A block's index is sent to every
task, and documents are read once per block without a shuffle, so a passage that many
documents share makes no task larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.llm.textbuffers import (
    ALNUM, LOWER, HashIndex, by_bytes, hash_words, keyed_schema, mix, text_buffer, word_spans,
)
from geoenrich.sources.workspace import checkpoint

SHINGLE_WORDS = 3


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, A-Z lower-cased, and per text the number of its first word."""
    data, offsets = text_buffer(texts)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, ALNUM)
    return hash_words(data, starts, ends), first


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words, whichever texts they belong to."""
    count = max(0, len(words) - length + 1)
    out = np.full(count, length, dtype=np.uint64)
    for k in range(length):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k : k + count]
    return mix(out)


def expand(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The members of many ranges, and which range each belongs to."""
    which = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[which], which


class WindowIndex:
    """The windows of one block of benchmark items."""

    def __init__(self, item_ids: list[str | None], texts: pa.Array, window: int) -> None:
        words, first = word_hashes(texts)
        sizes = np.diff(first)
        starts, item = expand(first[:-1], np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0))
        lengths = np.minimum(sizes[item], window)
        rows = np.zeros((len(starts), window), dtype=np.uint64)
        for k in range(window):
            inside = lengths > k
            rows[inside, k] = words[starts[inside] + k]
        # Windows that several items share are kept once, with the items that hold them.
        keyed = np.column_stack([lengths.astype(np.uint64), rows])
        unique, which = np.unique(keyed, axis=0, return_inverse=True) if len(keyed) else (keyed, np.zeros(0, int))
        self.lengths, self.words = unique[:, 0].astype(np.int64), unique[:, 1:]
        self.ids = sorted({i for i in item_ids if i is not None})
        place = {k: n for n, k in enumerate(self.ids)}
        number = np.array([place.get(i, -1) for i in item_ids], dtype=np.int64)
        pairs = np.unique(np.column_stack([which.ravel(), number[item]]), axis=0).astype(np.int64)
        pairs = pairs[pairs[:, 1] >= 0]
        self.item_of = pairs[:, 1]
        self.first_item = np.searchsorted(pairs[:, 0], np.arange(len(self.words) + 1))
        self.prefixes: dict[int, tuple[HashIndex, np.ndarray, np.ndarray, np.ndarray]] = {}

    def window_shingles(self) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Shingle length, place in the window, the windows that have it, and its hashes."""
        for length in range(1, SHINGLE_WORDS + 1):
            of = np.flatnonzero(np.minimum(self.lengths, SHINGLE_WORDS) == length)
            for place in range(self.words.shape[1] - length + 1):
                there = of[self.lengths[of] >= place + length]
                if len(there):
                    out = np.full(len(there), length, dtype=np.uint64)
                    for k in range(length):
                        out = out * np.uint64(0x9E3779B97F4A7C15) + self.words[there, place + k]
                    yield length, place, there, mix(out)

    def all_shingles(self) -> dict[int, HashIndex]:
        found: dict[int, list[np.ndarray]] = {}
        for length, _, _, hashes in self.window_shingles():
            found.setdefault(length, []).append(hashes)
        return {length: HashIndex(np.concatenate(h)) for length, h in found.items()}

    def order_by_rarity(self, shingle: np.ndarray, count: np.ndarray) -> None:
        """Keep for each window its rarest shingle; windows with one that no document has are dropped."""
        order = np.argsort(shingle)
        shingle, count = np.append(shingle[order], np.uint64(0)), np.append(count[order], 0)
        best = np.full(len(self.words), np.iinfo(np.int64).max)
        prefix, place_of = np.zeros(len(self.words), dtype=np.uint64), np.zeros(len(self.words), dtype=np.int64)
        for _, place, of, hashes in self.window_shingles():
            at = np.searchsorted(shingle[:-1], hashes)
            n = np.where(shingle[at] == hashes, count[at], 0)
            rarer = n < best[of]
            best[of[rarer]], prefix[of[rarer]], place_of[of[rarer]] = n[rarer], hashes[rarer], place
        for length in range(1, SHINGLE_WORDS + 1):
            of = np.flatnonzero((np.minimum(self.lengths, SHINGLE_WORDS) == length) & (best > 0))
            if len(of):
                of = of[np.argsort(prefix[of], kind="stable")]
                index = HashIndex(prefix[of])
                self.prefixes[length] = (index, np.searchsorted(prefix[of], np.append(index.keys, 0))[:-1], of, place_of)

    def search(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every place where a window occurs inside one text: its first word and the window."""
        starts, windows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for length, (index, low, of, place_of) in self.prefixes.items():
            at, key = index.find(shingles(words, length))
            sizes = np.diff(np.append(low, len(of)))
            member, hit = expand(low[key], sizes[key])
            window = of[member]
            start = at[hit] - place_of[window]
            end = start + self.lengths[window]
            fits = (start >= 0) & (end <= len(words))
            start, end, window = start[fits], end[fits], window[fits]
            text = np.searchsorted(first, start, side="right")
            fits = end <= first[np.minimum(text, len(first) - 1)]
            start, window = start[fits], window[fits]
            for k in range(self.words.shape[1]):
                same = self.lengths[window] <= k
                same |= words[np.minimum(start + k, len(words) - 1)] == self.words[window, k]
                start, window = start[same], window[same]
            starts.append(start)
            windows.append(window)
        return np.concatenate(starts), np.concatenate(windows)


def count_shingles(documents: DataFrame, index: WindowIndex) -> tuple[np.ndarray, np.ndarray]:
    """How often each shingle of the block occurs in all documents."""
    shared = documents.sparkSession.sparkContext.broadcast(index.all_shingles())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        totals = {length: np.zeros(len(found.keys), dtype=np.int64) for length, found in known.items()}
        for batch in by_bytes(batches, "text"):
            words, first = word_hashes(batch.column("text"))
            text = np.repeat(np.arange(len(first) - 1), np.diff(first))
            for length, found in known.items():
                at, key = found.find(shingles(words, length))
                key = key[text[at] == text[at + length - 1]]
                totals[length] += np.bincount(key, minlength=len(found.keys))
        for length, total in totals.items():
            seen = total > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(known[length].keys[seen].view(np.int64)), pa.array(total[seen])], names=["shingle", "n"]
            )

    counts = documents.select("text").mapInArrow(count, "shingle long, n long")
    table = counts.groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()
    return table.column("shingle").to_numpy().view(np.uint64), table.column("n").to_numpy()


def find_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, block_bytes: int = 8 << 20
) -> DataFrame:
    """Per document ``doc_id, n_words, hits, items``.

    ``hits`` lists the runs of words (first, end) that lie inside an occurrence of a
    window, ``items`` the ids of the benchmark items with such windows, as sorted
    strings.  An item of fewer words than ``window``, but not none, is one window.
    Null texts have no words.  Items without an id give hits but no entry in ``items``;
    items that share an id count as one.  Repeated documents stay repeated; an empty
    benchmark gives no hits.
    """
    texts = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where(F.col("text").isNotNull())
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    run = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
    state = documents.select(
        "doc_id", "text", F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<first: long, end: long>>").alias("hits"), F.array().cast("array<string>").alias("items"),
    )
    for block in range(blocks):
        part = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        index = WindowIndex(part.column("item_id").to_pylist(), part.column("text"), window)
        index.order_by_rarity(*count_shingles(documents, index))
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            found = shared.value
            for batch in by_bytes(batches, "text"):
                words, first = word_hashes(batch.column("text"))
                start, which = found.search(words, first)
                text = np.searchsorted(first, start, side="right") - 1
                # Runs of hit words: with those of earlier blocks, opened and closed at their ends.
                before, of = batch.column("hits").flatten(), np.repeat(np.arange(len(first) - 1), batch.column("hits").value_lengths())
                depth = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(depth, start, 1)
                np.add.at(depth, start + found.lengths[which], -1)
                if len(before):
                    np.add.at(depth, first[of] + before.field("first").to_numpy(), 1)
                    np.add.at(depth, first[of] + before.field("end").to_numpy(), -1)
                hit = np.cumsum(depth)[:-1] > 0
                edge = np.zeros(len(words) + 1, dtype=bool)
                edge[first] = True
                opens = np.flatnonzero(hit & (edge[:-1] | ~np.append(False, hit[:-1])))
                closes = np.flatnonzero(hit & (edge[1:] | ~np.append(hit[1:], False))) + 1
                cuts = np.searchsorted(opens, first)
                owner = np.repeat(first[:-1], np.diff(cuts))
                runs = pa.StructArray.from_arrays([pa.array(opens - owner), pa.array(closes - owner)], names=["first", "end"])

                pairs = np.unique(np.column_stack([text, which]), axis=0).astype(np.int64)
                sizes = np.diff(found.first_item)
                member, pair = expand(found.first_item[pairs[:, 1]], sizes[pairs[:, 1]])
                items: list[list[str]] = batch.column("items").to_pylist()
                for row, item in np.unique(np.column_stack([pairs[pair, 0], found.item_of[member]]), axis=0).tolist():
                    items[row].append(found.ids[item])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"), batch.column("text"), pa.array(np.diff(first)),
                        pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), runs).cast(run),
                        pa.array([sorted(set(x)) for x in items], pa.list_(pa.string())),
                    ],
                    names=["doc_id", "text", "n_words", "hits", "items"],
                )

        columns = "text string, n_words long, hits array<struct<first: long, end: long>>, items array<string>"
        state = state.mapInArrow(search, keyed_schema(documents, columns))
        if block + 1 < blocks:
            state = checkpoint(state)
    return state.drop("text")


def mark_contaminated(found: DataFrame) -> DataFrame:
    """Add ``n_hit`` and ``contaminated``: at least one word in 20 lies inside a benchmark window."""
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["first"])
    return found.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    )
