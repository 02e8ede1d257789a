"""Vectorized text work on Arrow string columns.

The functions see a column as one buffer of UTF-8 bytes with an offset per row
and handle all rows of a batch at once, without making a Python string per word.
A null text counts as an empty one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of words that are letters, digits or any non-ASCII character, in lower-cased text.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[0x30:0x3A] = ALNUM[0x61:0x7B] = ALNUM[0x80:] = True
#: Bytes of words that end at ASCII white space only.
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15
_HASH_BLOCK = 1 << 18
_SALT = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in order, and where each text starts (one more offset than rows)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of word bytes, and per text the number of its first word.

    Words never cross from one text to the next.
    """
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    inside = is_word[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1] | edge[1:-1]
    end = inside.copy()
    end[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each word, the same in every process.

    Words are hashed in blocks, so memory does not depend on the text's length
    (a single word longer than a block gets a block of its own).
    """
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    powers = np.zeros(0, dtype=np.uint64)
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + _HASH_BLOCK, side="right")))
        size = int(ends[to - 1] - low)
        if len(powers) < size:
            powers = np.full(size, _BASE, dtype=np.uint64)
            powers[0] = 1
            np.multiply.accumulate(powers, out=powers)
        # The word's last byte gets the lowest power, whatever the word's place in the block.
        total = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_SALT[data[low : low + size]] * powers[:size][::-1], out=total[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        out[at:to] = (total[e] - total[s]) * _inverse_powers(size)[size - e]
        at = to
    return mix(out)


_INVERSE = {"powers": np.ones(1, dtype=np.uint64)}


def _inverse_powers(size: int) -> np.ndarray:
    if len(_INVERSE["powers"]) <= size:
        grown = np.full(max(size, _HASH_BLOCK) + 1, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
        grown[0] = 1
        _INVERSE["powers"] = np.multiply.accumulate(grown)
    return _INVERSE["powers"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class HashIndex:
    """Finds 64-bit hashes in a fixed set; a bitmap turns most of the absent ones away."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = np.unique(keys.astype(np.uint64))
        self.mask = np.uint64((1 << max(16, int(len(self.keys) * 16).bit_length())) - 1)
        self.seen = np.zeros(int(self.mask) + 1, dtype=bool)
        self.seen[self.keys & self.mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that hold a key of the set, and which key each is."""
        at = np.flatnonzero(self.seen[hashes & self.mask])
        if not len(at) or not len(self.keys):
            return at[:0], at[:0]
        which = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        true = self.keys[which] == hashes[at]
        return at[true], which[true]


def by_bytes(batches, column: str, limit: int = 4 << 20):
    """Cut Arrow batches so that each part holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = np.diff(text_buffer(batch.column(column))[1])
        ends = np.cumsum(sizes)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


def keyed_schema(documents: DataFrame, columns: str) -> T.StructType:
    """The documents' ``doc_id``, of whatever type, followed by ``columns``.

    Operators hand ``doc_id`` through unread, so a caller that packs a whole row into
    it gets that row back beside the result, without a join.
    """
    key = T.StructField("doc_id", documents.schema["doc_id"].dataType)
    return T.StructType([key, *T.StructType.fromDDL(columns).fields])
