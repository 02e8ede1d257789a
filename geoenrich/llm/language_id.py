"""Language identification by prediction by partial matching (PPM).

For each language, a byte context tree of orders 0 to 3 gives the probability of the
next byte; a byte unseen in a context escapes to the next shorter one.  The statistics
are frozen after training, so the code length of a text is a sum of table entries: each
position looks up its longest kept context, and that row holds the cost of every next
byte in every language with all escapes already paid.  The language with the shortest
code wins.

Texts are lower-cased, and all bytes but letters and non-ASCII ones count as one symbol.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.llm.textbuffers import by_bytes, keyed_schema, text_buffer

UNKNOWN = "und"
#: Symbol of each byte: 0 for all that isn't part of a word, then a-z, then the non-ASCII bytes.
SYMBOL = np.zeros(256, dtype=np.int32)
SYMBOL[0x61:0x7B] = np.arange(1, 27)
SYMBOL[0x80:] = np.arange(27, 155)
SYMBOLS = 155
#: Bytes whose costs are summed at once.
SUMMED = 1 << 20


def context_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every byte its symbol, and the three symbols before it as one number.

    What comes before a text's start counts as symbol 0.
    """
    sym = SYMBOL[data]
    context = np.zeros(len(sym), dtype=np.int32)
    for back, weight in ((1, 1), (2, SYMBOLS), (3, SYMBOLS**2)):
        before = np.zeros(len(sym), dtype=np.int32)
        before[back:] = sym[:-back] if len(sym) > back else sym[:0]
        for k in range(back):
            at = offsets[:-1] + k
            before[np.minimum(at, offsets[1:])[at < offsets[1:]]] = 0
        context += before * weight
    return sym, context


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each run of four symbols occurs per language, summed per batch."""
    for batch in by_bytes(batches, "text", 16 << 20):
        langs = batch.column("lang").dictionary_encode()
        data, offsets = text_buffer(batch.column("text"))
        sym, context = context_codes(data, offsets)
        of = np.repeat(langs.indices.to_numpy(zero_copy_only=False), np.diff(offsets))
        grams, n = np.unique((of.astype(np.int64) * SYMBOLS**3 + context) * SYMBOLS + sym, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(grams // SYMBOLS**4)), pa.array(grams % SYMBOLS**4), pa.array(n)],
            names=["lang", "gram", "n"],
        )


class ContextTrees:
    """The context trees of all languages, flattened to one cost table.

    ``contexts`` bounds the number of kept contexts and with it the table's size.
    """

    def __init__(self, langs: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray, contexts: int) -> None:
        self.langs = langs
        table = np.full((1, SYMBOLS, len(langs)), 1 / SYMBOLS)  # row 0: no context is known
        state = np.zeros(1, dtype=np.int32)  # the row of each context of the order before
        for order in range(4):
            context = gram // SYMBOLS % SYMBOLS**order
            total = np.bincount(context, n, SYMBOLS**order)
            keep = np.flatnonzero(total >= 2)
            keep = np.sort(keep[np.argsort(-total[keep], kind="stable")[: contexts + 1 - len(table)]])
            row = np.full(SYMBOLS**order, -1)
            row[keep] = np.arange(len(keep))
            counts = np.zeros((len(keep), SYMBOLS, len(langs)))
            of = row[context] >= 0
            np.add.at(counts, (row[context[of]], gram[of] % SYMBOLS, lang[of]), n[of])
            shorter = table[state[keep % len(state)]]
            seen = (counts > 0).sum(axis=1, keepdims=True)
            whole = counts.sum(axis=1, keepdims=True) + seen
            escaped = np.where(whole > 0, seen / np.maximum(whole, 1), 1.0) * shorter
            state = np.tile(state, SYMBOLS**order // len(state))
            state[keep] = np.arange(len(keep)) + len(table)
            table = np.concatenate([table, np.where(counts > 0, counts / np.maximum(whole, 1), escaped)])
        self.state = state
        self.bits = (-np.log2(table)).astype(np.float32).reshape(len(table) * SYMBOLS, len(langs))

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each language's tree needs for each text."""
        sym, context = context_codes(data, offsets)
        total = np.zeros((len(offsets) - 1, len(self.langs)))
        for start in range(0, len(data), SUMMED):
            rows = self.state[context[start : start + SUMMED]].astype(np.int64) * SYMBOLS + sym[start : start + SUMMED]
            ends = np.zeros((len(rows) + 1, len(self.langs)))
            np.cumsum(self.bits[rows], axis=0, out=ends[1:], dtype=np.float64)
            inside = np.clip(offsets - start, 0, len(rows))
            total += ends[inside[1:]] - ends[inside[:-1]]
        return total


def train(documents: DataFrame, learn: Column, texts_per_lang: int = 1000, contexts: int = 8000) -> ContextTrees:
    """Fit the trees on about ``texts_per_lang`` whole texts of each language.

    ``learn`` selects the rows to learn from.  The sample is drawn by a hash of
    the id at a rate that each language's size sets.
    """
    labelled = documents.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return ContextTrees([], *(np.zeros(0, dtype=np.int64) for _ in range(3)), contexts=contexts)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    rate = F.coalesce(*(F.when(F.col("lang") == k, F.lit(min(1.0, texts_per_lang / n))) for k, n in sizes.items()))
    sample = labelled.where(draw < rate).select("lang", F.lower("text").alias("text"))
    grams = sample.mapInArrow(_count_grams, "lang string, gram long, n long")
    table = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    langs = sorted(set(table.column("lang").to_pylist()))
    place = {k: i for i, k in enumerate(langs)}
    lang = np.array([place[x] for x in table.column("lang").to_pylist()], dtype=np.int64)
    return ContextTrees(langs, lang, table.column("gram").to_numpy(), table.column("n").to_numpy(), contexts)


def identify_language(documents: DataFrame, trees: ContextTrees) -> DataFrame:
    """Per document ``doc_id, lang_pred, score``.

    ``score`` is the winner's share of the summed probabilities per symbol.  A
    text that is null or has no letter gives ``und`` with score 0, equal languages the first by name; so does every text if
    nothing was learned.  Repeated rows stay repeated; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(trees)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.langs, UNKNOWN], dtype=object)
        for batch in by_bytes(batches, "text", 1 << 20):
            data, offsets = text_buffer(batch.column("text"))
            known = batch.column("letters").to_numpy(zero_copy_only=False).astype(bool) & bool(model.langs)
            best = np.full(batch.num_rows, len(model.langs))
            score = np.zeros(batch.num_rows)
            if known.any():
                bits = model.code_lengths(data, offsets)
                best = np.where(known, bits.argmin(axis=1), best)
                per_symbol = (bits - bits.min(axis=1, keepdims=True)) / np.maximum(np.diff(offsets), 1)[:, None]
                score = np.where(known, 1 / np.exp2(-per_symbol).sum(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)],
                names=["doc_id", "lang_pred", "score"],
            )

    texts = documents.select(
        "doc_id",
        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"),
        F.lower("text").alias("text"),
    )
    return texts.mapInArrow(predict, keyed_schema(documents, "lang_pred string, score double"))
