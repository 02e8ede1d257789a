"""Toxicity scores from maximum-scoring segments of token log-odds.

Each token's score is its log-odds between toxic and other documents under an
informative Dirichlet prior, negative for tokens of clean texts; tokens without clear evidence
either way get a small negative score.  A linear scan finds every maximal scoring segment of a text.  Segment scores are
made comparable across text lengths by extreme-value theory: chance segments reach score
S in a text of n tokens K * n * exp(-rate * S) times.  The document's score comes
from the sum of its significant segments' surprise, turned into a probability by a
logistic curve that is fitted to labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.llm.textbuffers import ALNUM, HashIndex, by_bytes, hash_words, keyed_schema, text_buffer, word_spans
from geoenrich.sources.workspace import checkpoint

#: What the scores of tokens without evidence cost a segment per token.
DRIFT = 0.05


def maximal_segments(at: np.ndarray, gain: np.ndarray, drift: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of one text, as (first token, last token, score).

    ``at`` holds the sorted places of the tokens with a score of their own, ``gain``; every other
    token scores ``-drift``.  The scan is linear in the number of positive tokens.
    """
    sums = np.cumsum(gain + drift) - drift * (at + 1)  # of all scores up to each of these tokens
    rises = gain > 0
    # Per segment: first, last, the sum before and after it, and the last earlier segment with a smaller sum before.
    found: list[list[float]] = []
    for place, value, total in zip(at[rises].tolist(), gain[rises].tolist(), sums[rises].tolist(), strict=True):
        segment = [place, place, total - value, total, len(found) - 1]
        while True:
            k = segment[4]
            while k >= 0 and found[k][2] >= segment[2]:
                k = found[k][4]
            segment[4] = k
            if k < 0 or found[k][3] >= segment[3]:
                break
            segment[0], segment[2], segment[4] = found[k][0], found[k][2], found[k][4]
            del found[k:]
        found.append(segment)
    return [(int(a), int(b), right - left) for a, b, left, right, _ in found]


@dataclass
class ToxicityModel:
    """Token scores and the calibration of segment scores."""

    tokens: np.ndarray
    gains: np.ndarray
    rate: float = 1.0
    log_k: float = 0.0
    slope: float = 1.0
    shift: float = -4.0

    def segments(self, texts: pa.Array) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        """Per text its number of tokens and its maximal segments."""
        index = HashIndex(self.tokens)
        data, offsets = text_buffer(texts)
        starts, ends, first = word_spans(data, offsets, ALNUM)
        at, which = index.find(hash_words(data, starts, ends))
        cut = np.searchsorted(at, first)
        gains = self.gains[which]
        for i in range(len(first) - 1):
            a, b = cut[i], cut[i + 1]
            yield int(first[i + 1] - first[i]), maximal_segments(at[a:b] - first[i], gains[a:b], DRIFT) if b > a else []

    def evidence(self, n_tokens: int, segments: list[tuple[int, int, float]]) -> float:
        """Summed surprise of the segments that chance does not explain."""
        if not segments:
            return 0.0
        expected = self.log_k + np.log(max(n_tokens, 1))
        return float(sum(max(0.0, self.rate * score - expected) for _, _, score in segments))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log1p(evidence) + self.shift, -50, 50)))


def _token_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each token with a hash of itself and its neighbours, once per batch and label."""
    for batch in by_bytes(batches, "text", 16 << 20):
        data, offsets = text_buffer(batch.column("text"))
        starts, ends, first = word_spans(data, offsets, ALNUM)
        token = hash_words(data, starts, ends)
        around = token * np.uint64(3)
        around[1:] += token[:-1] * np.uint64(5)
        around[:-1] += token[1:] * np.uint64(7)
        label = np.repeat(batch.column("label").to_numpy(), np.diff(first))
        _, one = np.unique(around + label.astype(np.uint64), return_index=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(token[one].view(np.int64)), pa.array(around[one].view(np.int64)), pa.array(label[one], pa.int32())],
            names=["token", "around", "label"],
        )


def train(sample: DataFrame, prior: float = 1000.0, least_z: float = 3.0) -> ToxicityModel:
    """Fit the model to a bounded sample with lower-cased ``text`` and ``label`` 0 or 1.

    A token counts once for each different pair of neighbours, so passages that
    documents copy from each other are not taken for repeated evidence.  A token gets a
    score if its log-odds lie ``least_z`` standard deviations from 0, toxic ones also need three contexts.
    """
    contexts = sample.mapInArrow(_token_contexts, "token long, around long, label int")
    counts = contexts.distinct().groupBy("token").agg(F.sum("label").alias("toxic"), F.count("*").alias("every"))
    counts = checkpoint(counts)
    size = counts.agg(F.sum("toxic").alias("toxic"), F.sum("every").alias("every")).first()
    n1 = float(size["toxic"] or 0)
    n0 = float(size["every"] or 0) - n1
    if not n1 or not n0:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    alpha = F.col("every") / (n1 + n0) * prior + 0.5
    y1, y0 = F.col("toxic") + alpha, F.col("every") - F.col("toxic") + alpha
    odds = F.log(y1 / (n1 + prior)) - F.log(y0 / (n0 + prior))
    scored = counts.select("token", "toxic", odds.alias("gain"), (odds / F.sqrt(1 / y1 + 1 / y0)).alias("z"))
    toxic = (F.col("z") >= least_z) & (F.col("gain") >= 1) & (F.col("toxic") >= 3)
    kept = scored.where(toxic | (F.col("z") <= -least_z)).toArrow()
    token = kept.column("token").to_numpy().view(np.uint64)
    order = np.argsort(token)
    model = ToxicityModel(token[order], kept.column("gain").to_numpy()[order])
    return calibrate(model, sample)


def calibrate(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Fit chance segments to the clean documents and the final curve to all."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            found = list(model.segments(batch.column("text")))
            scores = [[s for _, _, s in segments] for _, segments in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([n for n, _ in found], pa.int64()), pa.array(scores, pa.list_(pa.float64()))],
                names=["label", "n", "scores"],
            )

    rows = sample.mapInArrow(best, "label int, n long, scores array<double>").toArrow().to_pydict()
    label = np.array(rows["label"])
    clean = [(n, s) for n, y, s in zip(rows["n"], rows["label"], rows["scores"], strict=True) if y == 0]
    # Chance segments have exponentially distributed scores; their number per token sets K.
    chance = np.array([s for _, scores in clean for s in scores])
    tokens = sum(n for n, _ in clean)
    if len(chance):
        model.rate = 1 / max(float(chance.mean()), 0.1)
        model.log_k = float(np.log(len(chance) / max(tokens, 1)))
    evidence = np.array(
        [model.evidence(n, [(0, 0, s) for s in scores]) for n, scores in zip(rows["n"], rows["scores"], strict=True)]
    )
    model.slope, model.shift = fit_logistic(np.log1p(evidence), label)
    return model


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, float]:
    """Slope and shift of a logistic curve by Newton steps, with a small ridge."""
    w = np.zeros(2)
    design = np.stack([x, np.ones_like(x)], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (y - p) - ridge * w)
        w += np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per document ``doc_id, score, n_segments, segments``.

    ``segments`` lists each significant segment's first and last token and its score.
    A null or empty text has no segment and gets the lowest score.  Repeated rows
    stay repeated; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    segment = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in by_bytes(batches, "text"):
            evidence, passages = np.zeros(batch.num_rows), []
            for i, (n, found) in enumerate(fitted.segments(batch.column("text"))):
                evidence[i] = fitted.evidence(n, found)
                passages.append([s for s in found if fitted.evidence(n, [s]) > 0])
            rows = [[{"first": a, "last": b, "score": s} for a, b, s in p] for p in passages]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(fitted.probability(evidence)), pa.array(rows, pa.list_(segment))],
                names=["doc_id", "score", "segments"],
            )

    return documents.select("doc_id", F.lower("text").alias("text")).mapInArrow(
        score, keyed_schema(documents, "score double, segments array<struct<first: long, last: long, score: double>>")
    )
