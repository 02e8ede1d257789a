"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of 64 words.  Every passage is encoded by its
character classes and its repetition; gated attention weighs the passages, and the
weighted sum of their representations gives the document's score.  Only documents
have labels: the attention weights are learned from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from geoenrich.llm.textbuffers import NON_SPACE, by_bytes, hash_words, keyed_schema, text_buffer, word_spans

PASSAGE_WORDS = 64
#: Small letters, capitals, digits, non-ASCII bytes, white space and controls; then each ASCII symbol by itself.
CLASS = np.full(256, 4, dtype=np.int64)
CLASS[0x61:0x7B], CLASS[0x41:0x5B], CLASS[0x30:0x3A], CLASS[0x80:] = 0, 1, 2, 3
_SYMBOLS = [b for b in range(0x21, 0x7F) if CLASS[b] == 4]
CLASS[_SYMBOLS] = 5 + np.arange(len(_SYMBOLS))
CLASSES = 5 + len(_SYMBOLS)
#: Class shares, and: word length, repeats of the word one, two and three places before, different words, passage length.
FEATURES = CLASSES + 6


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A feature row per passage, and for each text the number of its first passage.

    A text without words has one passage of zeros.
    """
    data, offsets = text_buffer(texts)
    starts, ends, first = word_spans(data, offsets, NON_SPACE)
    words = np.diff(first)
    passages = np.maximum(1, -(-words // PASSAGE_WORDS))
    first_passage = np.concatenate([[0], np.cumsum(passages)])
    out = np.zeros((first_passage[-1], FEATURES))
    if not len(starts):
        return out, first_passage
    text_of_word = np.repeat(np.arange(len(words)), words)
    passage = first_passage[text_of_word] + (np.arange(len(starts)) - first[text_of_word]) // PASSAGE_WORDS
    size = np.bincount(passage, minlength=len(out)).astype(float)
    some = np.maximum(size, 1)

    passage_of_byte = np.repeat(passage, np.diff(np.append(starts, len(data))))
    classes = np.bincount(passage_of_byte * CLASSES + CLASS[data[starts[0] :]], minlength=len(out) * CLASSES)
    classes = classes.reshape(len(out), CLASSES)
    out[:, :CLASSES] = np.sqrt(classes / np.maximum(classes.sum(axis=1, keepdims=True), 1))
    out[:, CLASSES] = np.bincount(passage, ends - starts, len(out)) / some / 10
    hashes = hash_words(data, starts, ends)
    for back in (1, 2, 3):
        same = (hashes[back:] == hashes[:-back]) & (passage[back:] == passage[:-back])
        out[:, CLASSES + back] = np.bincount(passage[back:][same], minlength=len(out)) / some
    order = np.lexsort((hashes, passage))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (passage[order][1:] != passage[order][:-1])
    out[:, CLASSES + 4] = np.bincount(passage[order][new], minlength=len(out)) / some
    out[:, CLASSES + 5] = np.log1p(size) / 4
    return out, first_passage


@dataclass
class AttentionModel:
    """Weights of the encoder, the gated attention and the final score."""

    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """The score of each bag of passages, and what training needs of the way there."""
        w = self.weights
        bag = np.repeat(np.arange(len(first) - 1), np.diff(first))
        x = (x - w["mean"]) / w["scale"]
        h = np.tanh(x @ w["encode"] + w["encode_0"])
        value, gate = np.tanh(h @ w["value"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        energy = value * gate @ w["attend"]
        a = np.exp(energy - np.maximum.reduceat(energy, first[:-1])[bag])
        a /= np.add.reduceat(a, first[:-1])[bag]
        z = np.add.reduceat(a[:, None] * h, first[:-1])
        score = 1 / (1 + np.exp(-np.clip(z @ w["score"] + w["score_0"], -30, 30)))
        return score, {"x": x, "h": h, "value": value, "gate": gate, "a": a, "z": z, "bag": bag}

    def gradients(self, x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        w = self.weights
        score, k = self.forward(x, first)
        out = (score - label) / len(label)
        dz = out[:, None] * w["score"]
        da = (dz[k["bag"]] * k["h"]).sum(axis=1)
        energy = k["a"] * (da - np.bincount(k["bag"], k["a"] * da)[k["bag"]])
        gated = energy[:, None] * w["attend"]
        value = gated * k["gate"] * (1 - k["value"] ** 2)
        gate = gated * k["value"] * k["gate"] * (1 - k["gate"])
        h = (k["a"][:, None] * dz[k["bag"]] + value @ w["value"].T + gate @ w["gate"].T) * (1 - k["h"] ** 2)
        return {
            "score": k["z"].T @ out, "score_0": out.sum(keepdims=True), "attend": (k["value"] * k["gate"]).T @ energy,
            "value": k["h"].T @ value, "gate": k["h"].T @ gate, "encode": k["x"].T @ h, "encode_0": h.sum(axis=0),
        }


def train(sample: DataFrame, hidden: int = 16, steps: int = 600, batch: int = 128, seed: int = 7) -> AttentionModel | None:
    """Fit the model to a bounded sample with ``text`` and ``label`` 0 or 1; None if a label is missing.

    Passages are encoded in the tasks; only their features are gathered.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_bytes(batches, "text"):
            x, first = encode_passages(part.column("text"))
            rows = pa.ListArray.from_arrays(pa.array(first * FEATURES, pa.int32()), pa.array(x.ravel(), pa.float32()))
            yield pa.RecordBatch.from_arrays([part.column("label"), rows], names=["label", "passages"])

    bags = sample.mapInArrow(encode, "label int, passages array<float>").toArrow()
    label = bags.column("label").to_numpy()
    if len(set(label.tolist())) < 2:
        return None
    x = bags.column("passages").combine_chunks().flatten().to_numpy().reshape(-1, FEATURES).astype(float)
    sizes = bags.column("passages").combine_chunks().value_lengths().to_numpy() // FEATURES
    # Rows arrive in the order in which tasks end; a fixed order makes runs agree.
    first = np.concatenate([[0], np.cumsum(sizes)])
    order = np.lexsort((np.add.reduceat(x @ np.arange(1, FEATURES + 1), first[:-1]), sizes, label))

    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
    model = AttentionModel({
        "mean": x.mean(axis=0), "scale": x.std(axis=0) + 0.02,
        "encode": draw(FEATURES, hidden), "encode_0": np.zeros(hidden), "value": draw(hidden, hidden), "gate": draw(hidden, hidden),
        "attend": draw(hidden), "score": draw(hidden), "score_0": np.zeros(1),
    })
    moment = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in model.weights.items()}
    for step in range(1, steps + 1):
        chosen = order[rng.integers(0, len(order), batch)]
        rows = np.concatenate([np.arange(first[i], first[i + 1]) for i in chosen])
        cut = np.concatenate([[0], np.cumsum(sizes[chosen])])
        for k, g in model.gradients(x[rows], cut, label[chosen]).items():
            m = moment[k]
            m[0] = 0.9 * m[0] + 0.1 * g
            m[1] = 0.999 * m[1] + 0.001 * g * g
            model.weights[k] = model.weights[k] - 0.01 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
    return model


def score_quality(documents: DataFrame, model: AttentionModel | None) -> DataFrame:
    """Per document ``doc_id, score``: 0 to 1, higher for better text.

    Null and empty texts are scored as one passage without words.  Without a model
    (nothing to learn from) every score is 0.5.  Repeated rows stay repeated; other
    columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for part in by_bytes(batches, "text", 1 << 20):
            scores = np.full(part.num_rows, 0.5) if fitted is None else fitted.forward(*encode_passages(part.column("text")))[0]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(score, keyed_schema(documents, "score double"))
