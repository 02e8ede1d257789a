"""Token counts of whole texts under a SentencePiece model.

Texts are encoded in Arrow batches and only the lengths leave the function.  A
text is cut at its safe boundaries: a single space between two other characters.
Pieces never span such a space (checked when the model is loaded), so the counts
of the parts add up to the count of the whole text.  Each distinct part is encoded
once; what must be encoded goes to the library in calls of about equal bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.llm.textbuffers import by_bytes, keyed_schema

SPACE = "▁"
#: A space with other characters on both sides; the model writes spaces as U+2581.
SAFE_BOUNDARY = re.compile(f"(?<=[^ {SPACE}]) (?=[^ {SPACE}])")
CALL_BYTES = 1 << 20
KEPT_PARTS = 400_000
KEPT_LENGTH = 64


def safe_parts(text: str) -> list[str]:
    """Cut a text where no token can span the cut; the space at each cut is dropped."""
    if "  " in text or SPACE in text or text[:1] == " " or text[-1:] == " ":
        return SAFE_BOUNDARY.split(text)
    return text.split(" ")


def load_model(model: bytes):
    """The tokenizer, after checking that parts of a text can be counted alone."""
    import sentencepiece

    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = (tokenizer.id_to_piece(i) for i in range(tokenizer.get_piece_size()))
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces) or "".join(tokenizer.encode(" a", out_type=str)) != f"{SPACE * 2}a":
        raise ValueError("this model's tokens can span spaces or it changes white space, so texts can't be cut")
    return tokenizer


class PartCounter:
    """Counts tokens of texts and remembers the counts of short parts."""

    def __init__(self, tokenizer) -> None:
        self.tokenizer = tokenizer
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        split = [safe_parts(t) if t else [] for t in texts]
        if len(self.known) > KEPT_PARTS:
            self.known.clear()
        new = {p for parts in split for p in set(parts) if p not in self.known}
        self._encode(new)
        known = self.known
        counts = [sum(map(known.__getitem__, parts)) for parts in split]
        for part in new:
            if len(part) > KEPT_LENGTH:
                del known[part]
        return counts

    def _encode(self, parts: set[str]) -> None:
        call: list[str] = []
        size = 0
        for part in parts:
            call.append(part)
            size += len(part)
            if size >= CALL_BYTES:
                self._encode_call(call)
                call, size = [], 0
        if call:
            self._encode_call(call)

    def _encode_call(self, call: list[str]) -> None:
        self.known.update(zip(call, map(len, self.tokenizer.encode(call, num_threads=1)), strict=True))


def count_tokens(documents: DataFrame, model_file: str | None = None, limit: int = 4096) -> DataFrame:
    """Per document ``doc_id, n_bytes, n_tokens, over_limit``.

    ``model_file`` is a SentencePiece model; by default ``piece_bpe_32k.model`` in
    the folder that the environment variable ``TOKENIZER_DIR`` names.  It is read
    once where the job starts and sent to the tasks.  No begin, end or other
    special token is counted.  A null text counts as empty (0 tokens); repeated
    rows stay repeated; other columns are ignored.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    load_model(model)

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PartCounter(load_model(model))
        for batch in by_bytes(batches, "text"):
            counts = counter.count(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    texts = documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text"
    )
    counted = texts.mapInArrow(lengths, keyed_schema(documents, "n_bytes long, n_tokens long"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
