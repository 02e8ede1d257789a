"""Mines hard negatives: rows of another label that score nearly as high as an anchor's positives.

Rows are stored as Parquet in the order of a Hilbert curve through their vectors.  Each
block of neighbouring rows has a zone map: the least and the largest value of every
dimension.  Interval arithmetic turns it into bounds of the block's scores for an anchor.
Only files with a block whose bounds meet a window of scores that an anchor looks for are
read, and only such blocks are scored.

Anchors are taken in groups of bounded size, each held against all blocks that it needs,
so neither all anchors nor all rows are ever in one place.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.sources.workspace import checkpoint, work_path

#: Rows of a block and, about, of a file and a group of anchors.
BLOCK, FILE_ROWS, GROUP = 1024, 65_536, 2048
#: The chosen files of a search are listed on the Spark driver; beyond this number, files grow instead.
MOST_FILES = 4096
#: The curve runs through the first dimensions, each cut into 2^CURVE_BITS parts.
CURVE_DIMS, CURVE_BITS = 10, 6
POSITIVES, NEGATIVES = 5, 5
#: Negatives score at least and at most these percentages of the positive's score.
LEAST, MOST = 80, 100
#: Stands for no score.
NONE = -(1 << 44)


def as_integers(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``: each component times 256, rounded down.

    Rows with a null id, label or vector and those with a null, infinite or NaN component are left out.
    Scores are exact as long as they stay below 2^44 in size.
    """
    scaled = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
    return rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), scaled.alias("vector"))


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """One row per vector; missing dimensions are 0, which leaves inner products as they are."""
    flat, sizes = column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())
    if len(sizes) and (sizes == dims).all():
        return flat.reshape(len(sizes), dims).astype(np.float64)
    out = np.zeros((len(sizes), dims))
    out[np.repeat(np.arange(len(sizes)), sizes), np.concatenate([np.arange(n) for n in sizes] or [[]]).astype(int)] = flat
    return out


def curve_places(points: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points with integer coordinates below 2^``bits``.

    Coordinates are turned level by level into the frame of their sub-cube; their bits, interleaved
    and decoded from Gray code, are the place.
    """
    x = points.T.astype(np.int64).copy()
    top = 1 << (bits - 1)
    level = top
    while level > 1:
        low = level - 1
        for i in range(len(x)):
            is_set = (x[i] & level) != 0
            swap = np.where(is_set, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(is_set, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap if i else 0
        level >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    level = top
    while level > 1:
        flip ^= np.where(x[-1] & level, level - 1, 0)
        level >>= 1
    x ^= flip
    place = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for row in x:
            place = place << 1 | row >> bit & 1
    return place


def along_curve(rows: DataFrame, dims: int) -> DataFrame:
    """The rows with their ``place`` on the curve, stored."""
    used = min(CURVE_DIMS, max(dims, 1))
    # The parts of a dimension are equally wide, from the least to the largest value of all rows.
    sides = rows.select(*(F.get("vector", F.lit(i)).alias(str(i)) for i in range(used)))
    sides = sides.agg(F.array(*(F.min(str(i)) for i in range(used))).alias("low"), F.array(*(F.max(str(i)) for i in range(used))).alias("high"))
    low, high = (np.array([x or 0 for x in side], dtype=float) for side in sides.first())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = (matrix(batch.column("vector"), dims)[:, :used] - low) / (high - low + 1) * (1 << CURVE_BITS)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(curve_places(np.clip(parts, 0, (1 << CURVE_BITS) - 1), CURVE_BITS))], names=[*batch.schema.names, "place"]
            )

    return checkpoint(rows.mapInArrow(place, "vec_id long, label long, vector array<long>, place long"))


def store_in_order(placed: DataFrame, files: int) -> DataFrame:
    """The rows as ``files`` files of about equal size in the order of the curve; ``file`` is a partition column."""
    order = ["place", "vec_id"]
    dealt = placed.repartitionByRange(files, *order).withColumn("file", F.spark_partition_id()).sortWithinPartitions("file", *order)
    path = work_path(placed.sparkSession, "vectors", uuid.uuid4().hex)
    dealt.drop("place").write.partitionBy("file").parquet(path)
    return placed.sparkSession.read.schema("vec_id long, label long, vector array<long>, file int").parquet(path)


def zone_maps(stored: DataFrame, dims: int) -> DataFrame:
    """Per block of a file the least (``low``) and the largest value (``high``) of each dimension, stored."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = pc.run_end_encode(batch.column("file")).run_ends.to_pylist()
            starts = [at for a, b in zip([0, *ends], ends, strict=False) for at in range(a, b, BLOCK)]
            vectors = matrix(batch.column("vector"), dims)
            sides = [pa.array(list(f.reduceat(vectors, starts, axis=0)), pa.list_(pa.float64())) for f in (np.minimum, np.maximum)] if starts else []
            if starts:
                yield pa.RecordBatch.from_arrays([batch.column("file").take(pa.array(starts)), *sides], names=["file", "low", "high"])

    return checkpoint(stored.select("file", "vector").mapInArrow(bound, "file int, low array<double>, high array<double>"))


@dataclass
class Search:
    """What a group of anchors looks for: the best ``count`` scores within each window, in rows of the same or of other labels.

    ``least`` and ``most`` bound the windows of each anchor (anchors x windows).
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    least: np.ndarray
    most: np.ndarray
    same_label: bool
    count: int

    def needs(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The anchors for which a block with this zone map may hold a score within a window."""
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        top, bottom = up @ high + down @ low, up @ low + down @ high
        return np.flatnonzero(((top[:, None] >= self.least) & (bottom[:, None] <= self.most)).any(axis=1))

    def best(self, anchors: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids (anchors x windows x count) of a block's best rows, ties by the smaller id."""
        order = np.argsort(ids, kind="stable")
        ids, labels, vectors = ids[order], labels[order], vectors[order]
        scores = self.vectors[anchors] @ vectors.T
        fits = (self.labels[anchors][:, None] == labels) == self.same_label
        fits &= self.ids[anchors][:, None] != ids
        # Score and place in one number, so that one partial sort settles ties too.
        keys = scores.astype(np.int64) * len(ids) + np.arange(len(ids))[::-1]
        take = min(self.count, len(ids))
        found_scores = np.full((len(anchors), self.least.shape[1], self.count), NONE, np.int64)
        found_ids = np.zeros_like(found_scores)
        for w in range(self.least.shape[1]):
            inside = fits & (scores >= self.least[anchors, w, None]) & (scores <= self.most[anchors, w, None])
            key = np.where(inside, keys, NONE * len(ids))
            top = -np.sort(np.partition(-key, take - 1, axis=1)[:, :take], axis=1)
            found_scores[:, w, :take] = top // len(ids)
            found_ids[:, w, :take] = ids[len(ids) - 1 - top % len(ids)]
        return found_scores, found_ids


def better(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` of the last axis by falling score, then id."""
    order = np.lexsort((ids, -scores), axis=-1)[..., :count]
    return np.take_along_axis(scores, order, -1), np.take_along_axis(ids, order, -1)


def find_best(stored: DataFrame, zones: DataFrame, search: Search) -> DataFrame:
    """Per ``anchor`` and ``window`` (their numbers in ``search``) the ``best`` rows: minus their score, and their id."""
    shared = stored.sparkSession.sparkContext.broadcast(search)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(batch.column("low").to_pylist(), batch.column("high").to_pylist(), strict=True)
            needed = [len(shared.value.needs(np.array(low), np.array(high))) > 0 for low, high in sides]
            yield batch.select(["file"]).filter(pa.array(needed, pa.bool_()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        want = shared.value
        scores = np.full((*want.least.shape, want.count), NONE, np.int64)
        ids = np.zeros_like(scores)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                vectors = matrix(part.column("vector"), want.vectors.shape[1])
                anchors = want.needs(vectors.min(axis=0), vectors.max(axis=0))
                if len(anchors):
                    new = want.best(anchors, part.column("vec_id").to_numpy(), part.column("label").to_numpy(), vectors)
                    both = (np.concatenate([old[anchors], more], -1) for old, more in zip((scores, ids), new, strict=True))
                    scores[anchors], ids[anchors] = better(*both, want.count)
        anchor, window, rank = np.nonzero(scores > NONE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (anchor, window, -scores[anchor, window, rank], ids[anchor, window, rank])], names=["anchor", "window", "minus", "id"]
        )

    files = [r["file"] for r in zones.mapInArrow(choose, "file int").distinct().collect()]
    found = stored.where(F.col("file").isin(files)).mapInArrow(scan, "anchor long, window long, minus long, id long")
    # Each task sends no more than the best of its rows.
    best = F.slice(F.sort_array(F.collect_list(F.struct("minus", "id"))), 1, search.count)
    return found.groupBy("anchor", "window").agg(best.alias("best"))


def find_positives(stored: DataFrame, zones: DataFrame, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each anchor's best rows with its label (anchors x ``POSITIVES``)."""
    search = Search(ids, labels, vectors, np.full((len(ids), 1), -np.inf), np.full((len(ids), 1), np.inf), True, POSITIVES)
    # The anchors are neighbours on the curve; what they find among themselves tells which scores are too low.
    among = search.best(np.arange(len(ids)), ids, labels, vectors)[0][:, :, -1]
    search.least = np.where(among > NONE, among, -np.inf)
    scores = np.full((len(ids), POSITIVES), NONE, np.int64)
    found = np.zeros_like(scores)
    for row in find_best(stored, zones, search).toArrow().to_pylist():
        for rank, hit in enumerate(row["best"]):
            scores[row["anchor"], rank], found[row["anchor"], rank] = -hit["minus"], hit["id"]
    return scores, found


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Per anchor, positive and rank a hard negative: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` selects anchors by
    these.  Scores are inner products of the vectors as integers (see ``as_integers``).  An
    anchor's positives are the ``POSITIVES`` best other rows with its label.  Negatives have another label and score from 80 to
    100 % of the positive; the ``NEGATIVES`` best are returned, ties by the smaller id, fewer if there are
    no more.  Positives with a negative score have no negatives.  Repeated rows count each, but rows with the
    anchor's id are no partners.  Shorter vectors are filled up with zeros.
    """
    spark = vectors.sparkSession
    rows = as_integers(vectors)
    size = rows.agg(F.max(F.size("vector")).alias("dims"), F.count("*").alias("n")).first()
    dims = size["dims"] or 0
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    path = work_path(spark, "negatives", uuid.uuid4().hex)
    spark.createDataFrame([], schema).write.parquet(path)
    placed = along_curve(rows, dims)
    stored = store_in_order(placed, min(MOST_FILES, size["n"] // FILE_ROWS + 1))
    zones = zone_maps(stored, dims)
    chosen = placed.where(is_anchor)
    groups = chosen.count() // GROUP + 1
    anchors = store_in_order(chosen, groups)
    for group in range(groups):
        own = anchors.where(F.col("file") == group).drop("file").distinct().toArrow().combine_chunks()
        if not own.num_rows:
            continue
        ids, labels = own.column("vec_id").to_numpy(), own.column("label").to_numpy()
        own_vectors = matrix(own.column("vector").combine_chunks(), dims)
        scores, positives = find_positives(stored, zones, ids, labels, own_vectors)
        known = scores > NONE
        least, most = np.where(known, -(-LEAST * scores // 100), np.inf), np.where(known, MOST * scores // 100, -np.inf)
        best = find_best(stored, zones, Search(ids, labels, own_vectors, least, most, False, NEGATIVES))
        anchor, window = np.nonzero(known)
        pairs = pa.table({
            "anchor": anchor, "window": window, "anchor_id": ids[anchor], "positive_id": positives[known], "positive_score": scores[known],
        })
        # At most POSITIVES rows per anchor of the group.
        named = best.join(F.broadcast(spark.createDataFrame(pairs)), ["anchor", "window"]).select("*", F.posexplode("best").alias("at", "hit"))
        named.select(
            "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias("negative_id"),
            "positive_score", (-F.col("hit.minus")).alias("negative_score"),
        ).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
