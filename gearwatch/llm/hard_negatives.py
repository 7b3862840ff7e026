"""Rows of other classes that are nearly as close to an anchor as its own class is.

Vectors are compared by whole-number inner products.  Each is stored with a one-bit
code: it is turned by a fixed random rotation and only the signs are kept, with how well
the signs follow the vector (alignment) and what they miss (residual).  Counting bits
gives an estimate of an inner product, and the Cauchy-Schwarz inequality says how far off
it can be at most.  Only pairs whose range of possible values reaches what an anchor
already has are scored in full, so the result is exact.

Anchors are taken in blocks of bounded size.  A block is sent to all tasks, each task
keeps the best rows it sees for every anchor, and these are united in groups of anchors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch.session import ensure_checkpoint_dir, read_input

#: About how many anchors are sent to the tasks at once.
ANCHOR_BLOCK = 1 << 15
#: Pairs estimated and pairs scored at once; both bound a task's memory.
TILE_PAIRS, SCORED_PAIRS = 1 << 19, 1 << 16
#: Anchors whose finds are united in one group.
UNITED = 256
PLANES = 8
CODED = "vec_id long, label int, vector array<long>, code array<long>, alignment double, residual double"
FOUND = "part int, groups array<long>, scores array<long>, ids array<long>"
NONE = np.iinfo(np.int64).min


def rotation(dims: int) -> np.ndarray:
    """A random rotation, the same on every machine."""
    return np.linalg.qr(np.random.default_rng(11).standard_normal((dims, dims)))[0]


def matrix(column: pa.Array, dims: int, kind=np.int64) -> np.ndarray:
    """Lists as rows of equal length; missing numbers at the end are 0."""
    ends = column.offsets.to_numpy()
    sizes = np.diff(ends)
    out = np.zeros((len(column), dims), dtype=kind)
    out[np.arange(dims) < sizes[:, None]] = column.values.to_numpy(zero_copy_only=False)[ends[0]:ends[-1]]
    return out


def lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))


def code_vectors(rows: DataFrame, dims: int) -> DataFrame:
    """Add each vector's one-bit code, alignment and residual."""
    def run(batches):
        turn = rotation(dims)
        for batch in batches:
            vectors = matrix(batch.column(2), dims)
            turned = vectors @ turn
            codes = np.packbits(turned > 0, axis=1, bitorder="little").view(np.int64)
            alignment = np.abs(turned).sum(axis=1) / np.sqrt(dims)
            residual = np.sqrt(np.maximum(0, (turned ** 2).sum(axis=1) - alignment ** 2))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], lists(vectors), lists(codes), pa.array(alignment), pa.array(residual)],
                                             names=["vec_id", "label", "vector", "code", "alignment", "residual"])
    return rows.mapInArrow(run, CODED)


class Anchors:
    """A block of anchors, prepared for estimates by counting bits."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.dims = vectors.shape[1]
        turned = vectors @ rotation(self.dims)
        self.low = turned.min(axis=1)
        self.step = np.maximum(np.ptp(turned, axis=1), 1e-9) / (2 ** PLANES - 1)
        levels = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        self.planes = [np.packbits((levels >> p) & 1 == 1, axis=1, bitorder="little").view(np.uint64) for p in range(PLANES)]
        rounded = self.low[:, None] + self.step[:, None] * levels
        self.total = rounded.sum(axis=1)
        self.length = np.sqrt((turned ** 2).sum(axis=1))
        self.rounding = np.sqrt(((turned - rounded) ** 2).sum(axis=1))

    def bounds(self, own: np.ndarray, codes: np.ndarray, alignment: np.ndarray, residual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest inner product that each of the anchors ``own`` can have with each coded row."""
        ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
        weighted = np.zeros((len(own), len(codes)))
        for p, plane in enumerate(self.planes):
            for word in range(codes.shape[1]):
                weighted += np.bitwise_count(plane[own, word][:, None] & codes[None, :, word]) * float(1 << p)
        along = (2 * (self.low[own][:, None] * ones + self.step[own][:, None] * weighted) - self.total[own][:, None]) / np.sqrt(self.dims)
        rounding = self.rounding[own][:, None]
        across = np.sqrt(np.maximum(0, self.length[own][:, None] ** 2 - np.maximum(0, np.abs(along) - rounding) ** 2))
        # The last term covers the rounding of floating-point numbers.
        apart = residual * across + alignment * rounding + 1e-9 * self.length[own][:, None] * (alignment + residual) + 1e-6
        return alignment * along - apart, alignment * along + apart

    def scores(self, own: np.ndarray, vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Exact inner products of pairs of an anchor and a row."""
        parts = [np.einsum("ij,ij->i", self.vectors[own[i:i + SCORED_PAIRS]], vectors[rows[i:i + SCORED_PAIRS]])
                 for i in range(0, len(own), SCORED_PAIRS)]
        return np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)


class Best:
    """The first few rows of every group, by score and then by id."""

    def __init__(self, groups: int, size: int):
        self.size, self.last = size, np.full(groups, NONE)
        self.groups = self.scores = self.ids = np.zeros(0, dtype=np.int64)

    def add(self, groups: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        if not len(groups):
            return
        groups, scores, ids = (np.concatenate(x) for x in [(self.groups, groups), (self.scores, scores), (self.ids, ids)])
        order = np.lexsort((ids, -scores, groups))
        groups, scores, ids = groups[order], scores[order], ids[order]
        self.rank = np.arange(len(groups)) - np.searchsorted(groups, groups)
        kept = self.rank < self.size
        self.groups, self.scores, self.ids, self.rank = groups[kept], scores[kept], ids[kept], self.rank[kept]
        full = self.rank == self.size - 1
        self.last[self.groups[full]] = self.scores[full]


def scan(batches, anchors: Anchors, size: int, positives: np.ndarray | None, least: int):
    """A task's best rows of every anchor's own class, or, given positive scores, of the other classes per positive."""
    slots = 1 if positives is None else positives.shape[1]
    best = Best(len(anchors.ids) * slots, size)
    for batch in batches:
        ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        vectors, codes = matrix(batch.column(2), anchors.dims), matrix(batch.column(3), anchors.dims // 64).view(np.uint64)
        alignment, residual = batch.column(4).to_numpy(), batch.column(5).to_numpy()
        for label in np.unique(anchors.labels):
            rows = np.flatnonzero((labels == label) == (positives is None))
            own = np.flatnonzero(anchors.labels == label)
            tile = max(1, TILE_PAIRS // max(1, len(rows)))
            for start in range(0, len(own) if len(rows) else 0, tile):
                part = own[start:start + tile]
                low, high = anchors.bounds(part, codes[rows], alignment[rows], residual[rows])
                if positives is None:
                    if len(rows) > size:
                        # One of the first rows may be the anchor itself.
                        sure = np.partition(low, -size - 1, axis=1)[:, -size - 1]
                        high[high < sure[:, None]] = -np.inf
                    possible = (high >= best.last[part][:, None]) & (high > -np.inf)
                else:
                    possible = np.zeros(low.shape, dtype=bool)
                    for slot in range(slots):
                        top = positives[part, slot]
                        floor = np.maximum(top * (least / 100), best.last[part * slots + slot])
                        possible |= (top > NONE)[:, None] & (high >= floor[:, None]) & (low <= top[:, None])
                a, r = np.nonzero(possible)
                a, r = part[a], rows[r]
                scores = anchors.scores(a, vectors, r)
                if positives is None:
                    other = ids[r] != anchors.ids[a]
                    best.add(a[other], scores[other], ids[r[other]])
                else:
                    for slot in range(slots):
                        top = positives[a, slot]
                        fits = (top > NONE) & (scores <= top)
                        fits[fits] = 100 * scores[fits] >= least * top[fits]
                        best.add(a[fits] * slots + slot, scores[fits], ids[r[fits]])
    part = best.groups // (UNITED * slots)
    cuts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(cuts, np.append(cuts[1:], len(part))):
        yield pa.RecordBatch.from_pylist([{"part": int(part[start]), "groups": best.groups[start:end], "scores": best.scores[start:end],
                                           "ids": best.ids[start:end]}], schema=pa.schema(
            [("part", pa.int32()), *[(n, pa.list_(pa.int64())) for n in ("groups", "scores", "ids")]]))


def find_best(coded: DataFrame, anchors, size: int, positives: np.ndarray | None = None, least: int = 0) -> DataFrame:
    """(group, rank from 0, score, id): the best rows of each anchor, or of each anchor and positive."""
    shared = coded.sparkSession.sparkContext.broadcast((anchors, positives))

    def search(batches):
        yield from scan(batches, Anchors(*shared.value[0]), size, shared.value[1], least)

    def unite(table: pa.Table) -> pa.Table:
        flat = [table[n].combine_chunks().flatten().to_numpy() for n in ("groups", "scores", "ids")]
        first = flat[0].min()
        best = Best(int(flat[0].max() - first) + 1, size)
        best.add(flat[0] - first, *flat[1:])
        return pa.table({"group": best.groups + first, "rank": best.rank, "score": best.scores, "id": best.ids})

    return coded.mapInArrow(search, FOUND).groupBy("part").applyInArrow(unite, "group long, rank long, score long, id long")


def mine_hard_negatives(rows: DataFrame, is_anchor, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its closest rows of the same label, the closest rows of other labels within a margin.

    ``rows`` has ``vec_id``, ``label`` and ``vector``, whole numbers whose inner products fit 64 bits (a shorter
    vector counts as followed by zeros); rows with a null in any of these take no part.  ``is_anchor`` is a condition
    on them.  A negative's score is at least ``least_percent`` of the positive's and not above it.  Equal scores are
    ordered by id.  Rows that share an id are one anchor, but each can be found.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    whole = rows.where("vec_id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
    whole = whole.selectExpr("cast(vec_id as long) as vec_id", "cast(label as int) as label", "cast(vector as array<long>) as vector")
    longest = whole.agg(F.max(F.size("vector"))).first()[0] or 0
    dims = max(64, -(-longest // 64) * 64)
    coded = code_vectors(whole, dims).checkpoint()
    anchors = coded.where(is_anchor).select("vec_id", "label", "vector")
    blocks = -(-anchors.count() // ANCHOR_BLOCK)
    found = []
    for block in range(blocks):
        table = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).dropDuplicates(["vec_id"]).toArrow().combine_chunks()
        if not table.num_rows:
            continue
        ids = table["vec_id"].to_numpy()
        own = (ids, table["label"].to_numpy(), matrix(table["vector"].chunk(0), dims))
        closest = find_best(coded, own, positives).toArrow()
        at = closest["group"].to_numpy(), closest["rank"].to_numpy()
        scores, partners = np.full((len(ids), positives), NONE), np.zeros((len(ids), positives), dtype=np.int64)
        scores[at], partners[at] = closest["score"].to_numpy(), closest["id"].to_numpy()

        def named(batches, ids=ids, scores=scores.ravel(), partners=partners.ravel()):
            for batch in batches:
                group = batch.column(0).to_numpy()
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids[group // positives]), pa.array(partners[group]), pa.array((batch.column(1).to_numpy() + 1).astype(np.int32)),
                    batch.column(3), pa.array(scores[group]), batch.column(2)], names=[f.split()[0] for f in result.split(", ")])

        found.append(find_best(coded, own, negatives, scores, least_percent).mapInArrow(named, result).checkpoint())
    if not found:
        return rows.sparkSession.createDataFrame([], result)
    together = found[0]
    for more in found[1:]:
        together = together.union(more)
    return together


def labelled_vectors(embeddings: DataFrame) -> DataFrame:
    """Whole-number vectors, 256 to the unit, of rows with a label and only finite components.

    Every seventh id gets the next of the ten labels, so that some rows are mislabelled.
    """
    finite = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('Infinity'))"
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return embeddings.where(finite).select("vec_id", label.alias("label"), F.expr("transform(embedding, x -> floor(256 * double(x)))").alias("vector"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector, searched among all."""
    return mine_hard_negatives(labelled_vectors(read_input(spark, folder, "embeddings")), F.col("vec_id") % 100 == 0)
