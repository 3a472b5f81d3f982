"""Hard negatives for contrastive training, by exact whole-number inner products.

Scores of anchors and candidates come tile by tile from Strassen's recursive matrix
product. What a tile contributes goes into bounded heaps: one for the positives of each
anchor, and one for each positive's window of negative scores. Heaps of different tiles
and shards merge, so no score is stored beyond its tile.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.llm.vectors import list_matrix, past_shards, same_width, shard_number
from tallyhall.sources.tables import materialize, new_workspace

LEAF = 32
TILE_ANCHORS = 256
TILE_ROWS = 2048
LARGEST = 1 << 59  # nine times this still fits 64 bits
WINDOW = (3, 9)  # tenths of the positive's score


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two matrices of whole numbers by seven half-size products at each level.

    Odd sizes are padded with zeros. Sums are 64-bit and exact. At the leaves floating
    point is used where no sum can be too large for it.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        if a.dtype == object or float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * inner >= 2**53:
            return a @ b
        return (a.astype(float) @ b.astype(float)).astype(np.int64)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    i, j, k = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]
    m1 = strassen(a11 + a22, b11 + b22)
    m2 = strassen(a21 + a22, b11)
    m3 = strassen(a11, b12 - b22)
    m4 = strassen(a22, b21 - b11)
    m5 = strassen(a11 + a12, b22)
    m6 = strassen(a21 - a11, b11 + b12)
    m7 = strassen(a12 - a22, b21 + b22)
    product = np.empty((2 * i, 2 * k), a.dtype)
    product[:i, :k] = m1 + m4 - m5 + m7
    product[:i, k:] = m3 + m5
    product[i:, :k] = m2 + m4
    product[i:, k:] = m1 - m2 + m3 + m6
    return product[:rows, :columns]


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two matrices; beyond ``LARGEST`` they count as that."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**56:  # leaves room for the sums on the way
        return strassen(a, b.T)
    return np.clip(strassen(a.astype(object), b.T.astype(object)), -LARGEST, LARGEST).astype(np.int64)


class Heaps:
    """For each of ``count`` owners the ``size`` best entries offered so far: highest score, then smallest id."""

    def __init__(self, count: int, size: int):
        self.size = size
        self.scores = np.full((count, size), np.iinfo(np.int64).min)
        self.ids = np.full((count, size), np.iinfo(np.int64).max)
        self.filled = np.zeros((count, size), bool)

    def offer(self, scores: np.ndarray, ids: np.ndarray, fits: np.ndarray) -> None:
        """Offer every owner its row of ``scores``, as far as ``fits``; ``ids`` ascend."""
        fits = fits & (~self.filled[:, -1:] | (scores >= self.scores[:, -1:]))
        crowded = np.flatnonzero(fits.sum(axis=1) > 4 * self.size)
        if crowded.size:  # only the best of this tile can enter
            some = np.where(fits[crowded], scores[crowded], np.iinfo(np.int64).min)
            least = np.partition(some, -self.size, axis=1)[:, -self.size, None]
            ties = fits[crowded] & (some == least)
            fits[crowded] &= (some > least) | ties & (ties.cumsum(axis=1) <= self.size)
        owners, at = np.nonzero(fits)
        touched = np.unique(owners)
        if not touched.size:
            return
        old_owners, old_at = np.nonzero(self.filled[touched])
        owner = np.concatenate([touched[old_owners], owners])
        score = np.concatenate([self.scores[touched][old_owners, old_at], scores[owners, at]])
        id_ = np.concatenate([self.ids[touched][old_owners, old_at], ids[at]])
        order = np.lexsort((id_, -score, owner))
        owner, score, id_ = owner[order], score[order], id_[order]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        keep = place < self.size
        spot = owner[keep], place[keep]
        self.scores[spot], self.ids[spot], self.filled[spot] = score[keep], id_[keep], True

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Owner, id and score of every entry."""
        owners, at = np.nonzero(self.filled)
        return owners, self.ids[owners, at], self.scores[owners, at]


def _tiles(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[pa.Table, Iterator[tuple]]]:
    """Some anchors at a time, each with the tiles of a shard: scores, ids, and which rows have the anchor's label."""
    ids = rows["id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    values, ids = list_matrix(rows["vector"], np.int64)[order], ids[order]
    asked = list_matrix(anchors["vector"], np.int64)
    values, asked = same_width(values, asked)
    _, label = np.unique(np.concatenate([rows["label"].to_numpy(), anchors["label"].to_numpy()]), return_inverse=True)
    label, own_label = label[: len(ids)][order], label[len(ids) :, None]

    def tiles(some: slice) -> Iterator[tuple]:
        for at in range(0, len(ids), TILE_ROWS):
            tile = slice(at, at + TILE_ROWS)
            yield inner_products(asked[some], values[tile]), ids[tile], label[tile] == own_label[some]

    for at in range(0, anchors.num_rows, TILE_ANCHORS):
        yield anchors.slice(at, TILE_ANCHORS), tiles(slice(at, at + TILE_ANCHORS))


def _merged(found: DataFrame, owner: list[str], size: int) -> DataFrame:
    """The ``size`` best entries of each owner's heaps, with their ``rank``."""
    best = Window.partitionBy(*owner).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10) -> DataFrame:
    """For each anchor and positive, the best-scoring rows of other labels that are clearly less alike.

    Both tables have an id, an array of whole numbers and a label. A score is the inner
    product with the anchor; higher ones come first, ties go to the smaller id. An anchor's
    positives are the first ``positives`` rows of its label with another id. A negative has
    another label and between 30 % and 90 % of the positive's score, ends included, so a
    positive below zero has none.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    Rows take no part if their id or label is null, or their vector is null or has null
    components; a shorter vector counts as ending in zeros. An anchor id that occurs twice
    is used once, with its smaller vector; repeated candidates all count. Scores beyond 2^59
    count as that.
    """
    spark = vectors.sparkSession

    def whole(table: DataFrame) -> DataFrame:
        named = table.toDF("id", "vector", "label").dropna(subset=["id", "label"])
        return named.where(F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False)))

    rows = whole(vectors)
    shards = shard_number(rows.count())
    asked = whole(anchors).groupBy("id").agg(F.min(F.struct("vector", "label")).alias("row")).select("id", "row.*")
    asked = materialize(asked, new_workspace(spark, "anchors"))

    def best_positives(some_anchors: pa.Table, some_rows: pa.Table) -> Iterable[pa.Table]:
        for some, tiles in _tiles(some_anchors, some_rows):
            heaps, own = Heaps(some.num_rows, positives), some["id"].to_numpy()[:, None]
            for scores, ids, alike in tiles:
                heaps.offer(scores, ids, alike & (ids != own))
            owners, ids, scores = heaps.entries()
            yield pa.table({"anchor_id": own[owners, 0], "id": ids, "score": scores})

    found = past_shards(asked, rows, shards, best_positives, "anchor_id long, id long, score long")
    chosen = _merged(found, ["anchor_id"], positives).groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives")  # at most ``positives`` of them
    )
    paired = asked.join(chosen, F.col("id") == F.col("anchor_id")).drop("anchor_id")
    paired = materialize(paired, new_workspace(spark, "anchors-with-positives"))

    def windows(some_anchors: pa.Table, some_rows: pa.Table) -> Iterable[pa.Table]:
        for some, tiles in _tiles(some_anchors, some_rows):
            counts = np.array([len(p) for p in some["positives"].to_pylist()])
            of = np.repeat(np.arange(some.num_rows), counts)
            pairs = [p for several in some["positives"].to_pylist() for p in several]
            place, id_, score = (np.array([p[c] for p in pairs], np.int64) for c in ("rank", "id", "score"))
            low, high = -(-WINDOW[0] * score // 10)[:, None], (WINDOW[1] * score // 10)[:, None]
            heaps = Heaps(len(pairs), negatives)
            for scores, ids, alike in tiles:
                scores = scores[of]
                heaps.offer(scores, ids, ~alike[of] & (scores >= low) & (scores <= high))
            owners, ids, scores = heaps.entries()
            anchor = some["id"].to_numpy()[of]
            yield pa.table(
                {"anchor_id": anchor[owners], "place": place[owners], "positive_id": id_[owners], "positive_score": score[owners], "id": ids, "score": scores}
            )

    found = past_shards(
        paired, rows, shards, windows, "anchor_id long, place long, positive_id long, positive_score long, id long, score long"
    )
    return _merged(found, ["anchor_id", "place"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
