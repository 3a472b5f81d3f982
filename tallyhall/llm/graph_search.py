"""Approximate nearest neighbours by navigable small-world graphs.

Vectors are dealt to shards by a hash. Each shard gets a hierarchical graph: every
node is in the base layer, and each layer above holds a fraction of the one below.
A search walks from the top layer down, always towards the query, with a beam of
the best nodes found. Nodes are numbered so that a layer's are the first ones;
links are stored as flat arrays of node numbers. Every query searches every shard,
and the shards' results are merged.

Nodes are inserted in growing batches, and whole batches of queries walk a graph in
step, so that the work is done on arrays. Nearness is the largest inner product: one
more component makes all vectors of a shard equally long, after which the nearest
by distance is the one with the largest product. Equal vectors share a node.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.vectors import against_shards, in_shards, matrix, ranked, same_width, shard_number, usable
from tallyhall.sources.tables import materialize, new_workspace

LINKS = 24
BEAM = 64
STEP_NODES = 3
LAYER_SHARE = 16
TOP_NODES = 64
BATCH = 512
IN_STEP = 256
INDEX = "shard int, width int, layers array<int>, vectors binary, links binary, starts binary, ids binary"


def _products(queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Inner products of each query with its own nodes."""
    return np.matmul(nodes, queries[:, :, None])[:, :, 0]


def _diverse(points: np.ndarray, near: np.ndarray, distance: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Up to ``LINKS`` of each point's candidates (-1: none), preferring those not close to a chosen one."""
    order = np.argsort(distance, axis=1, kind="stable")
    near, distance = np.take_along_axis(near, order, 1), np.take_along_axis(distance, order, 1)
    values = vectors[near]
    squares = (values**2).sum(axis=2)
    between = squares[:, :, None] + squares[:, None, :] - 2 * np.matmul(values, values.transpose(0, 2, 1))
    chosen = np.zeros(near.shape, bool)
    for i in range(near.shape[1]):
        closest = np.where(chosen, between[:, i], np.inf).min(axis=1)
        chosen[:, i] = np.isfinite(distance[:, i]) & (distance[:, i] < closest) & (chosen.sum(axis=1) < LINKS)
    rank = np.where(np.isfinite(distance), np.where(chosen, 0, 1), 2)
    first = np.argsort(rank, axis=1, kind="stable")[:, :LINKS]
    links = np.where(np.take_along_axis(rank, first, 1) < 2, np.take_along_axis(near, first, 1), -1)
    return np.pad(links, ((0, 0), (0, LINKS - links.shape[1])), constant_values=-1)


def _walk(queries: np.ndarray, entry: np.ndarray, links: np.ndarray, vectors: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes found for each query and their distances, nearest first."""
    count, rows = len(queries), np.arange(len(queries))[:, None]
    own = (queries**2).sum(axis=1)[:, None]
    seen = np.zeros((count, len(links) + 1), bool)
    seen[:, -1] = True  # where -1 points
    seen[rows, entry] = True
    near = entry
    distance = own + (vectors[near] ** 2).sum(axis=2) - 2 * _products(queries, vectors[near])
    done = np.zeros(near.shape, bool)
    while True:
        todo = np.argsort(done, axis=1, kind="stable")[:, :STEP_NODES]
        fresh = ~np.take_along_axis(done, todo, 1)
        if not fresh.any():
            return near, distance
        np.put_along_axis(done, todo, True, 1)
        found = np.where(fresh[:, :, None], links[np.take_along_axis(near, todo, 1)], -1).reshape(count, -1)
        found.sort(axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[seen[rows, found]] = -1
        seen[rows, found] = True
        values = vectors[found]
        away = np.where(found < 0, np.inf, own + (values**2).sum(axis=2) - 2 * _products(queries, values))
        near, distance = np.concatenate([near, found], 1), np.concatenate([distance, away], 1)
        done = np.concatenate([done, found < 0], 1)
        best = np.argsort(distance, axis=1, kind="stable")[:, :beam]
        near, distance, done = (np.take_along_axis(x, best, 1) for x in (near, distance, done))


class Graph:
    """Layers of links over the same vectors; ``layers`` holds their sizes, the base layer last."""

    def __init__(self, vectors: np.ndarray, layers: list[int], links: list[np.ndarray]):
        self.vectors, self.layers, self.links = vectors, layers, links

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        layers = [len(vectors)]
        while layers[0] > TOP_NODES * LAYER_SHARE:
            layers.insert(0, layers[0] // LAYER_SHARE)
        graph = cls(vectors, [], [])
        for size in layers:
            graph._add_layer(size)
        return graph

    def _add_layer(self, size: int) -> None:
        links = np.full((size, LINKS), -1, np.int32)
        start = 0
        while start < size:
            end = min(size, start + min(BATCH, max(start, IN_STEP)))
            new = np.arange(start, end)
            squares = (self.vectors[start:end] ** 2).sum(axis=1)
            away = squares[:, None] + squares - 2 * self.vectors[start:end] @ self.vectors[start:end].T
            np.fill_diagonal(away, np.inf)
            close = np.argsort(away, axis=1, kind="stable")[:, : 2 * LINKS]
            near, distance = close + start, np.take_along_axis(away, close, 1)
            if start:
                old, old_distance = self._descend(self.vectors[start:end], links[:start], BEAM)
                near, distance = np.concatenate([near, old], 1), np.concatenate([distance, old_distance], 1)
            links[start:end] = _diverse(new, near, distance, self.vectors)
            self._link_back(links, new)
            start = end
        self.layers.append(size)
        self.links.append(links)

    def _link_back(self, links: np.ndarray, new: np.ndarray) -> None:
        """Let the neighbours of new nodes link to them, keeping the most useful links of each."""
        source = np.repeat(new, LINKS)
        target = links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        away = ((self.vectors[source] - self.vectors[target]) ** 2).sum(axis=1)
        order = np.lexsort((away, target))
        source, target = source[order], target[order]
        nodes, first, uses = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, uses)
        back = np.full((len(nodes), LINKS), -1, np.int64)
        kept = place < LINKS
        back[np.repeat(np.arange(len(nodes)), uses)[kept], place[kept]] = source[kept]
        for at in range(0, len(nodes), BATCH):
            some = nodes[at : at + BATCH]
            near = np.concatenate([links[some], back[at : at + BATCH]], 1)
            near.sort(axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            distance = ((self.vectors[near] - self.vectors[some][:, None]) ** 2).sum(axis=2)
            links[some] = _diverse(some, near, np.where(near < 0, np.inf, distance), self.vectors)

    def _descend(self, queries: np.ndarray, base: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Walk the finished layers from the top, then ``base`` with the given beam."""
        found = []
        for at in range(0, len(queries), IN_STEP):
            some = queries[at : at + IN_STEP]
            entry = np.zeros((len(some), 1), np.int64)
            for links in self.links:
                if links is not base:
                    nearest, _ = _walk(some, entry, links, self.vectors, 8)
                    inside = np.where(nearest < len(base), nearest, 0)
                    entry = inside[:, :1]
            found.append(_walk(some, entry, base, self.vectors, beam))
        width = min(near.shape[1] for near, _ in found)
        return np.concatenate([n[:, :width] for n, _ in found]), np.concatenate([d[:, :width] for _, d in found])

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Nodes near each query, nearest first; places without a node have -1."""
        near, distance = self._descend(queries, self.links[-1], beam)
        return np.where(np.isfinite(distance), near, -1)


def _equally_long(vectors: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))])


def build_index(vectors: DataFrame, shards: int) -> DataFrame:
    """One row for each shard of ``id, vector``: its vectors, links and ids as flat arrays."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        values, node = np.unique(matrix(rows["vector"]), axis=0, return_inverse=True)
        shuffled = np.random.default_rng(0).permutation(len(values))
        node = np.argsort(shuffled)[node.ravel()]
        values = values[shuffled]
        scale = max(np.abs(values).max(), 1e-300)
        graph = Graph.build(_equally_long(values / scale).astype(np.float32))
        ids = rows["id"].to_numpy(np.int64)[np.argsort(node, kind="stable")]
        starts = np.concatenate([[0], np.bincount(node, minlength=len(values)).cumsum()])
        links = np.concatenate(graph.links)
        flat = [a.tobytes() for a in (values, links, starts.astype(np.int64), ids)]
        return pd.DataFrame([[rows["shard"].iloc[0], values.shape[1], graph.layers, *flat]], columns=[c.split()[0] for c in INDEX.split(", ")])

    return in_shards(vectors, shards).groupBy("shard").applyInPandas(build, INDEX)


def nearest(vectors: DataFrame, queries: DataFrame, k: int, beam: int = BEAM) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products found for each query.

    Both tables have an id and an array of numbers. The scores are exact; a wider
    ``beam`` misses fewer neighbours. Rows with the query's own id are no
    candidates; if fewer than ``k`` are left, all are returned. Ties go to the
    smaller id. Null and zero vectors and those with null or non-finite components
    take no part. A query id that occurs twice is searched once, with the smaller
    vector.
    """
    spark = vectors.sparkSession
    some = lambda rows: usable(rows).where(F.exists("vector", lambda x: x != 0))
    rows = some(vectors)
    shards = shard_number(rows.count())
    index = materialize(build_index(rows, shards), new_workspace(spark, "graph-index"))
    asked = some(queries).groupBy("id").agg(F.min("vector").alias("vector"))

    def search(some_queries: pd.DataFrame, graphs: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        for shard in graphs.itertuples() if len(some_queries) else ():
            starts, ids = np.frombuffer(shard.starts, np.int64), np.frombuffer(shard.ids, np.int64)
            values = np.frombuffer(shard.vectors).reshape(-1, shard.width)
            links = np.split(np.frombuffer(shard.links, np.int32).reshape(-1, LINKS), np.cumsum(shard.layers)[:-1])
            asked_values, values = same_width(matrix(some_queries["vector"]), values)
            scale = max(np.abs(values).max(), 1e-300)
            graph = Graph(_equally_long(values / scale).astype(np.float32), list(shard.layers), links)
            length = np.maximum(np.abs(asked_values).max(axis=1, keepdims=True), 1e-300)
            scaled = np.column_stack([asked_values / length, np.zeros(len(asked_values))]).astype(np.float32)
            near = graph.search(scaled, max(beam, k + 1))
            query, place = np.nonzero(near >= 0)
            node = near[query, place]
            score = np.einsum("ij,ij->i", asked_values[query], values[node])
            held = np.minimum(starts[node + 1] - starts[node], k + 1)  # no more of equal vectors can be among the nearest
            offset = np.arange(held.sum()) - np.repeat(held.cumsum() - held, held)
            rows = pd.DataFrame(
                {
                    "query_id": some_queries["id"].to_numpy()[np.repeat(query, held)],
                    "vec_id": ids[np.repeat(starts[node], held) + offset],
                    "score": np.repeat(score, held),
                }
            )
            rows = rows[rows["query_id"] != rows["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
            found.append(rows.groupby("query_id").head(k))
        return pd.concat(found)

    query_count = asked.count()
    return ranked(against_shards(asked, index, shards, query_count, search, "query_id long, vec_id long, score double"), k)
