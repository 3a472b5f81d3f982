"""Exact search for the highest inner products by distributed histogram selection.

Every query is scored against every vector, but scores are never stored or sorted.
Each pass counts them in bins over the range that holds a query's k-th highest
score; the counts of all shards together tell in which bin it lies, and the next
pass divides that bin. Once the k-th score is known, a last pass keeps what
reaches it, and ties go to the smaller id.

A shard reports only bins down to its own k-th highest score. The global one can't
lie below, so the result is exact, and what is shuffled depends on k and on the
number of shards and queries alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tallyhall.llm.vectors import against_shards, in_shards, matrix, ranked, same_width, shard_number, usable
from tallyhall.sources.tables import materialize, new_workspace

BINS = 1024
LARGEST = 1 << 61
ROWS_AT_ONCE = 1 << 22


def scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact; beyond ``LARGEST`` they count as that."""
    queries, rows = same_width(queries, rows)
    most = float(np.abs(queries.astype(float)).max(initial=0)) * float(np.abs(rows.astype(float)).max(initial=0))
    if most * queries.shape[1] < 2**53:
        return (queries.astype(float) @ rows.astype(float).T).astype(np.int64)
    exact = queries.astype(object) @ rows.astype(object).T
    return np.clip(exact, -LARGEST, LARGEST).astype(np.int64)


def _blocks(queries: pd.DataFrame, rows: pd.DataFrame):
    """Some queries at a time with their scores and which of these count."""
    if queries.empty or rows.empty:
        return
    values, ids = matrix(rows["vector"], np.int64), rows["id"].to_numpy(np.int64)
    for at in range(0, len(queries), max(1, ROWS_AT_ONCE // len(rows))):
        some = queries.iloc[at : at + max(1, ROWS_AT_ONCE // len(rows))]
        yield some, ids, scores(matrix(some["vector"], np.int64), values), some["id"].to_numpy(np.int64)[:, None] != ids


def top_scores(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of each query.

    Both tables have an id and an array of whole numbers. Rows with the query's
    own id are no candidates; if fewer than ``k`` are left, all are returned.
    Null vectors and those with null components take no part. A query id that
    occurs twice is searched once, with the smaller vector.
    """
    spark = vectors.sparkSession
    rows = usable(vectors)
    count, longest = rows.agg(F.count(F.lit(1)), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))).first()
    shards = shard_number(count)
    rows = materialize(in_shards(rows, shards), new_workspace(spark, "search-rows"))
    asked = materialize(usable(queries).groupBy("id").agg(F.min("vector").alias("vector")), new_workspace(spark, "search-queries"))
    asked_count = asked.count()
    reach = min(LARGEST, int((longest or 0.0) * 1.001) + 1)  # no inner product of two vectors exceeds the longest one's square

    def count_bins(some_queries: pd.DataFrame, some_rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for some, _, score, counts in _blocks(some_queries, some_rows):
            low, step, width = (some[c].to_numpy(np.int64)[:, None] for c in ("low", "step", "width"))
            at = (score - low) // step
            counts &= (score >= low) & (score - low < width)
            query = np.nonzero(counts)[0]
            n = np.bincount(query * BINS + at[counts], minlength=len(some) * BINS).reshape(-1, BINS)
            above = n[:, ::-1].cumsum(axis=1)[:, ::-1] - n
            query, bin_ = np.nonzero((n > 0) & (above < k))
            found.append(pd.DataFrame({"id": some["id"].to_numpy()[query], "bin": bin_, "n": n[query, bin_]}))
        return pd.concat(found) if found else pd.DataFrame({"id": [], "bin": [], "n": []})

    def keep(some_queries: pd.DataFrame, some_rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        some_rows = some_rows.sort_values("id")
        for some, ids, score, counts in _blocks(some_queries, some_rows):
            least = some["low"].to_numpy(np.int64)[:, None]
            tie = counts & (score == least)
            query, row = np.nonzero(counts & (score > least) | tie & (tie.cumsum(axis=1) <= k))  # ids ascend
            found.append(pd.DataFrame({"query_id": some["id"].to_numpy()[query], "vec_id": ids[row], "score": score[query, row]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    width = 2 * reach + 1
    step = -(-width // BINS)
    bounds = asked.select("id", "vector", F.lit(-reach).cast("long").alias("low"), F.lit(0).cast("long").alias("above"))
    while True:
        ranges = bounds.withColumns({"step": F.lit(step).cast("long"), "width": F.lit(width).cast("long")})
        counted = against_shards(ranges, rows, shards, asked_count, count_bins, "id long, bin int, n long")
        downward = W.partitionBy("id").orderBy(F.desc("bin"))
        bins = counted.groupBy("id", "bin").agg(F.sum("n").alias("n")).withColumn("upto", F.sum("n").over(downward))
        bins = bins.join(bounds.select("id", "low", "above"), "id")
        enough = F.max(F.when(F.col("above") + F.col("upto") >= k, F.struct("bin", "upto", "n")))
        last = F.min(F.struct("bin", "upto", "n"))  # fewer than k candidates: the lowest score
        hit = bins.groupBy("id", "low", "above").agg(F.coalesce(enough, last).alias("hit"))
        narrowed = hit.select(
            "id", (F.col("low") + F.col("hit.bin").cast("long") * F.lit(step)).alias("low"), (F.col("above") + F.col("hit.upto") - F.col("hit.n")).alias("above")
        )
        bounds = materialize(asked.join(narrowed, "id"), new_workspace(spark, "search-bounds"))
        if step == 1:
            break
        width, step = step, -(-step // BINS)
    return ranked(against_shards(bounds, rows, shards, asked_count, keep, "query_id long, vec_id long, score long"), k)
