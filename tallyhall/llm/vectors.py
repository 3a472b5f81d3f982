"""Comparing a set of query vectors with all vectors, block by block."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_SHARDS = 16
SHARD_ROWS = 1 << 16
BLOCK_QUERIES = 1 << 12


def shard_number(rows: int) -> int:
    """Shards of at most about ``SHARD_ROWS`` rows, and enough to spread small tables."""
    return max(LEAST_SHARDS, -(-rows // SHARD_ROWS))


def usable(vectors: DataFrame) -> DataFrame:
    """``id, vector`` of the rows whose vector is present and holds only finite numbers.

    Spark orders NaN above infinity, so one comparison finds both.
    """
    named = vectors.toDF("id", "vector").where(F.col("id").isNotNull())
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return named.where(F.coalesce(finite, F.lit(False)))


def in_shards(vectors: DataFrame, shards: int) -> DataFrame:
    """Add ``shard``, dealt by a hash of the id."""
    return vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))


def matrix(vectors, kind=np.float64) -> np.ndarray:
    """Rows of numbers as a matrix; a shorter row counts as ending in zeros."""
    rows = [np.asarray(v, kind) for v in vectors]
    out = np.zeros((len(rows), max(map(len, rows), default=0)), kind)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def list_matrix(column: pa.ChunkedArray, kind=np.float64) -> np.ndarray:
    """A column of lists as a matrix; a shorter list counts as ending in zeros."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), lengths.max(initial=0)), kind)
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))


def against_shards(queries: DataFrame, shard_rows: DataFrame, shards: int, query_count: int, compare: Callable, schema: str) -> DataFrame:
    """``compare(queries, rows)`` for each block of queries and each shard, both as pandas tables.

    Queries go to every shard and a shard's rows to every block of queries, so a
    task holds one of each, however many there are.
    """
    blocks = max(1, -(-query_count // BLOCK_QUERIES))
    block = F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(blocks)).cast("int")
    left = queries.withColumn("block", block).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    right = shard_rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInPandas(compare, schema)


def past_shards(queries: DataFrame, rows: DataFrame, shards: int, compare: Callable[[pa.Table, pa.Table], Iterable[pa.Table]], schema: str) -> DataFrame:
    """What ``compare(some queries, a shard's rows)`` gives, for all queries and each shard.

    A task takes in the rows of a shard and then streams the queries past them, so each
    row is shuffled once and memory holds one shard and one batch of queries.
    """
    asked = queries.withColumns({"shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1))), "asks": F.lit(True)})
    both = in_shards(rows, shards).withColumn("asks", F.lit(False)).unionByName(asked, allowMissingColumns=True)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        for batch in batches:
            shard, asks = (batch[c].to_numpy(zero_copy_only=False) for c in ("shard", "asks"))
            starts = np.flatnonzero(np.diff(shard, prepend=-1) | np.diff(asks.astype(int), prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(shard)]):
                part = pa.Table.from_batches([batch.slice(start, end - start)])
                if shard[start] != current:
                    current, held = shard[start], []
                if not asks[start]:
                    held.append(part)
                elif held:
                    held = [pa.concat_tables(held)]
                    for found in compare(part, held[0]):
                        yield from found.to_batches()

    return both.repartition(shards, "shard").sortWithinPartitions("shard", "asks").mapInArrow(stream, schema)


def ranked(found: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest scores of each query, ties to the smaller id."""
    from pyspark.sql import Window as W

    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
