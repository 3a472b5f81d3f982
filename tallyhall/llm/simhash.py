"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where more than half of its word shingles'
hashes have it set, so similar texts get fingerprints that differ in few bits.
Two fingerprints are linked if at most ``max_bits`` bits differ, and documents
joined by a chain of links form one group.

Links are found without comparing all pairs. Every distinct fingerprint gets a
table of its Hamming distances to fixed reference fingerprints (pivots). Two that
differ in k bits have distances to each pivot that differ by at most k. Pairs are
drawn from fingerprints that agree in enough equal segments, which every linked
pair does in at least one choice of segments. Of these, pairs with a larger
coordinate difference are discarded, and the survivors' bits are compared.

Where very many distinct fingerprints share segments (thousands of edited copies
of one page), pairs would grow with the square of their number. Those are linked
through midpoints instead: two fingerprints within two bits of each other have a
common neighbour within one bit of both, so grouping by neighbours finds the same
links with a fixed number of rows for each fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.memory import return_memory
from tallyhall.operators.components import connected_components
from tallyhall.sources.tables import materialize, new_workspace

SEED = 42
BITS = 64
PIVOTS = 16
CROWDED = 32
HASHES_AT_ONCE = 255 * 256


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 if it has no word.

    A-Z are lower-cased, words are parted by ASCII white space, and a text with
    fewer words than a shingle is one shingle. Repeated shingles count repeatedly.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words = [b" ".join(words)]
        shingle_words = 1
    total = len(words) - shingle_words + 1
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(shingle_words))))
    hashes = (xxh64_intdigest(shingle, SEED) for shingle in shingles)
    ones = np.zeros(BITS, np.int64)
    for _ in range(0, total, HASHES_AT_ONCE):
        some = np.fromiter(islice(hashes, HASHES_AT_ONCE), "<u8")
        rows = np.zeros((-(-len(some) // 255) * 255, 8), np.uint8)  # sums of 255 bits fit a byte
        rows[: len(some)] = some.view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(rows, axis=1, bitorder="little").reshape(-1, 255, BITS)
        ones += bits.sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """``fingerprint`` as a column."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")
        return_memory()

    return of(text)


def pivots(count: int = PIVOTS) -> list[int]:
    """Fixed reference fingerprints, spread at random."""
    return np.random.default_rng(SEED).integers(-(2**63), 2**63 - 1, count).tolist()


def distance(a: Column | str, b: Column | str) -> Column:
    """Number of differing bits of two fingerprints."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    return F.bit_count(a.bitwiseXOR(b))


def _segment_keys(max_bits: int) -> Column:
    """Keys of which any two fingerprints within ``max_bits`` share one: all choices of two equal segments."""
    parts = max_bits + 2
    edges = [round(i * BITS / parts) for i in range(parts + 1)]
    masks = [((1 << edges[i + 1]) - (1 << edges[i])) for i in range(parts)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in (a | b for a, b in combinations(masks, 2))]
    return F.array(
        *[F.struct(F.lit(i).alias("choice"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)]
    )


def near_links(fingerprints: DataFrame, max_bits: int = 2, crowded: int = CROWDED) -> DataFrame:
    """``a, b``: links that join the same fingerprints as all pairs within ``max_bits`` do.

    ``fingerprints`` has one column of distinct signed 64-bit numbers. Any pair
    within ``max_bits`` is linked directly or through a chain of such pairs.
    Groups of more than ``crowded`` fingerprints that share segments are linked
    through midpoints, which needs ``max_bits`` to be 2.
    """
    if max_bits != 2:
        raise ValueError("midpoints link fingerprints within two bits")
    tables = fingerprints.toDF("fp").select("fp", F.explode(_segment_keys(max_bits)).alias("key"))
    shared = tables.groupBy("key").count().where(F.col("count") > 1)
    rows = materialize(
        tables.join(shared, "key").select(
            "key", "fp", "count", F.array(*[distance("fp", F.lit(p)).cast("byte") for p in pivots()]).alias("distances")
        ),
        new_workspace(fingerprints.sparkSession, "pivot-tables"),
    )

    left = rows.where(F.col("count") <= crowded).select("key", F.col("fp").alias("a"), F.col("distances").alias("da"))
    right = left.select("key", F.col("a").alias("b"), F.col("da").alias("db"))
    apart = [F.abs(F.col("da")[i] - F.col("db")[i]) for i in range(PIVOTS)]
    close = left.join(right, "key").where((F.col("a") < F.col("b")) & (F.greatest(*apart) <= max_bits))
    pairs = close.where(distance("a", "b") <= max_bits).select("a", "b")

    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(BITS)])
    members = rows.where(F.col("count") > crowded).select("fp").distinct()
    around = members.select("fp", F.explode(F.transform(flips, lambda f: F.col("fp").bitwiseXOR(f))).alias("middle"))
    least = around.groupBy("middle").agg(F.min("fp").alias("least"))
    met = around.join(least, "middle").where(F.col("fp") != F.col("least")).select(F.col("least").alias("a"), F.col("fp").alias("b"))
    return pairs.unionByName(met).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    ``fingerprint`` is a signed 64-bit number, ``component_id`` the smallest
    ``doc_id`` that links reach, the document's own included. Texts without words,
    null ones among them, share fingerprint 0. Repeated rows each get their row. A
    null ``doc_id`` takes part in links but never names a group that has another.
    """
    spark = docs.sparkSession
    marked = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint")), new_workspace(spark, "fingerprints")
    )
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    linked = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    named = distinct.join(linked, distinct["fingerprint"] == linked["node"]).select("fingerprint", "component", "first_id")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = named.join(smallest, "component").select("fingerprint", "component_id")
    alone = (
        distinct.where(F.col("copies") > 1)
        .join(linked, distinct["fingerprint"] == linked["node"], "left_anti")
        .select("fingerprint", F.col("first_id").alias("component_id"))
    )
    return marked.join(groups.unionByName(alone), "fingerprint", "left").select(
        "doc_id", "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id")
    )
