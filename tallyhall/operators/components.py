"""Connected components of a graph too large for one machine.

Two star steps alternate until nothing changes. The first links every larger
neighbour of a node to the smallest node near it, the second links a node's
smaller neighbours to the smallest of them. Both keep the components and turn
them into stars around their smallest node; a chain of n nodes needs about
log n rounds. Every step is stored in the shared folder, which cuts the lineage and
survives lost executors. It also keeps the grouped minimum apart from the join that
uses it: the links of one node are then pre-aggregated for the first and can be
split among tasks for the second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.sources.tables import materialize, new_workspace


def _star_round(links: DataFrame) -> DataFrame:
    def stored(step: DataFrame) -> DataFrame:
        return materialize(step, new_workspace(links.sparkSession, "components"))

    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    near = stored(both.groupBy("high").agg(F.min("low").alias("least")))
    up = both.where(F.col("low") > F.col("high")).join(near, "high")
    large = stored(up.select(F.col("low").alias("high"), F.least("high", "least").alias("low")))
    roots = stored(large.groupBy("high").agg(F.min("low").alias("least")))
    moved = large.join(roots, "high").where(F.col("low") != F.col("least"))
    return stored(
        moved.select(F.col("low").alias("high"), F.col("least").alias("low"))
        .unionByName(roots.select("high", F.col("least").alias("low")))
        .distinct()
    )


def connected_components(edges: DataFrame, rounds: list | None = None) -> DataFrame:
    """``node, component`` for every node that occurs in ``edges``.

    ``edges`` has two columns of one ordered type; the component is its smallest
    node. Links to itself and links with a null are ignored, so a node that has
    no other link is absent. ``rounds``, if given, gets one entry for each round.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    links = edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    links = materialize(links, new_workspace(edges.sparkSession, "components"))
    before = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == before or not now[0]:
            break
        before = now
        if rounds is not None:
            rounds.append(now[0])
        links = _star_round(links)
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
