"""Mixing sources to target weights.

Each source's documents are cut into blocks by a hash. A source's target decides
how many whole passes over its blocks the mix takes and which blocks it takes once
more. These block quotas are then split exactly among the output shards: a tree
halves the shards level by level, and at each node the blocks that go left are
drawn without replacement, so a source's share of a shard follows the multivariate
hypergeometric distribution. Each shard gets its own stretch of every source's
permuted blocks and is shuffled by itself.

Only sources and blocks are ever grouped, and both are few; a source that holds
most documents is spread over as many blocks as any other.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tallyhall.sources.tables import materialize, new_workspace

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
FILL_PASSES = 4
LEAST_BLOCKS = 1024
BLOCK_ROWS = 1 << 16
SPREAD_LEVEL = 8


def word_count(text: str = "text") -> Column:
    """Words parted by ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def block_number(rows: int) -> int:
    """Blocks to cut each source into: a power of two that grows with the table."""
    return max(LEAST_BLOCKS, 1 << (rows // BLOCK_ROWS).bit_length())


def _block(blocks: int, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(blocks)).cast("int")


def _chance(*parts: Column) -> Column:
    """A number from 0 up to 1 that depends on the given values only."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, most_repeats: int = 3, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``target`` to one row for each source (``source``, ``source_size``).

    Sources in code point order, null last, take the weights in turn. Together they
    get as many words as all sources have. No target exceeds ``most_repeats`` times
    the source's size; what is above is shared anew by weight among the others.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*map(F.lit, weights))[(F.row_number().over(by_name) - 1) % len(weights)]
    most = sizes.withColumn("weight", weight.cast("double")).withColumn("most", F.lit(float(most_repeats)) * F.col("source_size"))
    filling = W.orderBy(F.col("most") / F.col("weight"), "source")
    before = filling.rowsBetween(W.unboundedPreceding, -1)
    onward = filling.rowsBetween(0, W.unboundedFollowing)
    everything = W.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    # Capping a source raises the level of the others just as long as caps lie below it, so the highest level is the last.
    levels = most.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    target = F.least(F.col("most"), F.col("level") * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def _draws(blocks: DataFrame, seed: int, most_repeats: int) -> DataFrame:
    """How often each block is taken (``times``), so that a source's words come near its target."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    out = blocks.withColumn("times", F.least(whole, F.lit(most_repeats)).cast("int"))
    out = out.withColumn("left", F.col("target") - F.col("times") * F.col("source_size"))
    out = out.withColumn("more", F.lit(0)).withColumn("order", F.xxhash64(F.lit(seed), F.lit("more"), "source", "block"))
    for _ in range(FILL_PASSES):  # take blocks in permuted order while they fit; then those that fit what is left
        fits = (F.col("more") == 0) & (F.col("words") > 0) & (F.col("words") <= F.col("left"))
        out = out.withColumn("fits", fits)
        running = F.sum(F.when(F.col("fits"), F.col("words"))).over(W.partitionBy("source").orderBy("order", "block"))
        out = out.withColumn("taken", F.col("fits") & (running <= F.col("left")))
        taken = F.coalesce(F.sum(F.when(F.col("taken"), F.col("words"))).over(W.partitionBy("source")), F.lit(0))
        out = out.withColumn("left", F.col("left") - taken).withColumn("more", F.col("more") + F.col("taken").cast("int"))
    # No block fits any more; one that goes beyond the target is taken if that comes nearer to it.
    beyond = F.when((F.col("more") == 0) & (F.col("words") < 2 * F.col("left")), F.abs(F.col("words") - F.col("left")))
    nearest = F.min(F.when(beyond < F.col("left"), F.struct(beyond, "order", "block"))).over(W.partitionBy("source"))
    out = out.withColumn("more", F.col("more") + F.coalesce(nearest["block"] == F.col("block"), F.lit(False)).cast("int"))
    return out.withColumn("times", F.least(F.col("times") + F.col("more"), F.lit(most_repeats))).drop(
        "left", "more", "order", "fits", "taken"
    )


def _split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """``source, shard, quota`` from ``source, quota``, splitting the shards in halves ``levels`` times."""
    node = quotas.agg(F.array_sort(F.collect_list(F.struct("source", "quota"))).alias("sources")).select(
        F.lit(0).alias("shard"), F.transform("sources", lambda s: s["quota"]).alias("quotas"), F.transform("sources", lambda s: s["source"]).alias("names")
    )
    for level in range(levels):
        if level == SPREAD_LEVEL:
            node = node.repartition(1 << level, "shard")
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, q: a + q)

        place = (F.lit(seed), F.lit(level), F.col("shard"))

        def draw(state, step):
            """One block more goes left with the chance that the free places there give it."""
            goes = _chance(*place, state["all"]) * state["all"] < state["room"]
            return F.struct(
                (state["all"] - 1).alias("all"), (state["room"] - goes.cast("long")).alias("room"), (state["went"] + goes.cast("long")).alias("went")
            )

        def source(state, quota):
            start = F.struct(state["all"].alias("all"), state["room"].alias("room"), F.lit(0).cast("long").alias("went"))
            steps = F.when(quota > 0, F.sequence(F.lit(1).cast("long"), quota)).otherwise(F.array().cast("array<bigint>"))
            end = F.aggregate(steps, start, draw)
            return F.struct(end["all"].alias("all"), end["room"].alias("room"), F.concat(state["left"], F.array(end["went"])).alias("left"))

        begin = F.struct(total.alias("all"), F.floor(total / 2).cast("long").alias("room"), F.array().cast("array<bigint>").alias("left"))
        went = node.withColumn("went", F.aggregate("quotas", begin, source, lambda s: s["left"]))
        rest = F.zip_with("quotas", "went", lambda q, w: q - w)
        halves = F.array(F.struct((F.col("shard") * 2).alias("shard"), F.col("went").alias("quotas")), F.struct((F.col("shard") * 2 + 1).alias("shard"), rest.alias("quotas")))
        node = went.select("names", F.explode(halves).alias("half")).select("half.shard", "half.quotas", "names")
    return node.select("shard", F.explode(F.arrays_zip("names", "quotas")).alias("q")).select(
        F.col("q.names").alias("source"), "shard", F.col("q.quotas").alias("quota")
    )


def plan_mix(docs: DataFrame, blocks: int, seed: int = 7, words_per_shard: int = 1 << 19, most_repeats: int = 3) -> DataFrame:
    """One row for each block of each source: how the mix takes it.

    Columns: ``source, block, words, source_size, target``, and ``shards``, an array
    with the output shard of each time that the block is taken. There are at most
    ``blocks`` shards.
    """
    spark = docs.sparkSession
    sized = docs.select("source", _block(blocks, seed).alias("block"), word_count().alias("words"))
    words = materialize(sized.groupBy("source", "block").agg(F.sum("words").alias("words")), new_workspace(spark, "mix-blocks"))
    total = words.agg(F.sum("words")).first()[0] or 0
    levels = ceil(log2(min(blocks, max(1, total / words_per_shard))))
    targets = source_targets(words.groupBy("source").agg(F.sum("words").alias("source_size")))
    sourced = words.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    drawn = materialize(_draws(sourced, seed, most_repeats), new_workspace(spark, "mix-draws"))

    taken = drawn.where(F.col("times") > 0).select("source", "block", F.explode(F.sequence(F.lit(1), "times")).alias("time"))
    permuted = W.partitionBy("source").orderBy("time", F.xxhash64(F.lit(seed), F.lit("order"), "source", "block", "time"), "block")
    placed = taken.withColumn("rank", F.row_number().over(permuted).cast("long"))
    quotas = _split_quotas(taken.groupBy("source").agg(F.count(F.lit(1)).alias("quota")), levels, seed)
    upto = F.sum("quota").over(W.partitionBy("source").orderBy("shard"))
    stretches = quotas.withColumn("end", upto).where(F.col("quota") > 0)
    owned = stretches.select("source", "shard", F.explode(F.sequence(F.col("end") - F.col("quota") + 1, F.col("end"))).alias("rank"))
    owned = owned.toDF("_source", "shard", "_rank")
    found = placed.join(owned, F.col("source").eqNullSafe(F.col("_source")) & (F.col("rank") == F.col("_rank")))
    shards = found.groupBy(F.col("_source"), F.col("block").alias("_block")).agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    whole = F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block"))
    return drawn.join(shards, whole, "left").select(
        "source", "block", "words", "source_size", "target", F.coalesce("shards", F.array().cast("array<int>")).alias("shards")
    )


def placed_documents(docs: DataFrame, **options) -> DataFrame:
    """Every row of ``docs`` as ``doc`` with its ``source_size``, ``target`` and ``shards`` in the mix.

    A document is taken once for each entry of ``shards``, at most three times.
    Rows with one ``doc_id`` are taken together. Empty texts count no words. The
    same documents, seed and settings give the same mix.
    """
    seed, blocks = options.get("seed", 7), options.pop("blocks", None) or block_number(docs.count())
    plan = materialize(plan_mix(docs, blocks, **options), new_workspace(docs.sparkSession, "mix-plan"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("source").alias("from"), _block(blocks, seed).alias("part"))
    return rows.join(plan, rows["from"].eqNullSafe(plan["source"]) & (rows["part"] == plan["block"])).select(
        "doc", "source_size", "target", "shards"
    )


def mixed_documents(docs: DataFrame, seed: int = 7, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken, shard by shard in shuffled order."""
    taken = placed_documents(docs, seed=seed, **options).select("doc", F.posexplode("shards").alias("time", "shard"))
    order = F.xxhash64(F.lit(seed), "doc.doc_id", "time")
    return taken.repartition("shard").sortWithinPartitions("shard", order).select("doc.*")
