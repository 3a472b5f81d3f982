"""From raw documents to packed training sequences, stage by stage.

``STAGES`` lists the stages in order. Each takes the session, the documents that
the stage before it kept and the folder of the input tables. ``run`` applies them
all, storing what each stage returns and reading it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.llm import language_id, mixing, packing, simhash, substring_dedup
from tallyhall.llm.queries import byte_bpe
from tallyhall.sources.tables import materialize, new_workspace, read_input

LEAST_KNOWN = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, and those whose language isn't one of the labelled ones.

    A document stays if a learned language contains at least a fifth of its n-grams.
    """
    model = language_id.learn_languages(docs)
    found = docs.select(F.struct(*docs.columns).alias("doc"), language_id.predicted_language(docs, model).alias("found"))
    known = (F.col("found.lang") != language_id.UNDETERMINED) & (F.col("found.score") >= LEAST_KNOWN)
    return found.where(known).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = simhash.near_duplicate_groups(docs)
    gone = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that an earlier document has; documents left without any word go."""
    cut = substring_dedup.remove_repeated_passages(docs)
    rows = cut.where(F.col("text").rlike(r"\S") | (F.col("removed_sentences") == 0)).select(*docs.columns)
    return rows.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else rows


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks, in shuffled shards."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in training sequences of at most 1024 tokens."""
    return packing.pack_documents(docs, byte_bpe())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the ``documents`` table in ``folder``."""
    docs = read_input(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), new_workspace(spark, name))
    return docs
