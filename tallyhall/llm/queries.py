"""Jobs that apply the operators to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.llm import exact_search, graph_search, hard_negatives, language_id, licenses, mixing, packing, quality_model, simhash, substring_dedup, tokens
from tallyhall.sources.tables import read_input


def byte_bpe(tokenizer_dir: str | None = None) -> str:
    """Path of the byte-level tokenizer in ``tokenizer_dir``, by default the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in training sequences of 1024 tokens, with a checksum of its ids."""
    sequences = packing.pack_documents(read_input(spark, folder, "documents"), byte_bpe())
    pieces = sequences.select("sequence_id", "ids", F.explode("pieces").alias("piece"))
    start = (F.col("piece.offset") * packing.ID_BYTES + 1).cast("int")
    ids = F.substring("ids", start, (F.col("piece.length") * packing.ID_BYTES).cast("int"))
    return pieces.select(
        "piece.doc_id", "piece.start", "piece.length", F.crc32(ids).alias("ids_crc32"), "piece.doc_tokens", "sequence_id", "piece.offset"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal and the smallest document of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_input(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    placed = mixing.placed_documents(read_input(spark, folder, "documents").select("doc_id", "source", "text"))
    sized = placed.withColumn("size", mixing.word_count("doc.text"))
    taken = F.col("size") * F.size("shards")
    return sized.select("doc.doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from learning, to measure accuracy on it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, by a model that learned from two thirds of them."""
    docs = read_input(spark, folder, "documents")
    model = language_id.learn_languages(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language_id.predicted_language(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return tokens.token_counts(read_input(spark, folder, "documents"), byte_bpe())


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and the number of sentences removed."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeated_passages(docs)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth embedding."""
    vectors = read_input(spark, folder, "embeddings").select("vec_id", "embedding")
    return graph_search.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def in_steps(embeddings: DataFrame) -> DataFrame:
    """Add each finite ``embedding`` in whole ``steps`` of 1/256; other rows go."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return embeddings.where(finite).withColumn("steps", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)))


def top_embedding_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest inner products of every fiftieth embedding, in steps of 1/256 of a component."""
    steps = in_steps(read_input(spark, folder, "embeddings")).select("vec_id", "steps")
    return exact_search.top_scores(steps, steps.where(F.col("vec_id") % 50 == 0), k=5)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with the licence and how similar its template is."""
    return licenses.license_notices(read_input(spark, folder, "documents").select("doc_id", "text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is a good one, by a model that learned from two thirds of the labels."""
    docs, labels = read_input(spark, folder, "documents"), read_input(spark, folder, "labels")
    model = quality_model.learn_quality(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_model.quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def embedding_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth row of ``vec_id, embedding, label``, in steps of 1/256 of a component."""
    steps = in_steps(embeddings).select("vec_id", "steps", "label")
    return hard_negatives.hard_negatives(steps, steps.where(F.col("vec_id") % 100 == 0))
