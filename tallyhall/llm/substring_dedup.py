"""Removing passages that already occur elsewhere in the corpus.

Texts are cut into sentences. Every run of several consecutive sentences is
hashed, and runs that occur more than once anywhere are found by a grouped count,
which collapses a passage that many documents share before it is shuffled. All
occurrences but the first (smallest document id, then position) are covered
spans; sentences under them are removed where they make up a whole text or a passage
of at least ``least_bytes`` bytes. Bytes measure text without spaces between words as
well. With 0 every covered sentence goes. The default spares short common phrases,
which stand in about one clean document of twenty; it is far below the size of a
passage worth removing, since one that starts and ends inside a sentence loses both edges.

Sentences end at line breaks and at ``. ! ? 。 ！ ？`` before white space. Long ones
are also cut after words chosen by their own hash, so a passage is cut alike
wherever it stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.memory import return_memory
from tallyhall.sources.tables import materialize, new_workspace

SENTENCE_END = re.compile(r"[.!?]\s+|[。！？]+\s*|\n\s*")  # linear in the length of any text
WORD = re.compile(r"\S+\s*")
LONG_SENTENCE = 12
CUT_EVERY = 8
LEAST_BYTES = 60
MIXER = np.uint64(0x9E3779B97F4A7C15)
SPANS = "doc_id long, span long, place int"


def sentences(text: str) -> list[str]:
    """The text in sentences; joined they give it back."""
    parts = []
    for start, end in pairwise([0, *(m.end() for m in SENTENCE_END.finditer(text)), len(text)]):
        sentence = text[start:end]
        words = WORD.findall(sentence) if len(sentence) > 2 * LONG_SENTENCE else []
        if len(words) > LONG_SENTENCE:
            words[0] = sentence[: len(sentence) - sum(map(len, words))] + words[0]  # white space before the first word
            held = []
            for word in words:
                held.append(word)
                if crc32(word.strip().lower().encode()) % CUT_EVERY == 0:
                    parts.append("".join(held))
                    held = []
            if held:
                parts.append("".join(held))
        elif sentence:
            parts.append(sentence)
    return parts


def span_hashes(parts: list[str], run: int) -> np.ndarray:
    """Hash of each ``run`` consecutive sentences, blind to letter case and the kind of white space.

    Fewer sentences than that are one span, which only equals other whole texts.
    """
    from xxhash import xxh64_intdigest

    run = min(run, len(parts))
    if not run:
        return np.zeros(0, np.int64)
    single = np.fromiter((xxh64_intdigest(" ".join(p.lower().split())) for p in parts), np.uint64, len(parts))
    found = np.zeros(len(parts) - run + 1, np.uint64)
    for k in range(run):
        found = (found ^ single[k : len(single) - run + 1 + k]) * MIXER
        found ^= found >> np.uint64(31)
    return found.view(np.int64)


def without_spans(text: str, spans: list[tuple[int, int]], run: int, least_bytes: int) -> tuple[str, int]:
    """The text without the passages that ``spans`` (place and hash) cover, and how many sentences went.

    A span that the text doesn't have at its place is ignored.
    """
    parts = sentences(text)
    hashes = span_hashes(parts, run)
    covered = np.zeros(len(parts) + 2, np.int8)
    for place, span in spans:
        if place < len(hashes) and hashes[place] == span:
            covered[place + 1 : place + 1 + min(run, len(parts))] = 1
    edges = np.flatnonzero(np.diff(covered))
    gone = np.zeros(len(parts), bool)
    for start, end in zip(edges[::2], edges[1::2]):
        if end - start == len(parts) or len("".join(parts[start:end]).encode(errors="replace")) >= least_bytes:
            gone[start:end] = True
    return "".join(p for p, drop in zip(parts, gone) if not drop), int(gone.sum())


def repeated_spans(docs: DataFrame, run: int = 3) -> DataFrame:
    """``doc_id, spans``: for each document, place and hash of its runs of sentences that occur earlier."""

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = (c.to_pylist() for c in batch.columns)
            found = [span_hashes(sentences(t), run) for t in texts]
            sizes = [len(f) for f in found]
            if sum(sizes):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(np.array(ids, np.int64), sizes)),
                        pa.array(np.concatenate(found)),
                        pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in sizes])),
                    ],
                    names=["doc_id", "span", "place"],
                )
        return_memory()

    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    spark = docs.sparkSession
    spans = materialize(texts.mapInArrow(hash_spans, SPANS), new_workspace(spark, "sentence-spans"))
    # Stored on their own, the grouped sides don't tie the joins to one task for each span.
    counts = spans.groupBy("span").agg(F.count(F.lit(1)).alias("n"))
    repeated = materialize(counts.where(F.col("n") > 1).select("span"), new_workspace(spark, "repeated-spans"))
    again = materialize(spans.join(repeated, "span", "left_semi"), new_workspace(spark, "span-places"))
    first = materialize(again.groupBy("span").agg(F.min(F.struct("doc_id", "place")).alias("first")), new_workspace(spark, "first-places"))
    later = again.join(first, "span").where(F.struct("doc_id", "place") != F.col("first"))
    return later.groupBy("doc_id").agg(F.collect_list(F.struct("place", "span")).alias("spans"))  # at most one document's


def remove_repeated_passages(docs: DataFrame, run: int = 3, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``docs`` with repeated passages removed from ``text``, and ``removed_sentences`` after its columns.

    The first occurrence of a passage stays. Texts without repeated passages are
    returned as they are, as are null texts and rows without a ``doc_id``. A copy
    of a whole document loses all its text and stays as a row. Rows with the same
    ``doc_id`` and text count as one document and change alike.
    """

    @F.pandas_udf("text string, removed_sentences long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, found in batches:
            rows = [
                (t, 0) if t is None or s is None else without_spans(t, [(x["place"], x["span"]) for x in s], run, least_bytes)
                for t, s in zip(texts, found)
            ]
            yield pd.DataFrame(rows, columns=["text", "removed_sentences"])
        return_memory()

    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("key"))
    spans = repeated_spans(docs, run).withColumnRenamed("doc_id", "key")
    joined = rows.join(spans, "key", "left").select("doc", cut("doc.text", "spans").alias("cut"))
    columns = [F.col("cut.text").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c != "removed_sentences"]
    return joined.select(*columns, F.col("cut.removed_sentences"))
