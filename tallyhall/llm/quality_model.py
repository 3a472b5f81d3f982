"""Quality of whole texts, learned from labelled documents by gated attention over passages.

A text is a bag of passages. Each passage is encoded by the byte trigrams it holds, each
counted in one of a fixed number of buckets, and by how often it repeats them. The model turns every passage into a short
representation, weighs it by gated attention, and scores the weighted mean of the text's
representations. Only documents have labels; the weights of passages are learned from them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 9
PASSAGE_BYTES = 600
BLOCK_BYTES = 1 << 20
SAMPLE_DOCS = 6000
SAMPLE_BYTES = 60_000
REPRESENTATION, GATES = 24, 12
EPOCHS, BAGS, RATE, DECAY = 25, 64, 0.004, 1e-5
HASH = np.array([2654435761, 2246822519, 3266489917], np.uint32)


def _starts(text: np.ndarray, white: np.ndarray, start: int, end: int) -> np.ndarray:
    """Where the passages of ``text[start:end]`` start: after every ``PASSAGE_BYTES`` at the next white space.

    Text without white space for that long is cut inside a word.
    """
    planned = np.arange(start + PASSAGE_BYTES, end, PASSAGE_BYTES)
    following = np.searchsorted(white, planned)
    at = white[np.minimum(following, len(white) - 1)]  # the separator after the text is white space
    return np.unique(np.concatenate([[start], np.where((at < planned + PASSAGE_BYTES) & (at < end), at, planned)]))


def encode_passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One row for each passage of all texts, and the position of the text it belongs to."""
    text = np.frombuffer(b"".join(t + b"\n\n" for t in texts), np.uint8)
    white = np.flatnonzero(text <= 32)
    ends = np.cumsum([len(t) + 2 for t in texts])
    begins = ends - [len(t) + 2 for t in texts]
    passages = [_starts(text, white, begin, end - 2) for begin, end in zip(begins, ends)]
    owners = np.repeat(np.arange(len(texts)), [len(p) for p in passages])
    starts = np.concatenate(passages)
    place = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(text)))
    place[ends - 1] = place[ends - 2] = len(starts)  # no trigram starts in a separator
    mixed = text[:-2] * HASH[0] + text[1:-1] * HASH[1] + text[2:] * HASH[2]
    bucket = ((mixed ^ (mixed >> np.uint32(15))) * HASH[0]) >> np.uint32(32 - BUCKET_BITS)
    size = 1 << BUCKET_BITS
    counts = np.bincount(place[:-2] * size + bucket, minlength=(len(starts) + 1) * size).reshape(-1, size)[: len(starts)]
    total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    repeats = np.log(np.maximum((counts**2).sum(axis=1, keepdims=True) / total, 1)) / 4
    return np.column_stack([np.sqrt(counts / total), repeats]).astype(np.float32), owners


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


@dataclass
class QualityModel:
    """Weights of the passage representation, its gated attention, and the text's score."""

    represent: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    score: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, width: int) -> QualityModel:
        draw = np.random.default_rng(0)
        shapes = (width, REPRESENTATION), (REPRESENTATION, GATES), (REPRESENTATION, GATES), (GATES,)
        return cls(*(draw.normal(0, s[0] ** -0.5, s) for s in shapes), np.zeros(REPRESENTATION), np.zeros(1))

    def weigh(self, passages: np.ndarray) -> tuple[np.ndarray, ...]:
        """Representation of each passage, the two halves of its gate, and its attention before normalising."""
        h = np.tanh(4 * passages @ self.represent)
        signal, gate = np.tanh(h @ self.signal), _sigmoid(h @ self.gate)
        return h, signal, gate, np.exp((signal * gate) @ self.attend)

    def gradients(self, passages: np.ndarray, owners: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Slopes of the mean logistic loss of some documents, for every weight."""
        h, signal, gate, attention = self.weigh(passages)
        starts = np.searchsorted(owners, np.arange(len(labels)))
        a = attention / np.add.reduceat(attention, starts)[owners]
        text = np.add.reduceat(a[:, None] * h, starts)
        error = (_sigmoid(text @ self.score + self.bias) - labels) / len(labels)
        d_text = (error[:, None] * self.score)[owners]
        d_a = (h * d_text).sum(axis=1)
        d_e = a * (d_a - np.add.reduceat(a * d_a, starts)[owners])
        d_signal = d_e[:, None] * self.attend * gate * (1 - signal**2)
        d_gate = d_e[:, None] * self.attend * signal * gate * (1 - gate)
        d_h = a[:, None] * d_text + d_signal @ self.signal.T + d_gate @ self.gate.T
        d_represent = 4 * passages.T @ (d_h * (1 - h**2))
        return [d_represent, h.T @ d_signal, h.T @ d_gate, (signal * gate).T @ d_e, text.T @ error, error.sum(keepdims=True)]

    def scores(self, texts: Iterable[str | None]) -> list[float]:
        """Score of each whole text. Long ones are read block by block, which only adds up sums."""
        sums: list[np.ndarray] = []
        block: list[bytes] = []
        owners: list[int] = []
        size = 0

        def flush() -> None:
            passages, part = encode_passages(block)
            h, _, _, attention = self.weigh(passages)
            weighted = np.column_stack([attention[:, None] * h, attention])
            for owner, total in zip(owners, np.add.reduceat(weighted, np.searchsorted(part, np.arange(len(block))))):
                sums[owner] = sums[owner] + total

        for text in texts:
            data = (text or "").encode("utf-8", "surrogatepass")
            sums.append(np.zeros(REPRESENTATION + 1))
            for at in range(0, max(len(data), 1), BLOCK_BYTES):
                block.append(data[at : at + BLOCK_BYTES])
                owners.append(len(sums) - 1)
                size += len(block[-1])
                if size >= BLOCK_BYTES or len(block) >= BLOCK_BYTES >> 8:
                    flush()
                    block, owners, size = [], [], 0
        if block:
            flush()
        total = np.array(sums).reshape(-1, REPRESENTATION + 1)
        return _sigmoid(total[:, :-1] / np.maximum(total[:, -1:], 1e-300) @ self.score + self.bias).tolist()


def fit(texts: list[str], labels: np.ndarray) -> QualityModel:
    """A model fitted to labelled texts by Adam; with no text it scores everything 0.5."""
    model = QualityModel.new((1 << BUCKET_BITS) + 1)
    if not texts:
        return model
    bags = [encode_passages([t.encode("utf-8", "surrogatepass")])[0] for t in texts]
    weights = list(vars(model).values())
    slope, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    draw, step = np.random.default_rng(1), 0
    for epoch in range(EPOCHS):
        order = draw.permutation(len(bags))
        rate = RATE * (1 - epoch / EPOCHS)
        for at in range(0, len(bags), BAGS):
            some, step = order[at : at + BAGS], step + 1
            owners = np.repeat(np.arange(len(some)), [len(bags[i]) for i in some])
            for i, g in enumerate(model.gradients(np.concatenate([bags[i] for i in some]), owners, labels[some])):
                slope[i] = 0.9 * slope[i] + 0.1 * g
                square[i] = 0.99 * square[i] + 0.01 * g**2
                weights[i] -= rate * (slope[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-8)) + DECAY * weights[i]
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """A model of ``labels`` (``doc_id``, ``quality`` 0 or 1) for the texts of ``docs`` (``doc_id``, ``text``).

    It learns from at most ``sample_docs`` documents, half of them of each label as far as
    there are enough, chosen by a hash of the id. Of documents longer than
    ``SAMPLE_BYTES`` characters, a stretch of that length from the middle is learned from;
    scores always cover whole texts. Other labels and labels without a document are left
    out. Without any labelled document every score is 0.5.
    """
    by_hash = F.xxhash64("doc_id"), F.col("doc_id")
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).dropna()
    halves = [known.where(F.col("quality") == q).orderBy(*by_hash).limit(sample_docs // 2) for q in (0, 1)]
    start = F.greatest(F.lit(1), (F.length("text") - SAMPLE_BYTES) / 2).cast("int")
    text = F.coalesce(F.substring("text", start, F.lit(SAMPLE_BYTES)), F.lit("")).alias("text")
    chosen = F.broadcast(halves[0].unionByName(halves[1]))  # at most ``sample_docs`` ids
    rows = docs.select("doc_id", text).join(chosen, "doc_id").toPandas().sort_values(["doc_id", "text", "quality"])
    return fit(rows["text"].tolist(), rows["quality"].to_numpy(float))


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """How likely a whole text is of label 1, from 0 to 1. A null text counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts), dtype="float64")

    return score(text)
