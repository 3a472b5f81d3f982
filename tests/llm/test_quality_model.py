"""The quality model: slopes against differences, whole texts, and accuracy on texts it hasn't seen."""

import random

import numpy as np

from tallyhall.llm import quality_model
from tallyhall.llm.quality_model import QualityModel, encode_passages, learn_quality, quality_score


def made_up_text(draw, good):
    """Made up for this test: plain sentences, and for bad texts a passage of shouting or repetition."""
    words = ["river", "stone", "walks", "under", "the", "old", "bridge", "with", "seven", "quiet", "birds"]
    text = " ".join(" ".join(draw.choices(words, k=8)).capitalize() + "." for _ in range(draw.randrange(3, 60)))
    return text if good else text + " " + draw.choice(["BUY NOW!!! ", "again and again "]) * draw.randrange(40, 90)


def test_slopes_equal_differences():
    draw = np.random.default_rng(0)
    passages, owners, labels = draw.random((7, 5)), np.array([0, 0, 0, 1, 2, 2, 2]), np.array([1.0, 0.0, 1.0])
    model = QualityModel.new(5)
    model.score[:] = draw.normal(size=model.score.shape)

    def loss():
        h, _, _, attention = model.weigh(passages)
        total = 0
        for text, label in enumerate(labels):
            of = owners == text
            p = 1 / (1 + np.exp(-(attention[of] @ h[of] / attention[of].sum() @ model.score + model.bias[0])))
            total -= np.log(p if label else 1 - p) / len(labels)
        return total

    for weights, slopes in zip(vars(model).values(), model.gradients(passages, owners, labels)):
        for at in list(np.ndindex(weights.shape))[:20]:
            before, change = weights[at], 1e-5
            weights[at] = before + change
            above = loss()
            weights[at] = before - change
            below = loss()
            weights[at] = before
            assert abs((above - below) / (2 * change) - slopes[at]) < 1e-6


def test_passages_cover_each_text_alone():
    texts = [b"", b"a", b"word " * 500, b"x" * 5000, "été ".encode() * 300]
    together, owners = encode_passages(texts)
    for i, text in enumerate(texts):
        alone, _ = encode_passages([text])
        assert (alone == together[owners == i]).all() and len(alone) >= max(1, len(text) // 1200)


def test_unseen_texts_are_told_apart(spark, monkeypatch):
    draw = random.Random(1)
    docs = [(i, made_up_text(draw, i % 3 > 0), int(i % 3 > 0)) for i in range(900)]
    odd = [(9000, None, 7), (9001, "", None), (9002, "plain words " * 200_000, 1), (None, "x", 1)]
    table = spark.createDataFrame(docs + odd, "doc_id long, text string, quality int")
    model = learn_quality(table.select("doc_id", "text"), table.where("doc_id < 600 or doc_id >= 9000").select("doc_id", "quality"))
    scores = table.select("doc_id", quality_score("text", model).alias("score")).collect()
    assert len(scores) == len(docs + odd) and all(0 <= r["score"] <= 1 for r in scores)
    unseen = [(r["score"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in scores if r["doc_id"] and 600 <= r["doc_id"] < 9000]
    assert np.mean(unseen) > 0.97
    monkeypatch.setattr(quality_model, "BLOCK_BYTES", 1 << 30)
    assert abs(model.scores([odd[2][1]])[0] - next(r["score"] for r in scores if r["doc_id"] == 9002)) < 0.01


def test_without_labels_every_score_is_half(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    model = learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r[0] for r in docs.select(quality_score("text", model)).collect()] == [0.5]
    assert docs.limit(0).select(quality_score("text", model)).collect() == []
