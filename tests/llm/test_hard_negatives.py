"""Hard negatives against a plain search over all pairs."""

import random

import numpy as np

from tallyhall.llm.hard_negatives import Heaps, hard_negatives, strassen

SCHEMA = "id long, vector array<long>, label int"


def plain_negatives(rows, anchors, positives=5, negatives=10):
    out = []
    for a, av, al in anchors:
        scored = sorted((-sum(x * y for x, y in zip(av, v)), i, label) for i, v, label in rows)
        for ps, p, _ in [s for s in scored if s[2] == al and s[1] != a][:positives]:
            fitting = [(n, -s) for s, n, label in scored if label != al and 30 * -ps <= 100 * -s <= 90 * -ps]
            out += [(a, p, rank, n, -ps, s) for rank, (n, s) in enumerate(fitting[:negatives], 1)]
    return sorted(out)


def test_equals_plain_search(spark):
    draw = random.Random(1)
    rows = [(i, [draw.randrange(-9, 10) for _ in range(7)], draw.randrange(3)) for i in range(900)]
    rows += [(2000 + i, rows[0][1], i % 2) for i in range(300)]  # one very common vector
    rows += [(5000, [10**9] * 7, 1), (5100, [3, 4], 1), (5200, [], 2), (5300, [-(10**12)] * 7, 1)]
    odd = [(None, [1], 1), (-100, None, 1), (-200, [1, None], 1), (-300, [1] * 7, None)]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    found = hard_negatives(table, table.where("id % 100 = 0")).collect()
    assert sorted(tuple(r) for r in found) == plain_negatives(rows, [r for r in rows if r[0] % 100 == 0])


def test_few_and_no_rows(spark):
    few = spark.createDataFrame([(1, [10], 1), (2, [10], 1), (3, [5], 2), (3, [5], 2), (4, [1], 2)], SCHEMA)
    assert sorted(tuple(r) for r in hard_negatives(few, few.where("id = 1")).collect()) == [(1, 2, 1, 3, 100, 50), (1, 2, 2, 3, 100, 50)]
    assert hard_negatives(few.limit(0), few.limit(0)).collect() == []


def test_product_is_exact_for_any_shape():
    draw = np.random.default_rng(2)
    for rows, inner, columns in (1, 1, 1), (33, 65, 47), (130, 64, 201), (40, 0, 50):
        a, b = draw.integers(-(2**20), 2**20, (rows, inner)), draw.integers(-(2**20), 2**20, (inner, columns))
        assert (strassen(a, b) == a @ b).all()


def test_heaps_merge_tiles():
    draw = np.random.default_rng(4)
    scores, fits = draw.integers(0, 9, (5, 400)), draw.random((5, 400)) < 0.7
    heaps = Heaps(5, 6)
    for at in range(0, 400, 37):
        heaps.offer(scores[:, at : at + 37], np.arange(400)[at : at + 37], fits[:, at : at + 37])
    owners, ids, found = heaps.entries()
    for owner in range(5):
        best = sorted((-s, i) for i, (s, f) in enumerate(zip(scores[owner], fits[owner])) if f)[:6]
        assert [(-s, i) for s, i in zip(found[owners == owner], ids[owners == owner])] == best
