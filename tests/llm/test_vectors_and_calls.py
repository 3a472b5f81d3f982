"""Vector search against brute force, and tool calls of made-up conversations."""

import json
import math
import random

from tallyhall.llm import exact_search, graph_search
from tallyhall.llm.tool_calls import linked_calls


def vectors(count=700, width=12):
    draw = random.Random(6)
    rows = [(i, [draw.gauss(0, 1) * (1 + i % 3) for _ in range(width)]) for i in range(count)]
    rows += [(1000 + i, rows[5][1]) for i in range(200)]  # one very common vector
    return rows


def best(rows, query, k):
    own, vector = query
    found = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, v in rows if i != own)
    return [i for _, i in found[:k]], [-s for s, _ in found[:k]]


def by_query(found):
    out = {}
    for r in sorted(found.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return out


def test_graph_search_finds_the_nearest(spark):
    rows = vectors()
    bad = [(-1, None), (-2, [None] * 12), (-3, [math.nan] * 12), (-4, [math.inf] * 12), (-5, [0.0] * 12)]
    table = spark.createDataFrame(rows + bad, "id long, vector array<double>")
    found = by_query(graph_search.nearest(table, table.where("id % 20 = 0"), k=10))
    queries = [r for r in rows if r[0] % 20 == 0]
    assert found.keys() == {i for i, _ in queries}
    hits = 0
    for query in queries:
        ids, scores = best(rows, query, 10)
        got = found[query[0]]
        assert len(got) == 10
        hits += len(set(ids) & {i for i, _ in got})
        assert all(abs(s - sum(a * b for a, b in zip(query[1], dict(rows)[i]))) < 1e-9 for i, s in got)
    assert hits >= 0.95 * 10 * len(queries)


def test_exact_search_equals_brute_force(spark):
    rows = [(i, [round(x * 50) for x in v]) for i, v in vectors()] + [(5000, [10**12] * 12), (5050, [])]
    table = spark.createDataFrame(rows + [(-1, None), (-2, [None, 1])], "id long, vector array<long>")
    found = by_query(exact_search.top_scores(table, table.where("id % 50 = 0"), k=7))
    for query in (r for r in rows if r[0] % 50 == 0):
        assert found[query[0]] == list(zip(*best(rows, query, 7)))


def test_search_with_few_or_no_candidates(spark):
    few = spark.createDataFrame([(1, [1.0]), (2, [2.0]), (3, [-3.0])], "id long, vector array<double>")
    assert by_query(graph_search.nearest(few, few, k=5)) == {1: [(2, 2.0), (3, -3.0)], 2: [(1, 2.0), (3, -6.0)], 3: [(1, -3.0), (2, -6.0)]}
    whole = few.selectExpr("id", "transform(vector, x -> cast(x as long)) as vector")
    assert by_query(exact_search.top_scores(whole, whole, k=5)) == {1: [(2, 2), (3, -3)], 2: [(1, 2), (3, -6)], 3: [(1, -3), (2, -6)]}
    assert graph_search.nearest(few.limit(0), few.limit(0), k=5).collect() == []
    assert exact_search.top_scores(whole.limit(0), whole.limit(0), k=5).collect() == []


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up calls for this test.
    calls = [
        (1, 1, "a", "add", '{"y": 2.0, "x":1}', None),
        (1, 9, "a", "add", "{}", None),
        (1, 2, "b", "add", '{"x": "1"}', "c"),
        (1, 3, "c", "add", '{"x": 1, "y": 2, "z": null}', "a"),
        (1, 4, "d", "gone", "{}", "nowhere"),
        (2, 1, "e", "add", "[1", "f"),
        (2, 2, "f", "add", '{"x": 3, "y": 1.5}', "e"),
        (2, 3, None, "add", '{"x": 3, "y": 4}', None),
    ]
    found = linked_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string, after string"),
        spark.createDataFrame([("a", 2, "3"), ("a", 5, "late"), (None, 1, "x")], "call_id string, turn long, content string"),
        spark.createDataFrame([("add", [("x", "integer", True), ("y", "number", True)])], "tool string, parameters array<struct<name: string, type: string, required: boolean>>"),
    ).collect()
    assert [(r["call_id"], r["step"], r["problems"]) for r in found] == [
        ("a", 0, []),
        ("d", 0, ["unknown tool"]),
        ("c", 1, ["unknown z"]),
        ("b", 2, ["missing y", "wrong type of x"]),
        ("a", None, ["missing x", "missing y", "repeated identifier"]),
        ("e", None, ["arguments are no JSON object", "waits for itself"]),
        ("f", None, ["waits for itself"]),
        (None, None, ["no identifier"]),
    ]
    assert found[0]["json"] == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"3"}'
    assert json.loads(found[5]["json"]) == {"arguments": None, "id": "e", "name": "add", "result": None}


def test_calls_that_repeat_an_identifier_all_stay(spark):
    # Made-up calls for this test.
    calls = [(1, 1, "a", "say", '{"x": 1}', None), (1, 1, "a", "say", '{"x": 2}', None), (1, 1, "a", "say", '{"x": 2}', None), (1, 2, "b", "say", '{"x": 3}', "a")]
    found = linked_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string, after string"),
        spark.createDataFrame([("a", 2, "done")], "call_id string, turn long, content string"),
        spark.createDataFrame([("say", [("x", "integer", True)])], "tool string, parameters array<struct<name: string, type: string, required: boolean>>"),
    ).collect()
    rows = [(json.loads(r["json"]), r["step"], r["problems"]) for r in found]
    assert [(c["arguments"]["x"], c["result"], step, problems) for c, step, problems in rows] == [
        (1, "done", 0, []),
        (3, None, 1, []),
        (2, None, None, ["repeated identifier"]),
        (2, None, None, ["repeated identifier"]),
    ]
