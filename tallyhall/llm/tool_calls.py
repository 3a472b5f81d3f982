"""Formatting tool calls of conversations for training.

Calls are joined with their results by identifier, put in an order in which every
call comes after the one whose result it uses, checked against the tools' parameter
schemas, and written as canonical JSON: keys sorted, no spare white space, numbers
in their shortest form. Every call is a row of its own, so a conversation may be of
any length.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.sources.tables import materialize, new_workspace

# JSON schema types and how the types of parsed values begin.
JSON_TYPES = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "BIGINT|DECIMAL|DOUBLE",
    "boolean": "BOOLEAN",
    "object": "OBJECT",
    "array": "ARRAY",
    "null": "VOID",
}


def call_steps(calls: DataFrame) -> DataFrame:
    """``call_id, step``: how many calls must come before each, following ``after``.

    In each round a call takes over what is known of the one it waits for, so the
    distance covered doubles. Calls that wait for each other in a circle, or for
    such calls, never finish; their step is null.
    """
    spark = calls.sparkSession
    waits = calls.where(F.col("call_id").isNotNull()).select("call_id", "after")
    known = waits.select(F.col("call_id").alias("_id"))
    first = waits.join(known, F.col("after") == F.col("_id"), "left").select("call_id", F.col("_id").alias("after"))
    state = materialize(first.withColumn("step", F.col("after").isNotNull().cast("long")), new_workspace(spark, "call-steps"))
    for _ in range(ceil(log2(state.count() + 1)) + 1):
        if state.where(F.col("after").isNotNull()).isEmpty():
            break
        ahead = state.select(F.col("call_id").alias("_id"), F.col("after").alias("_after"), F.col("step").alias("_step"))
        moved = state.join(ahead, F.col("after") == F.col("_id"), "left")
        state = materialize(
            moved.select("call_id", F.col("_after").alias("after"), (F.col("step") + F.coalesce("_step", F.lit(0))).alias("step")),
            new_workspace(spark, "call-steps"),
        )
    return state.select("call_id", F.when(F.col("after").isNull(), F.col("step")).alias("step"))


def argument_problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with parsed arguments (a map of variants) under a tool's parameters, as texts."""
    types = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    given = lambda p: F.map_contains_key(arguments, p["name"])
    fits = lambda p: F.regexp(F.schema_of_variant(arguments[p["name"]]), F.concat(F.lit("^("), types[p["type"]], F.lit(")")))
    named = lambda text, found: F.transform(found, lambda p: F.concat(F.lit(text), p["name"]))
    missing = named("missing ", F.filter(parameters, lambda p: p["required"] & ~given(p)))
    wrong = named("wrong type of ", F.filter(parameters, lambda p: given(p) & ~F.coalesce(fits(p), F.lit(False))))
    unknown = F.array_except(F.map_keys(arguments), F.transform(parameters, lambda p: p["name"]))
    found = F.concat(missing, wrong, F.transform(F.array_sort(unknown), lambda name: F.concat(F.lit("unknown "), name)))
    return (
        F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
        .when(arguments.isNull(), F.array(F.lit("arguments are no JSON object")))
        .otherwise(found)
    )


def linked_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """``conv_id, step, turn, call_id, problems, json`` for every tool call, in that order.

    ``calls`` has ``conv_id, turn, call_id, tool, arguments`` (JSON text) and
    ``after`` (the call whose result it uses, or null); ``results`` has ``call_id,
    turn, content``; ``tools`` has one row for each ``tool`` with its ``parameters``
    (array of ``name, type, required``). Identifiers are unique among all conversations.

    Of calls that repeat an identifier, the one with the smallest turn is linked;
    the others stay as rows of their own, without a step or a result, as does a call
    without an identifier. Of results that repeat an identifier, the one with the
    smallest turn counts. A result that is missing is null in the JSON, as are
    arguments that can't be parsed. ``after`` is ignored if no call has that identifier.
    """
    spark = calls.sparkSession
    columns = ["turn", "conv_id", "tool", "arguments", "after"]
    numbered = calls.select("call_id", *columns, F.monotonically_increasing_id().alias("row"))
    stored = materialize(numbered, new_workspace(spark, "tool-calls"))
    named = stored.where(F.col("call_id").isNotNull())
    first = named.groupBy("call_id").agg(F.min(F.struct(*columns, "row")).alias("call")).select("call_id", "call.after", "call.row")
    linked = materialize(first, new_workspace(spark, "linked-calls"))
    answers = results.where(F.col("call_id").isNotNull()).groupBy("call_id").agg(F.min(F.struct("turn", "content")).alias("answer"))
    links = linked.join(call_steps(linked), "call_id").join(answers, "call_id", "left").select("row", "step", "answer", F.lit(True).alias("linked"))
    joined = (
        stored.join(links, "row", "left")
        .join(tools.select("tool", "parameters"), "tool", "left")
        .withColumn("parsed", F.from_json("arguments", "map<string,variant>"))
    )
    problem = lambda found, text: F.when(found, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))
    circle = problem(F.col("linked") & F.col("step").isNull(), "waits for itself")
    repeated = problem(F.col("call_id").isNotNull() & F.col("linked").isNull(), "repeated identifier")
    anonymous = problem(F.col("call_id").isNull(), "no identifier")
    message = F.struct(
        F.when(F.col("parsed").isNotNull(), F.try_parse_json("arguments")).alias("arguments"),
        F.col("call_id").alias("id"),
        F.col("tool").alias("name"),
        F.col("answer.content").alias("result"),
    )
    return joined.select(
        "conv_id",
        "step",
        "turn",
        "call_id",
        F.concat(argument_problems(F.col("parsed"), F.col("parameters")), circle, repeated, anonymous).alias("problems"),
        F.to_json(message, {"ignoreNullFields": "false"}).alias("json"),
    ).orderBy("conv_id", F.col("step").asc_nulls_last(), "turn", "call_id")
