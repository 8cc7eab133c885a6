"""Tool calls in conversations: link calls to their results, order them, check their arguments, and write canonical JSON.

Logs hold calls and results apart and out of order.  A result belongs to the call of the same conversation with the same
identifier.  A call can use the result of another one by naming it in its arguments as ``{"$result": "<identifier>"}``, so calls get a
level: 0 without such a reference, otherwise one more than the highest level among the calls they need.  Sorted by
(level, turn, call_id), with each result after its call, nothing comes before what it needs.

Everything is joins and built-in expressions; one conversation's rows are spread by identifier and never gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprobe.session import checkpointed

KEY = ["conv_id", "call_id"]
_SCHEMA = "struct<properties:map<string,struct<type:string>>,required:array<string>>"
#: How Spark names the type of a JSON value, by the type that a schema names.
_TYPES = {"integer": "^BIGINT$", "number": "^(BIGINT|DECIMAL|DOUBLE)", "string": "^STRING$", "boolean": "^BOOLEAN$", "object": "^OBJECT", "array": "^ARRAY", "null": "^VOID$"}


def canonical_json(json: Column) -> Column:
    """The same JSON value without white space and with sorted keys; NULL if it cannot be parsed."""
    return F.to_json(F.try_parse_json(json))


def argument_errors(arguments: Column, schema: Column) -> Column:
    """What is wrong with a JSON object of arguments under a JSON schema: required names that are absent and values of another type."""
    values = F.from_json(arguments, "map<string,variant>")
    rules = F.from_json(schema, _SCHEMA)
    absent = F.transform(F.array_except(F.coalesce(rules["required"], F.array()), F.map_keys(values)), lambda name: F.concat(F.lit("missing "), name))
    known = F.create_map(*[F.lit(x) for pair in _TYPES.items() for x in pair])
    # a reference stands for a value of any type
    wrong = F.filter(
        F.map_entries(values),
        lambda e: F.coalesce(~F.rlike(F.schema_of_variant(e["value"]), known[rules["properties"][e["key"]]["type"]]), F.lit(False))
        & ~F.coalesce(F.to_json(e["value"]).startswith('{"$result":'), F.lit(False)),
    )
    wrong = F.transform(wrong, lambda e: F.concat(F.lit("type of "), e["key"]))
    return (
        F.when(F.try_parse_json(arguments).isNull() | ~arguments.rlike(r"^\s*\{"), F.array(F.lit("arguments are no JSON object")))
        .when(schema.isNull(), F.array(F.lit("unknown tool")))
        .otherwise(F.array_sort(F.concat(absent, wrong)))
    )


def _levels(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(calls with a level above 0, calls that wait for each other in a circle); references to no known call do not count."""
    needs = calls.select(*KEY, F.explode(F.regexp_extract_all("arguments", F.lit(r'"\$result"\s*:\s*"([^"]+)"'), F.lit(1))).alias("need")).distinct()
    waiting = checkpointed(needs.join(calls.select("conv_id", F.col("call_id").alias("need")), ["conv_id", "need"], "left_semi"))
    placed = waiting.select(*KEY, F.lit(0).alias("level")).where("false")
    left, level = waiting.count(), 0
    while left:
        level += 1
        blocked = waiting.select("conv_id", F.col("call_id").alias("need"), F.lit(1).alias("blocked")).distinct()
        state = checkpointed(waiting.join(blocked, ["conv_id", "need"], "left").groupBy(*KEY).agg(F.count("blocked").alias("waits")))
        placed = placed.unionByName(state.where("waits = 0").select(*KEY, F.lit(level).alias("level")))
        waiting = checkpointed(waiting.join(state.where("waits > 0"), KEY, "left_semi"))
        before, left = left, waiting.count()
        if left == before:
            break
    return placed, waiting.select(*KEY).distinct()


def link_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """(conv_id, level, turn, call_id, part, status, errors, json): one row per call and one per result.

    ``calls`` has (conv_id, call_id, turn, name, arguments), ``results`` (conv_id, call_id, turn, content), and ``schemas`` (name,
    parameters); other columns do not matter.  ``turn`` is that of the call, ``part`` is 0 for a call and 1 for a result.
    ``status`` is ``linked``, ``no result``, ``no call`` (such a result keeps its own turn), or ``circle`` for calls that need each other, which have
    a NULL level.  Of several calls or results with one identifier, the one with the lowest turn (then the lowest text) is linked; the others
    are ``repeated``, with their own turn and a NULL level.  Of schemas with one name, the lowest text counts.  Rows without an identifier
    link to nothing and are kept.
    """
    first = lambda df, key, *rest: df.groupBy(*key).agg(F.min(F.struct(*rest)).alias("one")).select(*key, "one.*")
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    every_call = checkpointed(calls.select(*KEY, "turn", "name", "arguments", F.monotonically_increasing_id().alias("row")))
    every_result = checkpointed(results.select(*KEY, F.col("turn").alias("result_turn"), "content", F.monotonically_increasing_id().alias("row")))
    calls = checkpointed(first(every_call.where(named), KEY, F.col("turn").isNull().alias("late"), "turn", "name", "arguments", "row").drop("late"))
    results = checkpointed(first(every_result.where(named), KEY, F.col("result_turn").isNull().alias("late"), "result_turn", "content", "row").drop("late"))
    # these link to nothing, so however many share an identifier, they are never gathered by it
    other_calls = every_call.join(calls.select("row"), "row", "left_anti").withColumn("repeated", named)
    other_results = every_result.join(results.select("row"), "row", "left_anti").withColumn("repeated", named)
    placed, circles = _levels(calls)
    schemas = first(schemas.where("name is not null"), ["name"], "parameters")
    linked = (
        calls.join(results.select(*KEY, F.lit(True).alias("answered")), KEY, "left")
        .join(placed, KEY, "left")
        .join(circles.withColumn("circle", F.lit(True)), KEY, "left")
        .unionByName(other_calls, allowMissingColumns=True)
        .join(schemas, "name", "left")
    )
    call = F.struct(F.try_parse_json("arguments").alias("arguments"), F.col("call_id").alias("id"), "name", F.lit("call").alias("type"))
    level = F.when(F.col("circle").isNull() & ~F.coalesce("repeated", F.lit(False)), F.coalesce("level", F.lit(0)))
    call_rows = linked.select(
        "conv_id",
        level.alias("level"),
        "turn",
        "call_id",
        F.lit(0).alias("part"),
        F.when(F.col("repeated"), "repeated").when(F.col("circle"), "circle").when(F.col("answered"), "linked").otherwise("no result").alias("status"),
        argument_errors(F.col("arguments"), F.col("parameters")).alias("errors"),
        F.to_json(call).alias("json"),
    )
    result = F.struct("content", F.col("call_id").alias("id"), F.lit("result").alias("type"))
    answered = (
        results.join(calls.select(*KEY, "turn", F.lit(True).alias("called")), KEY, "left")
        .join(placed, KEY, "left")
        .join(circles.withColumn("circle", F.lit(True)), KEY, "left")
        .unionByName(other_results, allowMissingColumns=True)
    )
    result_rows = answered.select(
        "conv_id",
        level.alias("level"),
        F.coalesce("turn", "result_turn").alias("turn"),
        "call_id",
        F.lit(1).alias("part"),
        F.when(F.col("repeated"), "repeated").when(F.col("circle"), "circle").when(F.col("called"), "linked").otherwise("no call").alias("status"),
        F.array().cast("array<string>").alias("errors"),
        F.to_json(result).alias("json"),
    )
    return call_rows.unionByName(result_rows)
