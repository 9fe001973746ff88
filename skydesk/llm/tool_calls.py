"""Tool calls of conversations: linked with their results, ordered, validated and written as canonical JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skydesk.llm.storage import saved

KEY = ["conv_id", "call_id"]
#: Keep nulls, so that an answer without content differs from one without the field.
WITH_NULLS = {"ignoreNullFields": "false"}


def json_type(value: Column) -> Column:
    """JSON Schema's name for the type of a variant; whole numbers are ``integer``."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind.rlike(r"^(BIGINT|DECIMAL\(\d+,0\))$"), "integer")
        .when(kind.rlike("^(DECIMAL|DOUBLE|FLOAT)"), "number")
        .when(kind == "VOID", "null")
        .otherwise(F.lower(F.regexp_extract(kind, r"^\w+", 0)))
    )


def problems(arguments: Column, types: Column, required: Column) -> Column:
    """What is wrong with a call's arguments, in order; empty if nothing is.

    ``types`` maps the tool's parameters to their type and allowed values, as
    text (null: any value; no map: no such tool), ``required`` lists those that
    must be given.
    """
    parsed = F.try_variant_get(F.try_parse_json(arguments), "$", "map<string,variant>")
    given = F.map_keys(parsed)
    missing = F.transform(F.array_except(required, given), lambda name: F.concat(F.lit("missing "), name))

    def wrong(entry: Column) -> Column:
        kind, wanted = json_type(entry["value"]), F.element_at(types, entry["key"])
        fits = (kind == wanted["type"]) | ((kind == "integer") & (wanted["type"] == "number"))
        allowed = F.array_contains(wanted["allowed"], F.try_variant_get(entry["value"], "$", "string"))
        return (
            F.when(wanted.isNull(), F.concat(F.lit("unknown "), entry["key"]))
            .when(~fits, F.concat(F.lit("type of "), entry["key"]))
            .when(~allowed, F.concat(F.lit("value of "), entry["key"]))
        )

    mistakes = F.array_compact(F.transform(F.map_entries(parsed), wrong))
    return (
        F.when(types.isNull(), F.array(F.lit("unknown tool")))
        .when(parsed.isNull(), F.array(F.lit("arguments are not a JSON object")))
        .otherwise(F.array_sort(F.concat(missing, mistakes)))
    )


def steps(calls: DataFrame, needs: DataFrame) -> DataFrame:
    """(conv_id, call_id, step): 0 for a call that needs no other, else one more than the last step it needs.

    ``needs`` (conv_id, call_id, need) names the calls whose results a call
    uses. Calls in or behind a circle get no row. Takes a pass for each step.
    """
    needs = saved(needs.distinct(), "needs")
    wanted = needs.groupBy(*KEY).agg(F.count("*").alias("wanted"))
    placed = saved(calls.select(*KEY).join(wanted, KEY, "left_anti").withColumn("step", F.lit(0)), "steps")
    while True:
        met = needs.join(placed.withColumnRenamed("call_id", "need"), ["conv_id", "need"])
        met = met.groupBy(*KEY).agg(F.count("*").alias("met"), (F.max("step") + 1).alias("step"))
        ready = met.join(wanted, KEY).where("met = wanted").select(*KEY, "step").join(placed, KEY, "left_anti")
        ready = saved(ready, "steps")
        if ready.isEmpty():
            return placed
        placed = placed.union(ready)


def linked_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row for each call, or result without a call, of each conversation.

    ``calls`` has conv_id, turn, call_id, name, arguments (JSON text) and needs
    (ids of calls whose results it uses), ``results`` has conv_id, turn,
    call_id and content, ``tools`` a row for each parameter: name, parameter,
    type (of JSON Schema), required and, if only some values are allowed for any
    parameter, allowed: a list of them as text, or null.

    Returns conv_id, call_id, step (ordering by it puts each call behind all
    that it needs; null in a circle), turn, status (answered, unanswered,
    no call, or no id), problems (see :func:`problems`; also needs that do not
    exist), n_calls and n_results (rows with that id), and call_json and
    result_json: canonical JSON, keys in order and no white space.

    If an id repeats within a conversation, its first row by turn and content
    counts. Rows without conv_id or call_id link with nothing.
    """
    calls = calls.select(*KEY, "turn", "name", "arguments", "needs")
    results = results.select(*KEY, F.col("turn").alias("result_turn"), "content")
    known = "conv_id is not null and call_id is not null"
    first = F.min(F.struct("turn", "name", "arguments", "needs")).alias("call")
    call = saved(calls.where(known).groupBy(*KEY).agg(first, F.count("*").alias("n_calls")).select(*KEY, "call.*", "n_calls"), "calls")
    answer = results.where(known).groupBy(*KEY).agg(F.min(F.struct("result_turn", "content")).alias("r"), F.count("*").alias("n_results"))

    asked = call.select(*KEY, F.explode(F.array_distinct("needs")).alias("need")).where("need is not null")
    there = call.select("conv_id", F.col("call_id").alias("need"))
    absent = asked.join(there, ["conv_id", "need"], "left_anti").groupBy(*KEY).agg(F.sort_array(F.collect_set("need")).alias("absent"))
    order = steps(call, asked.join(there, ["conv_id", "need"], "left_semi").select(*KEY, "need"))

    linked = call.join(answer.select(*KEY, "r.*", "n_results"), KEY, "full_outer").join(order, KEY, "left").join(absent, KEY, "left")
    status = F.when(F.col("n_calls").isNull(), "no call").when(F.col("n_results").isNull(), "unanswered").otherwise("answered")
    loose = calls.where(f"not ({known})").withColumn("n_calls", F.lit(1).cast("long"))
    loose = loose.unionByName(results.where(f"not ({known})").withColumn("n_results", F.lit(1).cast("long")), allowMissingColumns=True)
    linked = linked.withColumn("status", status).unionByName(loose.withColumn("status", F.lit("no id")), allowMissingColumns=True)

    if "allowed" not in tools.columns:
        tools = tools.withColumn("allowed", F.lit(None).cast("array<string>"))
    parameters = tools.where("name is not null and parameter is not null").groupBy("name", "parameter")
    parameters = parameters.agg(F.min("type").alias("type"), F.max("required").alias("required"), F.min("allowed").alias("allowed"))
    schema = parameters.groupBy("name").agg(
        F.map_from_entries(F.collect_list(F.struct("parameter", F.struct("type", "allowed")))).alias("types"),
        F.collect_list(F.when(F.col("required"), F.col("parameter"))).alias("required"),
    )
    linked = linked.join(schema, "name", "left")
    lost = F.transform(F.coalesce("absent", F.array().cast("array<string>")), lambda need: F.concat(F.lit("no call "), need))
    # Arguments that are no JSON are kept as a string.
    parsed = F.struct(F.try_parse_json("arguments").alias("arguments"), F.col("call_id").alias("id"), "name")
    plain = F.struct("arguments", F.col("call_id").alias("id"), "name")
    call_json = F.when(F.try_parse_json("arguments").isNull(), F.to_json(plain, WITH_NULLS)).otherwise(F.to_json(parsed, WITH_NULLS))
    result_json = F.to_json(F.struct("content", F.col("call_id").alias("id")), WITH_NULLS)
    return linked.select(
        "conv_id",
        "call_id",
        "step",
        F.coalesce("turn", "result_turn").alias("turn"),
        "status",
        F.when(F.col("n_calls").isNotNull(), F.concat(problems(F.col("arguments"), F.col("types"), F.col("required")), lost)).alias("problems"),
        F.coalesce("n_calls", F.lit(0)).alias("n_calls"),
        F.coalesce("n_results", F.lit(0)).alias("n_results"),
        F.when(F.col("n_calls").isNotNull(), call_json).alias("call_json"),
        F.when(F.col("n_results").isNotNull(), result_json).alias("result_json"),
    )
