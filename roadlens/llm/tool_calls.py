"""Tool calls of conversations linked to their results, checked and ordered.

A call is a message whose text is a JSON object with ``call`` (its id), ``name``,
``arguments`` and, if it uses what other calls returned, their ids in ``after``.  An object that
names a key twice isn't valid.  A call that can't be read, be it broken or too long to parse, is reported
with that problem, its turn and nothing else.
A result is one with ``result`` (the call's id) and ``content``.  Calls and
results meet in a hash join on conversation and id.  A call's step is the length
of the longest chain of calls that it builds on.  Arguments are checked against
the parameters of the tool, and the call is rendered as canonical JSON: keys
sorted, no spaces.

Everything is DataFrame work.  Steps take one small join for each link of the
longest chain.

Defined results: other messages are passed over, as are calls without an id; of
several calls or results with one id in a conversation the earliest counts; a
call in a circle, or after one, has no step; ids in ``after`` that name no call
are ignored; a null conversation links nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.common import stored

#: JSON types of a parameter and the types they have when parsed.
TYPES = {"string": ("STRING",), "integer": ("BIGINT",), "number": ("BIGINT", "DOUBLE", "DECIMAL"), "boolean": ("BOOLEAN",),
         "array": ("ARRAY",), "object": ("OBJECT",)}


def _field(path: str, kind: str = "string") -> Column:
    return F.try_variant_get("_json", path, kind)


def read_messages(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The calls and the results among the messages, one of each for an id."""
    parsed = messages.select(F.col(conversation).alias("conv"), F.col(turn).alias("turn"), F.when(
        F.ltrim(text).startswith("{"), F.try_parse_json(text)).alias("_json")).where("_json is not null and conv is not null")
    parsed = parsed.select("conv", "turn", _field("$.call").alias("call"), _field("$.result").alias("result"), F.struct(
        F.coalesce("turn", F.lit(0)).alias("turn"), F.to_json("_json").alias("json")).alias("message"))
    calls = parsed.where("call is not null").groupBy("conv", "call").agg(F.min("message").alias("message"))
    results = parsed.where("call is null and result is not null").groupBy("conv", F.col("result").alias("call")).agg(
        F.min("message").alias("message"))
    calls, results = (x.select("conv", "call", "message.turn", F.parse_json("message.json").alias("_json")) for x in (calls, results))
    return (calls.select("conv", "call", "turn", _field("$.name").alias("name"),
                                  F.to_json(F.try_variant_get("_json", "$.arguments", "variant")).alias("arguments"),
                                  _field("$.after", "array<string>").alias("after")),
            results.select("conv", "call", F.col("turn").alias("result_turn"),
                                    F.to_json(F.try_variant_get("_json", "$.content", "variant")).alias("content")))


def unreadable_calls(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", text: str = "text") -> DataFrame:
    """(conv_id, turn) of every message that has the form of a call but can't be parsed."""
    call = F.ltrim(text).startswith("{") & F.contains(F.col(text), F.lit('"call"'))
    return messages.where(call & F.col(conversation).isNotNull() & F.try_parse_json(text).isNull()).select(
        F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"))


def steps(calls: DataFrame) -> DataFrame:
    """(conv, call, step) of every call: 0 if it builds on none, else one more than the last it waits for."""
    links = calls.select("conv", "call", F.explode(F.array_distinct("after")).alias("needs"))
    known = calls.select("conv", F.col("call").alias("needs"))
    links = stored(links.join(known, ["conv", "needs"]), "call_links")
    waits = links.groupBy("conv", "call").agg(F.count("*").alias("waits"))
    state = calls.select("conv", "call").join(waits, ["conv", "call"], "left").select(
        "conv", "call", F.coalesce("waits", F.lit(0)).alias("waits"))
    state = stored(state.withColumn("step", F.when(F.col("waits") == 0, 0)), "call_steps")
    step = 0
    while not (ready := state.where(F.col("step") == step)).isEmpty():
        done = links.join(ready.select("conv", F.col("call").alias("needs")), ["conv", "needs"]).groupBy("conv", "call").agg(
            F.count("*").alias("done"))
        left = F.col("waits") - F.coalesce("done", F.lit(0))
        step += 1
        state = stored(state.join(done, ["conv", "call"], "left").select("conv", "call", left.alias("waits"), F.coalesce(
            "step", F.when(left == 0, step)).alias("step")), "call_steps")
    return state.select("conv", "call", "step")


def check_arguments(calls: DataFrame, parameters: DataFrame) -> DataFrame:
    """The calls with ``problems``: what is wrong with their arguments, sorted; empty if nothing is.

    ``parameters`` (tool, parameter, type, required) has a row for each
    parameter of each tool; a tool without parameters has one with a null name.
    """
    tools = parameters.groupBy("tool").agg(F.collect_set(F.struct("parameter", "type", "required")).alias("schema"))
    given = F.coalesce(F.expr("try_variant_get(parse_json(arguments), '$', 'map<string,variant>')"), F.expr("map()").cast("map<string,variant>"))
    joined = calls.join(tools, calls["name"] == tools["tool"], "left").withColumn("_given", given)
    joined = joined.withColumn("_given", F.transform_values("_given", lambda _, v: F.regexp_extract(F.schema_of_variant(v), r"^\w+", 0)))

    def fault(p: Column) -> Column:
        found = F.get(F.filter(F.map_entries("_given"), lambda e: e["key"] == p["parameter"]), F.lit(0))["value"]
        fits = F.lit(False)
        for kind, types in TYPES.items():
            fits = fits | ((p["type"] == kind) & found.isin(*types))
        return (F.when(found.isNull() & p["required"] & p["parameter"].isNotNull(), F.concat(F.lit("missing "), p["parameter"]))
                .when(found.isNotNull() & ~fits, F.concat(p["parameter"], F.lit(" is not of type "), p["type"])))

    unknown = F.transform(F.filter(F.map_keys("_given"), lambda k: ~F.exists("schema", lambda p: p["parameter"].eqNullSafe(k))),
                          lambda k: F.concat(F.lit("unknown "), k))
    faults = F.filter(F.concat(F.transform("schema", fault), unknown), F.isnotnull)
    return joined.withColumn("problems", F.when(F.col("schema").isNull(), F.array(F.lit("unknown tool"))).otherwise(
        F.sort_array(faults))).drop("_given", "schema", "tool")


def link_tool_calls(messages: DataFrame, parameters: DataFrame, conversation: str = "conv_id",
                    turn: str = "turn", text: str = "text") -> DataFrame:
    """One row per call: (conv_id, call, turn, result_turn, step, problems, message); unreadable ones have no ``call``."""
    calls, results = read_messages(messages, conversation, turn, text)
    calls = stored(calls, "tool_calls")
    linked = check_arguments(calls, parameters).join(results, ["conv", "call"], "left").join(steps(calls), ["conv", "call"])
    # parsed objects keep their keys in order, so writing one gives the canonical form
    plain = F.to_json(F.struct("call", "name", "step", "result_turn"))
    whole = F.concat(F.lit('{"arguments":'), F.coalesce("arguments", F.lit("null")), F.lit(',"content":'),
                     F.coalesce("content", F.lit("null")), F.lit(","), F.substring(plain, F.lit(2), F.length(plain)))
    linked = linked.select(F.col("conv").alias("conv_id"), "call", "turn", "result_turn", "step", "problems",
                           F.to_json(F.parse_json(whole)).alias("message"))
    unreadable = unreadable_calls(messages, conversation, turn, text).withColumn("problems", F.array(F.lit("unreadable")))
    return linked.unionByName(unreadable, allowMissingColumns=True)
