"""Chats with tool calls as training lines: calls linked to results, ordered, checked and written as canonical JSON.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwise.llm.groups import saved

#: How an argument names the result of another call: {"$result": "id of the call"}.
REFERENCE = r'"\$result"\s*:\s*"((?:[^"\\]|\\.)*)"'
#: A place or step behind all others.
LAST = 2**31 - 1
#: JSON schema types by the kind of value that they accept.
KINDS = {"string": "STRING", "integer": "BIGINT", "number": r"BIGINT|DOUBLE|FLOAT|DECIMAL.*",
         "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*", "null": "VOID"}


def canonical(text: Column) -> Column:
    """JSON text with sorted keys and without white space; null if it isn't valid JSON."""
    return F.to_json(F.try_parse_json(text))


def _linked(asks: DataFrame, calls: DataFrame) -> DataFrame:
    """``asks`` with ``key``: the nearest earlier call of their conv_id and call_id, else the first later one, else null.

    Both tables are ordered by turn and place; at the same place, an ask comes before the call.
    """
    both = asks.withColumn("__call", F.lit(None).cast("long")).unionByName(
        calls.select("conv_id", "call_id", "turn", "place", F.col("key").alias("__call")), allowMissingColumns=True)
    order = Window.partitionBy("conv_id", "call_id").orderBy("turn", "place", F.col("__call").asc_nulls_first())
    before = F.last("__call", True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first = F.first("__call", True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return both.withColumn("key", F.coalesce(before, first)).filter("__call is null").drop("__call")


def _levels(calls: DataFrame) -> DataFrame:
    """(key, step): how many calls must come before, along the longest chain of references.

    Calls are peeled off in rounds, one for each step of the longest chain.
    Calls in a circle of references, or behind one, get no step.
    """
    needs = calls.select("conv_id", "turn", F.col("key").alias("by"), F.col("call_id").alias("own"), "place", F.explode(
        F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1)))).alias("call_id"))
    # A call can use the results of all calls of its turn; its own id means an earlier call if there is one.
    needs = needs.withColumn("place", F.when(F.col("own") == F.col("call_id"), F.col("place")).otherwise(F.lit(LAST)))
    # References to calls that don't exist hold nothing up; the argument check reports them.
    open_needs = saved(_linked(needs, calls).filter("key is not null").select(
        F.col("by").alias("key"), F.col("key").alias("needed")), "call-needs")
    ordered = saved(calls.select("key").join(open_needs, "key", "left_anti").withColumn("step", F.lit(0)), "call-steps")
    done, step = ordered, 0
    while not open_needs.isEmpty():
        step += 1
        left = saved(open_needs.join(done.select(F.col("key").alias("needed")), "needed", "left_anti"), "call-needs")
        done = saved(open_needs.select("key").distinct().join(left, "key", "left_anti")
                     .withColumn("step", F.lit(step)), "call-steps")
        if done.isEmpty():
            break
        ordered, open_needs = ordered.union(done), left
    return ordered


def _argument_errors(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """(key, errors): what is wrong with each call's arguments; calls without an error are left out."""
    parsed = calls.join(tools.withColumn("known", F.lit(True)), "name", "left").withColumn(
        "value", F.try_parse_json("arguments"))
    whole = F.when(F.col("known").isNull(), "unknown tool").when(
        F.col("value").isNull() | ~F.schema_of_variant("value").startswith("OBJECT"), "arguments are no JSON object")
    bad = parsed.select("key", whole.alias("error")).filter("error is not null")
    fine = parsed.filter(whole.isNull())
    given = F.json_object_keys("arguments")
    wants = fine.select("key", "arguments", "value", given.alias("given"), F.explode("parameters").alias("p"))
    missing = wants.filter("p.required and not array_contains(given, p.name)").select(
        "key", F.concat(F.lit("missing: "), "p.name").alias("error"))
    names = F.transform("parameters", lambda p: p["name"])
    extra = fine.select("key", F.explode(F.array_except(given, names)).alias("k")).select(
        "key", F.concat(F.lit("not in the schema: "), "k").alias("error"))
    own = F.from_json("arguments", "map<string,variant>")
    typed = wants.withColumn("own", F.element_at(own, F.col("p.name"))).filter("own is not null")
    kind = F.schema_of_variant("own")
    accepts = F.lit(False)
    for name, kinds in KINDS.items():
        accepts = F.when(F.col("p.type") == name, kind.rlike(f"^({kinds})$")).otherwise(accepts)
    # The result of another call is checked when it is there, not now.
    wrong = typed.filter(~accepts & ~F.to_json("own").rlike(REFERENCE)).select(
        "key", F.concat(F.lit("wrong type: "), "p.name").alias("error"))
    return bad.union(missing).union(extra).union(wrong).groupBy("key").agg(
        F.array_sort(F.collect_set("error")).alias("errors"))


def format_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row for each message of each chat, ready to be written as a training line.

    ``messages`` has conv_id, turn, role, text, tool_calls (array of id, name
    and arguments, a JSON text) and tool_call_id, which a message of role
    ``tool`` shares with the call that it answers.  ``tools`` has name
    (unique) and parameters (array of name, type and required).

    Returns conv_id, turn, step, part, line and errors; a chat reads in the
    order of (turn, step, part).  A result stands right behind its call, at the
    call's turn, whenever it arrived.  If calls share an id, a result belongs to
    the nearest one before it.  Calls of a turn are ordered so that each follows
    those whose results its arguments refer to, then by id.  ``line`` is canonical JSON.
    ``errors`` lists, for calls, arguments that break the schema, an unknown
    tool, an id used twice, a circle of references or a missing result, and
    for results a missing call.  Null texts give messages without content,
    messages with a null conv_id are their own chat.
    """
    rows = messages.withColumn("conv_id", F.coalesce(F.col("conv_id"), F.lit(-1)))
    calls = rows.select("conv_id", "turn", F.posexplode("tool_calls").alias("place", "c")).select(
        F.monotonically_increasing_id().alias("key"), "conv_id", "turn", "place",
        F.coalesce("c.id", F.lit("")).alias("call_id"), "c.name", "c.arguments")
    # ``use`` numbers the calls that share an id; their order doesn't depend on the order of rows.
    same = Window.partitionBy("conv_id", "call_id")
    calls = saved(calls.withColumns({
        "use": F.row_number().over(same.orderBy("turn", "place", "name", "arguments")),
        "uses": F.count(F.lit(1)).over(same)}), "tool-calls")
    results = _linked(rows.filter("role = 'tool'").select(
        "conv_id", "turn", F.lit(LAST).alias("place"), F.coalesce("tool_call_id", F.lit("")).alias("call_id"), "text"), calls)
    results = saved(results.select("key", "conv_id", F.col("turn").alias("arrived"), "call_id", "text"), "call-results")
    answered = results.select("key").distinct().withColumn("answered", F.lit(True))
    found = calls.join(_levels(calls), "key", "left").join(_argument_errors(calls, tools), "key", "left").join(
        answered, "key", "left")
    problem = F.array_compact(F.array(
        F.when(F.col("uses") > 1, "id used twice"), F.when(F.col("step").isNull(), "circle of references"),
        F.when(F.col("answered").isNull(), "no result")))
    none = F.array().cast("array<string>")
    errors = F.concat(F.coalesce("errors", none), problem)
    found = saved(found.select("key", "conv_id", "call_id", "use", "turn", "name", "arguments",
                               F.coalesce("step", F.lit(LAST)).alias("step"), errors.alias("errors")), "linked-calls")
    line = lambda **fields: F.to_json(F.struct(*[fields[k].alias(k) for k in sorted(fields)]))
    part = lambda kind: F.concat("call_id", F.lit("/"), F.lpad(F.coalesce("use", F.lit(0)).cast("string"), 10, "0"),
                                 F.lit(f"/{kind}")).alias("part")
    plain = rows.filter("role is null or role <> 'tool'").select(
        "conv_id", "turn", F.lit(-1).alias("step"), F.lit("").alias("part"),
        line(content=F.col("text"), role=F.col("role")).alias("line"), none.alias("errors"))
    asked = found.select(
        "conv_id", "turn", "step", part(0),
        line(arguments=F.coalesce(canonical(F.col("arguments")), "arguments"), id=F.col("call_id"), name=F.col("name"),
             role=F.lit("call")).alias("line"), "errors")
    told = results.join(found.select("key", "use", "turn", "step"), "key", "left").select(
        "conv_id", F.coalesce("turn", "arrived").alias("turn"), F.coalesce("step", F.lit(LAST)).alias("step"), part(1),
        line(content=F.coalesce(canonical(F.col("text")), "text"), role=F.lit("tool"), tool_call_id=F.col("call_id"))
        .alias("line"), F.when(F.col("step").isNull(), F.array(F.lit("no call"))).otherwise(none).alias("errors"))
    return plain.union(asked).union(told)
