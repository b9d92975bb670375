"""Tool calls of conversations, linked to their results and put in order.

Calls and results are joined by conversation and identifier. A call that needs the results of others comes
after them. Arguments are checked against the tool's schema, and the linked pair is written as
canonical JSON: sorted keys, no blanks, so equal content gives equal text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicata.llm.storage import stored


CALL = ["conv_id", "call_id"]
_FAR = 1 << 40


def call_levels(calls: DataFrame) -> DataFrame:
    """For every call (conv_id, call_id) its level: 0 without needs, else one more than the highest
    call it needs (among those of its conversation). Calls in a circle, and those that need them,
    have no level.

    Every call knows a least level and the calls that may still raise it. In each pass, finished
    calls pass on their level, and a call that waits for one other hands on whom that one waits for,
    so a chain shrinks by half.
    """
    ids = calls.select(*CALL).dropna().distinct()
    others = ids.select("conv_id", F.col("call_id").alias("other"))
    waits = calls.select(*CALL, F.explode("needs").alias("other")).dropna().distinct().join(others, ["conv_id", "other"], "left_semi")
    waits = waits.select(*CALL, "other", F.lit(1).cast("long").alias("steps"))
    state = _state(ids.withColumn("least", F.lit(0).cast("long")), waits)
    finished = -1
    while (now := state.where("open = 0").count()) > finished and not waits.isEmpty():
        finished = now
        asked = state.select("conv_id", F.col("call_id").alias("other"), F.col("least").alias("its_least"), "open", "next")
        answers = stored(waits.join(asked, ["conv_id", "other"]), "answers")
        known = answers.where("open < 2").groupBy(*CALL).agg(F.max(F.col("its_least") + F.col("steps")).alias("known"))
        least = state.join(known, CALL, "left").select(*CALL, F.greatest("least", F.coalesce("known", F.lit(0))).alias("least"))
        further = F.when(F.col("open") == 1, F.struct("next.other", (F.col("steps") + F.col("next.steps")).alias("steps"))).otherwise(F.struct("other", "steps"))
        # Steps around a circle would double for ever.
        waits = answers.where("open > 0").select(*CALL, further.alias("to")).groupBy(*CALL, "to.other").agg(F.least(F.max("to.steps"), F.lit(_FAR)).alias("steps"))
        waits = stored(waits, "waits")
        state = _state(least, waits)
    return state.where("open = 0").select(*CALL, F.col("least").alias("level"))


def _state(least: DataFrame, waits: DataFrame) -> DataFrame:
    """Per call its least level, the number of calls it waits for, and one of these."""
    open_waits = waits.groupBy(*CALL).agg(F.count("*").alias("open"), F.min(F.struct("other", "steps")).alias("next"))
    return stored(least.join(open_waits, CALL, "left").select(*CALL, F.least("least", F.lit(_FAR)).alias("least"), F.coalesce("open", F.lit(0)).alias("open"), "next"), "calls")


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call with its result, its problems and its canonical JSON.

    ``calls``: conv_id, turn, call_id, tool, arguments (JSON text), needs (ids of calls whose
    results it uses). ``results``: conv_id, call_id, content. ``schemas``: tool, name, type (string,
    integer, number, boolean, array or object), required.

    Returns conv_id, level, turn, call_id, tool, problems and json. Reading a conversation by
    level, turn and call_id is a topological order. ``problems`` holds, sorted: no id, no result,
    circular needs, unknown tool, unreadable arguments, and per argument missing, unknown or
    wrong type. Of several results to one call the smallest text counts. Repeated calls are kept.
    Identifiers count within their conversation, so others may use the same ones. A call without
    conv_id or call_id has no id. Other columns are ignored; a result without a call is left out.
    """
    answers = results.dropna(subset=CALL).groupBy(*CALL).agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    tools = schemas.groupBy("tool").agg(F.collect_set(F.struct("name", "type", "required")).alias("parameters"))
    rows = (
        calls.select("conv_id", "turn", "call_id", "tool", F.try_parse_json("arguments").alias("arguments"))
        .join(call_levels(calls), CALL, "left")
        .join(answers, CALL, "left")
        .join(tools, "tool", "left")
    )
    is_object = F.coalesce(F.schema_of_variant("arguments").startswith("OBJECT"), F.lit(False))
    given = F.when(is_object, F.map_entries(F.expr("CAST(arguments AS MAP<STRING, VARIANT>)")))
    kind = F.schema_of_variant
    kinds = lambda v: (
        F.when(kind(v).startswith("OBJECT"), "object")
        .when(kind(v).startswith("ARRAY"), "array")
        .when(kind(v) == "BIGINT", "integer")
        .when(kind(v).rlike("^(DECIMAL|DOUBLE|FLOAT)"), "number")
        .otherwise(F.lower(kind(v)))
    )
    typed = F.transform(given, lambda e: F.struct(e["key"].alias("name"), kinds(e["value"]).alias("type")))
    rows = rows.select("*", is_object.alias("readable"), typed.alias("given"))
    fits = lambda g, p: (g["type"] == p["type"]) | ((g["type"] == "integer") & (p["type"] == "number"))
    missing = F.filter("parameters", lambda p: p["required"] & ~F.exists("given", lambda g: g["name"] == p["name"]))
    unknown = F.filter("given", lambda g: ~F.exists("parameters", lambda p: p["name"] == g["name"]))
    wrong = F.filter("given", lambda g: F.exists("parameters", lambda p: (p["name"] == g["name"]) & ~fits(g, p)))
    named = lambda text, own: F.transform(own, lambda x: F.concat(F.lit(f"{text}: "), x["name"]))
    none = F.array().cast("array<string>")
    one = lambda text, condition: F.when(condition, F.array(F.lit(text))).otherwise(none)
    no_id = F.col("call_id").isNull() | F.col("conv_id").isNull()
    problems = F.array_sort(
        F.concat(
            one("no id", no_id),
            one("no result", F.col("answered").isNull()),
            one("circular needs", ~no_id & F.col("level").isNull()),
            one("unknown tool", F.col("parameters").isNull()),
            one("unreadable arguments", ~F.col("readable")),
            *(F.coalesce(own, none) for own in (named("missing", missing), named("unknown", unknown), named("wrong type", wrong))),
        )
    )
    message = F.to_json(F.struct("arguments", F.col("call_id").alias("id"), F.col("content").alias("result"), "tool"))
    return rows.select("conv_id", "level", "turn", "call_id", "tool", problems.alias("problems"), message.alias("json"))
