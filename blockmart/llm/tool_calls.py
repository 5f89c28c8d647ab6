"""Tool calls of conversations linked to their results, ordered, checked and written as canonical JSON.

Calls and results meet in a hash join by conversation and call identifier, so a conversation of any
length spreads over all tasks.  A call stands after every call whose result it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockmart.llm.stored import look_up, stored, with_chunk
from blockmart.operators.sizing import broadcast_if_small

MOST_BROADCAST_TOOLS = 10_000
KEY = ["conv_id", "call_id"]
#: Type names of JSON values, by the type that a parsed value reports.
JSON_TYPES = {"BIGINT": "integer", "DOUBLE": "number", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def chain_starts(single: DataFrame) -> DataFrame:
    """``conv_id, call_id, start, steps``: where the chain of uses behind a call starts, and how far back.

    ``single`` has the calls that use exactly one other, ``used``.  Each round doubles how far back a
    call sees, so a chain takes as many rounds as its length has binary digits.  Calls whose chain runs
    in a circle are missing.
    """
    chains = stored(single.select(*KEY, F.col("used").alias("start"), F.lit(1).cast("long").alias("steps"), F.lit(True).alias("open")), "chains")
    seen, most = 1, 2 * chains.count()
    while seen <= most and not chains.where("open").isEmpty():
        before = chains.select("conv_id", F.col("call_id").alias("start"), F.col("start").alias("earlier"), F.col("steps").alias("more"))
        moved = chains.where("open").join(before, ["conv_id", "start"], "left").select(
            *KEY,
            F.coalesce("earlier", "start").alias("start"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.col("earlier").isNotNull().alias("open"),
        )
        chains = stored(chains.where("not open").union(moved), "chains")
        seen *= 2
    return chains.where("not open").drop("open")


def ordered_levels(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, level``: one more than the highest level among the calls that a call uses.

    Uses of calls that don't exist are left out.  Calls on a circle, and those that use them, have no
    level and are missing.  Chains of calls that use one other each are followed at once; the rounds
    are as many as the most calls with several uses that build on each other.
    """
    known = calls.select(*KEY).distinct()
    uses = calls.select(*KEY, F.explode("uses").alias("used")).distinct()
    uses = stored(uses.join(known.withColumnRenamed("call_id", "used"), ["conv_id", "used"], "left_semi"), "uses")
    counts = stored(uses.groupBy(*KEY).agg(F.count("*").alias("n"), F.min("used").alias("used")), "use-counts")
    chains = stored(with_chunk(chain_starts(counts.where("n = 1"))), "chain-starts")
    ready = stored(known.join(counts, KEY, "left_anti").withColumn("level", F.lit(0).cast("long")), "levels")
    levels = ready
    behind = chains.select("conv_id", F.col("call_id").alias("used"), "start", "steps")
    waiting = uses.join(counts.where("n > 1").select(*KEY), KEY, "left_semi").join(behind, ["conv_id", "used"], "left").select(
        *KEY, F.coalesce("start", "used").alias("start"), (F.coalesce("steps", F.lit(0)) + 1).alias("steps"), F.lit(None).cast("long").alias("level")
    )
    while not ready.isEmpty():
        new = ready.select("conv_id", F.col("call_id").alias("start"), F.col("level").alias("start_level"))
        level = F.coalesce("level", F.col("start_level") + F.col("steps")).alias("level")
        told = stored(waiting.join(new, ["conv_id", "start"], "left").select(*KEY, "start", "steps", level), "waiting")
        full = told.groupBy(*KEY).agg(F.max("level").alias("level"), F.count("*").alias("n"), F.count("level").alias("met"))
        ready = stored(full.where("met = n").select(*KEY, "level"), "levels")
        waiting = told.join(ready, KEY, "left_anti")
        levels = levels.union(ready)
    followed = look_up(chains, levels.withColumnRenamed("call_id", "start"), ["conv_id", "start"]).where("level is not null")
    return levels.union(followed.select(*KEY, (F.col("level") + F.col("steps")).alias("level")))


def _type_name(value: str) -> str:
    cases = " ".join(f"when '{k}' then '{v}'" for k, v in JSON_TYPES.items())
    reported = f"schema_of_variant({value})"
    return (
        f"case {reported} {cases} else case when {reported} like 'ARRAY%' then 'array' when {reported} like 'OBJECT%' then 'object' else 'number' end end"
    )


def checked(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """``calls`` with ``arguments`` parsed and ``problems``, a sorted list that is empty for a valid call.

    ``schemas`` has a row per tool and parameter: ``name, parameter, type, required``.
    """
    parameter = F.struct("parameter", "type", "required")
    tools = schemas.groupBy(F.col("name").alias("__tool")).agg(F.sort_array(F.collect_set(parameter)).alias("__parameters"))
    told = calls.join(broadcast_if_small(tools, MOST_BROADCAST_TOOLS), F.col("name") == F.col("__tool"), "left")
    told = told.withColumn("arguments", F.expr("try_parse_json(arguments)"))
    told = told.withColumn("__given", F.expr("if(schema_of_variant(arguments) like 'OBJECT%', try_cast(arguments as map<string, variant>), null)"))
    kind = _type_name("__given[p.parameter]")
    problems = f"""case
        when __tool is null then array('unknown tool')
        when __given is null then array('arguments are not a JSON object')
        else concat(
            transform(filter(__parameters, p -> p.required and not map_contains_key(__given, p.parameter)), p -> concat('missing: ', p.parameter)),
            transform(filter(__parameters, p -> map_contains_key(__given, p.parameter) and not ({kind} = p.type or (p.type = 'number' and {kind} = 'integer'))),
                p -> concat('not ', p.type, ': ', p.parameter)),
            transform(array_except(map_keys(__given), transform(__parameters, p -> p.parameter)), k -> concat('unexpected: ', k)))
        end"""
    return told.withColumn("problems", F.array_sort(F.expr(problems))).drop("__tool", "__parameters", "__given")


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call, and one per result without a call, sorted so that calls follow what they use.

    ``calls`` has ``conv_id, call_id, turn, name, arguments`` (JSON text) and ``uses`` (identifiers of
    calls); ``results`` has ``conv_id, call_id, turn, content``.  Of repeated identifiers the earliest
    turn counts.  ``status`` is ``linked``, ``unanswered``, ``early`` (the result comes before its call),
    ``circular`` or ``unasked``.  ``message`` is JSON with keys in order and no spaces.  Rows whose
    identifier is null never link and are left out.
    """
    named = [F.col(k).isNotNull() for k in KEY]
    first = calls.where(named[0] & named[1]).groupBy(*KEY).agg(
        F.min(F.struct("turn", "name", "arguments", F.coalesce("uses", F.array().cast("array<string>")).alias("uses"))).alias("c")
    )
    asked = stored(first.select(*KEY, "c.*"), "calls")
    answers = results.where(named[0] & named[1]).groupBy(*KEY).agg(F.min(F.struct("turn", "content")).alias("r"))
    answers = answers.select(*KEY, F.col("r.turn").alias("result_turn"), F.col("r.content").alias("content"))
    linked = checked(asked, schemas).join(ordered_levels(asked), KEY, "left").join(answers.hint("shuffle_hash"), KEY, "full")
    status = (
        F.when(F.col("uses").isNull(), "unasked")
        .when(F.col("level").isNull(), "circular")
        .when(F.col("result_turn").isNull(), "unanswered")
        .when(F.col("result_turn") <= F.col("turn"), "early")
        .otherwise("linked")
    )
    fields = F.struct("arguments", F.col("call_id").alias("id"), "name", F.col("content").alias("result"))
    rows = linked.select(*KEY, "level", "turn", "result_turn", status.alias("status"), "problems", F.to_json(fields).alias("message"))
    return rows.orderBy("conv_id", F.col("level").asc_nulls_last(), "turn", "call_id")
