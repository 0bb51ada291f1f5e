"""Tool calls of chats, linked to their results and written as canonical JSON.

Calls and results are hash-joined by identifier.  Identifiers may start again in later
turns: a result belongs to the last call of its identifier before it.  Arguments may
refer to the result of another call; calls are ordered in waves, each needing results of earlier waves
only.  Arguments are checked against the parameters of their tool.  All of it are
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfold.session import require_checkpoint_dir

#: An argument "$result:ID" stands for the result of call ID of the same conversation.
REFERENCE = r'"\$result:([^"]+)"'
#: Parameter types and the start of the names that Spark has for such JSON values.
TYPES = {
    "string": "STRING", "integer": "BIGINT", "number": "BIGINT|DECIMAL|DOUBLE", "boolean": "BOOLEAN",
    "object": "OBJECT", "array": "ARRAY", "null": "VOID",
}
_KEY = ["conv_id", "call_id"]
#: A call's place is its turn; one without a turn may be answered at any turn.
_PLACED = [*_KEY, "place"]
_FIRST, _LAST = -(2**63), 2**63 - 1


def canonical_json(text: Column) -> Column:
    """JSON with sorted keys, no blanks and plain numbers; null if ``text`` is not JSON."""
    return F.to_json(F.try_parse_json(text))


def _with_last_call(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Add ``place``, that of the last call of the row's identifier up to ``at``; null if there is none.

    ``places``: conv_id, call_id, place of all calls.  A row with ``before`` does not see a call at ``at`` itself.
    """
    seen = rows.select(*_KEY, "at", F.when(F.col("before"), 0).otherwise(2).alias("rank"), F.struct(*rows.columns).alias("row"))
    both = seen.unionByName(places.select(*_KEY, F.col("place").alias("at"), F.lit(1).alias("rank"), "place"), allowMissingColumns=True)
    earlier = Window.partitionBy(*_KEY).orderBy("at", "rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("place", F.last("place", ignorenulls=True).over(earlier)).filter("row is not null")
    return found.select("row.*", "place").drop("at", "before")


def call_waves(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, place, wave) of the calls whose references can be resolved.

    Wave 0 needs no result; others come one after the last wave they need.  A reference means the
    last call of that identifier up to the same place, and never the referring call.  Calls that refer to
    a missing call, or in a circle, have no row.  Calls that share identifier and place wait for
    each other's needs.  Work repeats once per wave.
    """
    require_checkpoint_dir(calls.sparkSession)
    ids = F.regexp_extract_all(F.coalesce("arguments", F.lit("")), F.lit(REFERENCE), F.lit(1))
    listed = calls.groupBy(*_PLACED).agg(F.array_distinct(F.flatten(F.collect_set(ids))).alias("needs")).checkpoint()
    references = listed.select("conv_id", F.explode("needs").alias("call_id"), F.col("call_id").alias("by"), F.col("place").alias("by_place"))
    at = F.when(F.col("by_place") == _FIRST, _LAST).otherwise(F.col("by_place"))
    needs = _with_last_call(references.withColumns({"at": at, "before": F.col("call_id") == F.col("by")}), listed.select(*_PLACED)).select(
        "conv_id", F.col("by").alias("call_id"), F.col("by_place").alias("place"), F.col("call_id").alias("need"), F.col("place").alias("need_place")
    ).checkpoint()
    free = listed.filter(F.size("needs") == 0).select(*_PLACED, F.lit(0).alias("wave"))
    done, count = free, -1
    while (now := done.count()) != count:
        count = now
        known = done.select("conv_id", F.col("call_id").alias("need"), F.col("place").alias("need_place"), "wave")
        ready = (
            needs.join(known, ["conv_id", "need", "need_place"], "left")
            .groupBy(*_PLACED)
            .agg((F.max("wave") + 1).alias("wave"), F.count_if(F.col("wave").isNull()).alias("open"))
            .filter("open = 0")
            .drop("open")
        )
        done = free.unionByName(ready).checkpoint()
    return done


def _problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with the arguments (a map of JSON values), as sorted short texts."""
    names = F.map_keys(arguments)
    given = lambda p: F.array_contains(names, p["parameter"])
    fits = lambda p: F.rlike(F.schema_of_variant(F.element_at(arguments, p["parameter"])), F.concat(F.lit("^("), p["pattern"], F.lit(")")))
    refers = lambda p: F.to_json(F.element_at(arguments, p["parameter"])).rlike(f"^{REFERENCE}$")
    missing = F.filter(parameters, lambda p: p["required"] & ~given(p))
    wrong = F.filter(parameters, lambda p: given(p) & ~F.coalesce(fits(p) | refers(p), F.lit(False)))
    unknown = F.filter(names, lambda name: ~F.exists(parameters, lambda p: p["parameter"] == name))
    say = lambda what, found: F.transform(found, lambda p: F.concat(F.lit(f"{what} "), p["parameter"]))
    return F.array_sort(F.concat(say("missing", missing), say("wrong type", wrong), F.transform(unknown, lambda n: F.concat(F.lit("unknown "), n))))


def _with_turn(table: DataFrame, *columns: str) -> DataFrame:
    """The distinct rows of the columns that count; without a turn column every turn is null."""
    turn = F.col("turn") if "turn" in table.columns else F.lit(None)
    return table.select(*_KEY, turn.cast("bigint").alias("turn"), *columns).distinct()


def _pair(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Calls beside their results, and each call and result that has no partner.

    ``pairing`` says why a row has no partner though its identifier is known, or has no call.
    """
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    placed = calls.withColumn("place", F.coalesce("turn", F.lit(_FIRST)))
    known = placed.filter(named).withColumn("alike", F.count(F.lit(1)).over(Window.partitionBy(*_PLACED)))
    known = known.join(call_waves(known), _PLACED, "left").withColumn("place", F.when(F.col("alike") == 1, F.col("place")))
    at = {"at": F.coalesce("turn", F.lit(_LAST)), "before": F.lit(False)}
    answers = _with_last_call(results.filter(named).withColumns(at), placed.filter(named).select(*_PLACED).distinct())
    c, r = known.alias("c"), answers.alias("r")
    same = [F.col(f"c.{name}") == F.col(f"r.{name}") for name in _PLACED]
    is_call, is_result = F.col("c.call_id").isNotNull(), F.col("r.call_id").isNotNull()
    pairing = F.when(F.col("c.alike") > 1, "ambiguous").when(~is_call & F.col("r.place").isNotNull(), "ambiguous").when(~is_call, "no call")
    paired = c.join(r, same, "full").select(
        *(F.coalesce(f"c.{name}", f"r.{name}").alias(name) for name in (*_KEY, "turn")),
        "c.name", "c.arguments", "c.wave", "r.content", is_call.alias("called"), is_result.alias("answered"), pairing.alias("pairing"),
    )
    for rows, called in ((calls, True), (results, False)):
        nameless = rows.filter(~named).withColumns({"called": F.lit(called), "answered": F.lit(not called), "pairing": F.lit("no identifier")})
        paired = paired.unionByName(nameless, allowMissingColumns=True)
    return paired


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Every call with its results: (conv_id, call_id, turn, wave, status, problems, record).

    ``calls``: conv_id, call_id, name, arguments (JSON text).  ``results``: conv_id, call_id, content.
    Both may have a ``turn``, their place in the conversation, by which a result finds the last call
    of its identifier.  ``tools``: name, parameter, type (a key of ``TYPES``), required; one row per parameter.

    Only rows equal in all these columns count as one.  A call with several results has a row for
    each, and a result without a call has a row of its own, with the result's turn.
    ``wave`` orders the calls; within a wave they are independent.  ``record`` is
    canonical JSON of the call and its result.  status is the first that applies of:
    ``no identifier`` (conv_id or call_id is null), ``ambiguous`` (different calls share identifier and turn,
    so they and their results stay apart), ``no call`` (a result alone), ``unresolved`` (a reference
    leads nowhere or in a circle; wave is null), ``unknown tool``, ``invalid`` (see problems), ``no result``, ``ok``.
    Further columns are ignored.
    """
    pattern = F.element_at(F.create_map(*[F.lit(x) for pair in TYPES.items() for x in pair]), F.col("type"))
    parameters = tools.groupBy("name").agg(
        F.array_sort(F.collect_set(F.struct("parameter", F.coalesce(pattern, F.lit("")).alias("pattern"), F.coalesce("required", F.lit(False)).alias("required")))).alias("parameters")
    )
    problems = F.when(F.try_parse_json("arguments").isNull() | F.col("given").isNull(), F.array(F.lit("arguments are no JSON object"))).otherwise(_problems(F.col("given"), F.col("parameters")))
    linked = (
        _pair(_with_turn(calls, "name", "arguments"), _with_turn(results, "content")).join(parameters, "name", "left")
        .withColumn("given", F.from_json("arguments", "map<string,variant>"))
        .withColumn("problems", F.when(F.col("called"), problems))
    )
    status = (
        F.when(F.col("pairing").isNotNull(), F.col("pairing"))
        .when(F.col("wave").isNull(), "unresolved").when(F.col("parameters").isNull(), "unknown tool")
        .when(F.size("problems") > 0, "invalid").when(~F.col("answered"), "no result").otherwise("ok")
    )
    arguments = F.coalesce(F.try_parse_json("arguments"), F.to_variant_object(F.struct(F.col("arguments").alias("text"))))
    record = F.to_json(F.struct(F.when(F.col("called"), arguments).alias("arguments"), F.col("call_id").alias("id"), "name", F.col("content").alias("result")))
    return linked.select(*_KEY, "turn", "wave", status.alias("status"), F.coalesce("problems", F.array().cast("array<string>")).alias("problems"), record.alias("record"))
