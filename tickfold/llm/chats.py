"""Conversations as canonical JSON lines, with tool calls where they were made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.operators.numbering import number_rows


def chat_lines(messages: DataFrame, linked: DataFrame) -> DataFrame:
    """(conv_id, line, turn, kind, call_id, wave, status, problems, record), one row per line.

    ``messages``: conv_id, turn, role, text; each row becomes a line of kind ``message``.
    ``linked``: what ``link_tool_calls`` returns; each row becomes a line of kind ``tool call``
    after the messages of its turn.  ``line`` numbers the lines of a conversation from 0 in turn
    order, those without a turn last.  ``record`` is the line itself.
    """
    said = messages.select("conv_id", "turn", F.lit("message").alias("kind"), F.to_json(F.struct("role", "text")).alias("record"))
    lines = said.unionByName(linked.withColumn("kind", F.lit("tool call")), allowMissingColumns=True)
    order = [F.col("turn").asc_nulls_last(), F.col("kind").asc(), F.xxhash64("record", "status").asc()]
    return number_rows(lines, order, ["conv_id"], "line", start=0).select(
        "conv_id", "line", "turn", "kind", "call_id", "wave", "status", "problems", "record"
    )
