"""Tick messages: decoding both JSON forms, rejects, and export for publishing.

A topic record has ``msg_offset, msg_partition, msg_key, value, msg_ts``
(Kafka's offset, partition, key, value and timestamp).  Decoding is a single
projection of built-in functions, so it runs the same on a batch table and on
a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfold.functions import json_ticks as jt
from tickfold.functions import packed_time as pt
from tickfold.functions.money import fixed_decimals
from tickfold.operators.numbering import number_rows
from tickfold.sources.parsing import parse_once
from tickfold.schemas import MONEY_SQL

DECODED_COLUMNS = ("msg_offset", "msg_ts", "trade_date", "ts", "time_new", "ticker", "volume", "price")


def _reason(value: Column, form: Column, raw: Column, time_new, ticker, volume, price_raw, price) -> Column:
    return (
        F.when(value.isNull(), F.lit("null body"))
        .when(value == "", F.lit("empty body"))
        .when(form.isNull(), F.lit("not a four-element tick array or single-key envelope"))
        .when(~jt.is_string(raw[1]) | (ticker == ""), F.lit("ticker is not a non-empty string"))
        .when(time_new.isNull(), F.lit("time is not digits"))
        .when(~pt.is_valid(time_new), F.lit("invalid packed time"))
        .when(volume.isNull(), F.lit("volume is not digits"))
        .when(price_raw.isNull(), F.lit("price is not a finite decimal"))
        .when(price.isNull() | (price <= 0), F.lit("price rounds to zero or less"))
    )


def check_messages(messages: DataFrame, price_scale: int = 2) -> DataFrame:
    """Every message with its decoded tick columns and a ``reject_reason``."""
    value = F.col("value")
    staged = messages.withColumn("_raw", jt.parse_message(value))
    staged = staged.withColumn("_form", F.when(F.col("_raw").isNotNull(), F.lit("tick")))
    raw = F.col("_raw")
    time_text = jt.element_text(raw[0])
    volume_text = jt.element_text(raw[2])
    staged = staged.withColumns(
        {
            "time_new": F.when(jt.is_digits(time_text), time_text.try_cast("bigint")),
            "ticker": jt.element_text(raw[1]),
            "volume": F.when(jt.is_digits(volume_text), volume_text.try_cast("bigint")),
            "_price_raw": jt.decimal_text(jt.element_text(raw[3])),
        }
    )
    staged = staged.withColumn(
        "price", F.bround(F.col("_price_raw"), price_scale).try_cast(MONEY_SQL)
    )
    reason = _reason(
        value, F.col("_form"), raw, F.col("time_new"), F.col("ticker"), F.col("volume"),
        F.col("_price_raw"), F.col("price"),
    )
    staged = staged.withColumn("reject_reason", reason)
    trade_date = pt.utc_date("msg_ts")
    checked = staged.withColumns(
        {"trade_date": trade_date, "ts": pt.timestamp_on(trade_date, F.col("time_new"))}
    ).drop("_form", "_raw", "_price_raw")
    return parse_once(checked)


def decode_tick_messages(messages: DataFrame, price_scale: int = 2) -> DataFrame:
    """Valid ticks of the messages, prices rounded to ``price_scale`` (ties to even)."""
    checked = check_messages(messages, price_scale)
    return checked.where(F.col("reject_reason").isNull()).select(*DECODED_COLUMNS)


def message_rejects(messages: DataFrame, price_scale: int = 2) -> DataFrame:
    """Messages that do not decode to a valid tick, unchanged, with a reason."""
    checked = check_messages(messages, price_scale)
    return checked.where(F.col("reject_reason").isNotNull()).select(
        "msg_offset", "msg_ts", "value", "reject_reason"
    )


def _price_text(price: Column) -> Column:
    return fixed_decimals(price, 4)


def export_tick_arrays(valid: DataFrame) -> DataFrame:
    """Each valid tick as ``[time,"ticker",volume,price]``, keyed by its ticker."""
    value = F.concat(
        F.lit("["),
        F.col("time_new").cast("string"),
        F.lit(","),
        jt.json_string(F.col("ticker")),
        F.lit(","),
        F.col("volume").cast("string"),
        F.lit(","),
        _price_text(F.col("price")),
        F.lit("]"),
    )
    return valid.select("trade_date", F.col("ticker").alias("msg_key"), value.alias("value"))


def export_tick_envelopes(valid: DataFrame) -> DataFrame:
    """Each valid tick as ``{"<row>":["time","ticker","volume","price"]}``.

    ``row_num`` counts from 0 within each trading day in (time_new, ticker,
    price, volume) order, numbered without sorting a day in one task.
    """
    order = [F.col(c).asc_nulls_last() for c in ("time_new", "ticker", "price", "volume")]
    numbered = number_rows(valid, order, group=["trade_date"], name="row_num", start=0)
    body = F.array(
        F.col("time_new").cast("string"),
        F.col("ticker"),
        F.col("volume").cast("string"),
        _price_text(F.col("price")),
    )
    value = F.to_json(F.create_map(F.col("row_num").cast("string"), body))
    return numbered.select("trade_date", "row_num", F.col("ticker").alias("msg_key"), value.alias("value"))
