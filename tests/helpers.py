"""Small builders for made-up accounts and ticks used across tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession


from tickfold.functions import packed_time as pt

ACCOUNT_DDL = (
    "ticker string, user_name string, buy decimal(18,4), cash decimal(18,4), numb_share bigint, "
    "previous_price decimal(18,4), profit decimal(18,4), sell decimal(18,4), time bigint, "
    "total_value decimal(18,4)"
)

DAY = dt.date(2026, 3, 2)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.0001"))


def account(ticker, user, buy, sell, previous_price, cash, shares=0, basis=0, profit=0, time=0):
    return (ticker, user, money(buy), money(cash), shares, money(previous_price), money(profit),
            money(sell), time, money(basis))


def accounts(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, ACCOUNT_DDL)


def packed(h, m, s, frac=0) -> int:
    return ((h * 100 + m) * 100 + s) * 10**9 + frac


def valid_ticks(spark: SparkSession, rows, day: dt.date = DAY) -> DataFrame:
    """rows: (time_new, ticker, volume, price) with the price as text or number."""
    df = spark.createDataFrame(
        [(day, t, k, v, money(p)) for t, k, v, p in rows],
        "trade_date date, time_new bigint, ticker string, volume bigint, price decimal(18,4)",
    )
    return df.select(
        "trade_date", pt.timestamp_on("trade_date", "time_new").alias("ts"), "time_new", "ticker", "volume", "price"
    )


def state(row) -> tuple:
    """previous_price, cash, numb_share, total_value, profit of an account row."""
    return (row["previous_price"], row["cash"], row["numb_share"], row["total_value"], row["profit"])


def as_set(df: DataFrame, cols=None) -> set:
    cols = cols or df.columns
    return {tuple(r) for r in df.select(*cols).collect()}



