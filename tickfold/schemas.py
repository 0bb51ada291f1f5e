"""Column names and types shared by every job.

Money is ``DECIMAL(18,4)``: the stored tables carry doubles with at most four
decimals, which are rounded to four places once, on read, and then computed
exactly.  Inside the backtest fold money travels as ``BIGINT`` ten-thousandths
(``units``) so that arithmetic stays exact and fast.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
MONEY_SQL = "decimal(18,4)"

# Ten-thousandths per money unit: DECIMAL(18,4) unscaled values.
UNITS_PER_MONEY = 10_000

MONEY_COLUMNS = ("buy", "cash", "previous_price", "profit", "sell", "total_value")

# The account table's ten columns, in stored order.
ACCOUNT_COLUMNS = (
    "ticker",
    "user_name",
    "buy",
    "cash",
    "numb_share",
    "previous_price",
    "profit",
    "sell",
    "time",
    "total_value",
)

# Strategy state that a step can change.
STATE_COLUMNS = ("cash", "numb_share", "total_value", "profit", "previous_price", "time")

# Columns of a tick as the strategy sees it.
TICK_COLUMNS = ("trade_date", "ts", "time_new", "ticker", "volume", "price")

# Headerless four-field tick files: time, ticker, volume, price.
TICK_FILE_SCHEMA = T.StructType(
    [
        T.StructField("time_new", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("volume", T.LongType()),
        T.StructField("price", T.DoubleType()),
    ]
)

# The message topic's record layout, as a Kafka source or a file copy gives it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("msg_ts", T.TimestampType()),
    ]
)

# The five metrics a history chart can show.
METRICS = ("cash", "numb_share", "price", "profit", "total_value")

# Actions of one strategy step.
IDLE, HOLD, BUY, SELL = "idle", "hold", "buy", "sell"
