"""Headerless four-field tick files, one folder per trading day.

Files hold ``time_new,ticker,volume,price`` lines in numeric time order and
live under ``<root>/trade_date=YYYY-MM-DD/``, so Spark's partition discovery
supplies the day and a filter on it prunes whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.functions.money import fixed_decimals, money
from tickfold.operators.numbering import number_rows
from tickfold.operators.ticks import check_ticks
from tickfold.schemas import TICK_FILE_SCHEMA


def read_tick_files(spark: SparkSession, root: str) -> DataFrame:
    """Tick files under ``root`` with the declared schema; the day from the folder."""
    return (
        spark.read.schema(TICK_FILE_SCHEMA)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .csv(root)
        .select("trade_date", "time_new", "ticker", "volume", "price")
    )


def tick_csv_lines(ticks: DataFrame) -> DataFrame:
    """The CSV lines of each trading day, numbered from 1 in numeric time order.

    Rows missing any of the four fields are left out, as are prices that are no finite number.  Price is written with
    exactly four decimals; the ticker as stored, without quotes.
    """
    complete = ticks.where(
        F.col("time_new").isNotNull()
        & F.col("ticker").isNotNull()
        & F.col("volume").isNotNull()
        & money("price").isNotNull()
    )
    order = [F.col(c).asc_nulls_last() for c in ("time_new", "ticker", "price", "volume")]
    numbered = number_rows(complete, order, group=["trade_date"], name="line_no")
    price = fixed_decimals(F.round(F.col("price"), 4), 4)
    line = F.concat_ws(
        ",", F.col("time_new").cast("string"), F.col("ticker"), F.col("volume").cast("string"), price
    )
    return numbered.select("trade_date", "line_no", line.alias("line"))


def write_tick_csv(ticks: DataFrame, root: str) -> None:
    """Write one folder of headerless CSV files per trade_date, in line order.

    Only the days present in ``ticks`` are replaced (dynamic partition
    overwrite); other days' folders stay.  Lines are written as plain text so
    that no quoting or escaping alters them.
    """
    lines = tick_csv_lines(ticks)
    (
        lines.repartitionByRange("trade_date", "line_no")
        .sortWithinPartitions("trade_date", "line_no")
        .select("trade_date", F.col("line").alias("value"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("trade_date")
        .text(root)
    )


def load_tick_files(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw tick rows into (valid ticks, rejects with a reason)."""
    checked = check_ticks(raw)
    valid = checked.where(F.col("reject_reason").isNull()).select(
        "trade_date", "ts", "time_new", "ticker", "volume", "price"
    )
    rejects = checked.where(F.col("reject_reason").isNotNull()).select(
        "trade_date", "time_new", "ticker", "volume", F.col("raw_price").alias("price"), "reject_reason"
    )
    return valid, rejects


def write_ticks(valid: DataFrame, rejects: DataFrame, root: str) -> None:
    """Write valid ticks by trade_date under ``root/ticks`` and rejects under ``root/rejects``.

    Rerunning a day replaces that day's partition only.
    """
    for frame, name in ((valid, "ticks"), (rejects, "rejects")):
        (
            frame.repartitionByRange("trade_date", "time_new")
            .sortWithinPartitions("trade_date", "time_new")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("trade_date")
            .parquet(f"{root.rstrip('/')}/{name}")
        )
