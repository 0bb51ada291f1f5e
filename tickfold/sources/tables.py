"""Readers for the stored tables, binding columns by name with declared types.

Every table lives as ``<root>/<name>.parquet``.  Readers select and cast by
name, so Parquet column pruning reaches the scan and a reordered file still
binds correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.functions.money import money
from tickfold.schemas import ACCOUNT_COLUMNS, MONEY_COLUMNS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def typed_accounts(raw: DataFrame) -> DataFrame:
    """The ten account columns by name: money as DECIMAL(18,4), counts as BIGINT.

    Nothing is dropped, repaired or deduplicated; nulls stay null.
    """
    cols = []
    for c in ACCOUNT_COLUMNS:
        if c in MONEY_COLUMNS:
            cols.append(money(c).alias(c))
        elif c in ("numb_share", "time"):
            cols.append(F.col(c).cast("bigint").alias(c))
        else:
            cols.append(F.col(c).cast("string").alias(c))
    return raw.select(*cols)


def scan_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The account table with its ten columns bound by name and typed."""
    return typed_accounts(read_table(spark, root, "accounts"))


def ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ticks")


def directory(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "directory").select(
        F.col("user_name").cast("string"), F.col("ticker").cast("string")
    )


def registrations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "registrations")


def tick_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tick_messages")


def taq_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "taq_lines")


def graph_points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "graph_points")
