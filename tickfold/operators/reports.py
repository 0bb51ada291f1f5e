"""Dashboard queries: snapshot, history and metric series, for all users or a set of them.

``users`` is a table with ``user_name``; other users' rows are left out before
anything is grouped or sorted.

The stored history is appended batch by batch, and retries rewrite rows, so
readers resolve each (user, day, tick time) to the row of its latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.functions import packed_time as pt
from tickfold.functions.money import fixed_decimals, money
from tickfold.operators.accounts import only_users, resolve_accounts
from tickfold.operators.numbering import number_rows
from tickfold.schemas import METRICS, MONEY_COLUMNS, MONEY_SQL

HISTORY_KEY = ["user_name", "trade_date", "time_new"]
HISTORY_COLUMNS = (
    "user_name", "trade_date", "time_new", "ticker", "buy", "cash", "numb_share", "previous_price",
    "profit", "sell", "time", "total_value", "volume", "price", "batch_id",
)


def account_snapshot(accounts: DataFrame, directory: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Each resolved account formatted for display.

    Integers as plain text; previous_price, cash, buy, sell and profit
    rounded to cents (ties to even) with two decimals; total_value with four.
    """
    acc = resolve_accounts(accounts, only_users(directory, users))

    def cents(c: str):
        return fixed_decimals(F.bround(F.col(c), 2), 2).alias(c)

    return acc.select(
        "user_name",
        "ticker",
        F.col("time").cast("string").alias("time"),
        cents("previous_price"),
        cents("cash"),
        F.col("numb_share").cast("string").alias("numb_share"),
        cents("buy"),
        cents("sell"),
        cents("profit"),
        fixed_decimals(F.col("total_value"), 4).alias("total_value"),
    )


def history_latest(points: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """One row per (user_name, trade_date, time_new): the row of the greatest batch_id.

    A grouped ``max_by`` combines map-side, so a user with many retried rows
    does not funnel into one task.
    """
    typed = only_users(points, users).select(
        *[money(c).alias(c) if c in MONEY_COLUMNS or c == "price" else F.col(c) for c in HISTORY_COLUMNS]
    )
    others = [c for c in HISTORY_COLUMNS if c not in HISTORY_KEY]
    latest = typed.groupBy(*HISTORY_KEY).agg(
        F.max_by(F.struct(*others), F.col("batch_id")).alias("_r")
    )
    return latest.select(*HISTORY_KEY, *[F.col(f"_r.{c}").alias(c) for c in others])


def history_by_batch(points: DataFrame) -> DataFrame:
    """Rows that each batch stored, and how many of them were written before.

    A point is one (user_name, trade_date, time_new).  ``new_points`` no earlier batch
    holds, ``rewritten_points`` an earlier one does; ``repeated_rows`` are extra copies
    within the batch.
    """
    stored = points.groupBy(*HISTORY_KEY, "batch_id").agg(F.count(F.lit(1)).alias("copies"))
    first = stored.groupBy(*HISTORY_KEY).agg(F.min("batch_id").alias("first_batch"))
    is_new = F.col("batch_id") == F.col("first_batch")
    return (
        stored.join(first, list(HISTORY_KEY))
        .groupBy("batch_id")
        .agg(
            F.sum("copies").alias("rows"),
            F.count_if(is_new).alias("new_points"),
            F.count_if(~is_new).alias("rewritten_points"),
            (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        )
        .withColumn("retried_rows", F.col("rewritten_points") + F.col("repeated_rows"))
    )


def account_history(points: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Every user's resolved history in time order with clock times."""
    latest = history_latest(points, users)
    numbered = number_rows(
        latest, [F.col("trade_date").asc(), F.col("time_new").asc()], group=["user_name"], name="position"
    )
    return numbered.select(
        "user_name",
        "position",
        "trade_date",
        "time_new",
        pt.timestamp_on("trade_date", "time_new").alias("ts"),
        pt.clock("time_new").alias("clock"),
        "cash",
        "numb_share",
        "price",
        "profit",
        "total_value",
    )


def all_metric_series(points: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Five named series per user over time: cash, numb_share, price, profit, total_value."""
    latest = history_latest(points, users)
    wide = latest.select(
        *HISTORY_KEY,
        pt.timestamp_on("trade_date", "time_new").alias("ts"),
        *[F.col(m).cast(MONEY_SQL).alias(m) for m in METRICS],
    )
    return wide.unpivot([*HISTORY_KEY, "ts"], list(METRICS), "metric", "value")


def one_metric_series(points: DataFrame, metric: str = "profit", users: DataFrame | None = None) -> DataFrame:
    """One chosen metric's series; an unknown metric name is an error."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {', '.join(METRICS)}; got {metric!r}")
    latest = history_latest(points, users)
    return latest.select(
        *HISTORY_KEY,
        pt.timestamp_on("trade_date", "time_new").alias("ts"),
        F.lit(metric).alias("metric"),
        F.col(metric).cast(MONEY_SQL).alias("value"),
    )


def user_dashboard(users: DataFrame, directory: DataFrame, accounts: DataFrame, points: DataFrame) -> DataFrame:
    """What a dashboard shows of each given user: ticker, account and chart history.

    One row per distinct user, known or not.  The history is a list in time
    order, empty if there is none.  A user's history is bounded by time: one
    point per tick that user met.
    """
    users = users.select("user_name").distinct()
    tickers = only_users(directory, users).groupBy("user_name").agg(F.min("ticker").alias("ticker"))
    shown = account_snapshot(accounts, tickers)
    fields = [c for c in shown.columns if c not in ("user_name", "ticker")]
    state = shown.groupBy("user_name").agg(F.min(F.struct(*fields)).alias("_s"))
    point = F.struct("trade_date", "time_new", *METRICS)
    charts = history_latest(points, users).groupBy("user_name").agg(F.sort_array(F.collect_list(point)).alias("history"))
    found = users.join(tickers, "user_name", "left").join(state, "user_name", "left").join(charts, "user_name", "left")
    no_points = F.array().cast(charts.schema["history"].dataType)
    return found.select(
        "user_name", "ticker", *[F.col(f"_s.{c}").alias(c) for c in fields], F.coalesce("history", no_points).alias("history")
    )
