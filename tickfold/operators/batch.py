"""One strategy batch: every account meets its ticker's batch tick once.

The batch tick per ticker is a grouped pick with one row per ticker.  The
accounts side is the large one; the tick side holds at most one row per
ticker, so the join carries no hint and adaptive execution broadcasts the
tick side when its measured size allows, otherwise it shuffles both sides on
the ticker (with skew splitting for a hot ticker).
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfold.functions import strategy_rule as rule
from tickfold.functions.money import from_units, to_units
from tickfold.operators.backtest import complete
from tickfold.operators.ticks import one_tick_per_ticker
from tickfold.schemas import ACCOUNT_COLUMNS, BUY, IDLE, SELL

KEY = ["ticker", "user_name"]
JOINED_COLUMNS = (*ACCOUNT_COLUMNS, "time_new", "volume", "price")


def join_accounts_ticks(accounts: DataFrame, batch_ticks: DataFrame) -> DataFrame:
    """Each account paired with its ticker's batch tick (exact ticker match)."""
    ticks = batch_ticks.select("ticker", "time_new", "volume", "price", "trade_date")
    return accounts.join(ticks, "ticker", "inner")


def _with_units(joined: DataFrame) -> DataFrame:
    return joined.select(
        "*",
        to_units("buy").alias("buy_u"),
        to_units("sell").alias("sell_u"),
        to_units("cash").alias("cash_u"),
        to_units("total_value").alias("total_value_u"),
        to_units("profit").alias("profit_u"),
        to_units("previous_price").alias("previous_price_u"),
        to_units("price").alias("price_u"),
    )


def quiet(buy: str = "buy", sell: str = "sell") -> Column:
    d = F.abs(F.col("price") - F.col("previous_price"))
    return (d < F.col(buy)) & (d < F.col(sell))


def mask_quiet_volume(joined: DataFrame) -> DataFrame:
    """Volume set to 0 where the move stays inside both thresholds (strictly)."""
    masked = F.when(F.coalesce(quiet(), F.lit(False)), F.lit(0).cast("bigint")).otherwise(F.col("volume"))
    return joined.withColumn("volume", masked)


def route_idle(masked: DataFrame) -> DataFrame:
    """Rows bound for history: masked volume below 1."""
    return masked.where(F.col("volume") < 1)


def route_active(masked: DataFrame) -> DataFrame:
    """Rows the buy and sell rules must evaluate: masked volume not 0."""
    return masked.where(F.col("volume") != 0)


def _after_step(units: DataFrame) -> DataFrame:
    """Rows with ``action`` and their state after it; without an action the state stays."""
    after = rule.next_state(F.col("action"))
    stepped = units.select(
        *[c for c in units.columns if c not in after], *[v.alias(k) for k, v in after.items()]
    )
    return stepped.select(
        "ticker",
        "user_name",
        "buy",
        from_units("cash_u").alias("cash"),
        "numb_share",
        from_units("previous_price_u").alias("previous_price"),
        from_units("profit_u").alias("profit"),
        "sell",
        "time",
        from_units("total_value_u").alias("total_value"),
        "time_new",
        "volume",
        "price",
        "action",
    )


def evaluate(joined: DataFrame) -> DataFrame:
    """Joined rows of complete accounts with ``action`` and the state after the step."""
    units = _with_units(complete(joined.select(*JOINED_COLUMNS)))
    return _after_step(units.withColumn("action", rule.action()))


def trade_signals(joined: DataFrame) -> DataFrame:
    """Each complete account's reaction to its batch tick: idle, hold, buy or sell."""
    units = _with_units(complete(joined.select(*JOINED_COLUMNS)))
    act = rule.action()
    return units.select(
        "ticker", "user_name", "time_new", "price",
        act.alias("action"), (act == BUY).alias("is_buy"), (act == SELL).alias("is_sell"),
    )


def project_account_state(joined: DataFrame) -> DataFrame:
    """Updated account rows of the batch (buy, sell or hold), tick columns removed."""
    stepped = evaluate(joined)
    return stepped.where(F.col("action") != IDLE).select(*ACCOUNT_COLUMNS)


def unchanged_accounts(accounts: DataFrame, updated: DataFrame) -> DataFrame:
    """Accounts rows with no updated row for their (ticker, user_name)."""
    return accounts.join(updated.select(*KEY), KEY, "left_anti")


def merge_account_state(accounts: DataFrame, batch_ticks: DataFrame) -> DataFrame:
    """The account table after the batch, from one pass over the accounts.

    Accounts without a batch tick, and those with a null, have no action and stay as they are.
    """
    ticks = batch_ticks.select("ticker", "time_new", "volume", "price")
    units = _with_units(accounts.select(*ACCOUNT_COLUMNS).join(ticks, "ticker", "left"))
    steps = reduce(and_, [F.col(c).isNotNull() for c in JOINED_COLUMNS])
    return _after_step(units.withColumn("action", F.when(steps, rule.action()))).select(*ACCOUNT_COLUMNS)


def batch_frames(accounts: DataFrame, valid: DataFrame, price_scale: int = 2) -> dict[str, DataFrame]:
    """The intermediate frames of one batch over the whole tick table."""
    ticks = one_tick_per_ticker(valid, price_scale)
    joined = join_accounts_ticks(accounts, ticks)
    masked = mask_quiet_volume(joined)
    updated = project_account_state(joined)
    return {
        "batch_ticks": ticks,
        "joined": joined,
        "masked": masked,
        "idle": route_idle(masked),
        "active": route_active(masked),
        "updated": updated,
        "unchanged": unchanged_accounts(accounts, updated),
    }


def strategy_step(accounts: DataFrame, batch_ticks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply one batch: returns (merged account state, history rows of the batch).

    History rows are the ``route_idle`` rows: the account as it stood, with
    the tick's trade_date, time_new and price, and volume 0.  An empty batch
    returns the accounts unchanged and no history.
    """
    joined = join_accounts_ticks(accounts, batch_ticks)
    history = route_idle(mask_quiet_volume(joined)).select(
        *ACCOUNT_COLUMNS, "trade_date", "time_new", F.lit(0).cast("bigint").alias("volume"), "price"
    )
    return merge_account_state(accounts, batch_ticks), history
