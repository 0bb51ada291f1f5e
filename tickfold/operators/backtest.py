"""Backtests: the strategy over a whole tick history, and what is derived from it.

The tick history is reduced to one tick per ticker per window (``conflate``),
then folded over the accounts (``tickfold.operators.fold``).  Accounts with a
null in any column, and accounts whose ticker never trades, keep their stored
state.  Every job here returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfold.functions.money import from_units, to_units
from tickfold.operators import fold as fold_mod
from tickfold.operators.fold import FoldLimits, fold, window_units
from tickfold.operators.ticks import conflate, strategy_ticks
from tickfold.schemas import ACCOUNT_COLUMNS, MONEY_SQL

KEY = ["ticker", "user_name"]


def complete(accounts: DataFrame) -> DataFrame:
    """Accounts with no null column: the ones the strategy evaluates."""
    return accounts.dropna(how="any", subset=list(ACCOUNT_COLUMNS))


def account_units(accounts: DataFrame) -> DataFrame:
    """Complete accounts in the fold's integer layout, action counters at 0."""
    return in_units(complete(accounts))


def in_units(accounts: DataFrame, until_us: Column | None = None) -> DataFrame:
    """Accounts in the fold's integer layout, nulls included."""
    zero = F.lit(0).cast("bigint")
    return accounts.select(
        "ticker",
        "user_name",
        to_units("buy").alias("buy_u"),
        to_units("sell").alias("sell_u"),
        to_units("cash").alias("cash_u"),
        "numb_share",
        to_units("total_value").alias("total_value_u"),
        to_units("profit").alias("profit_u"),
        to_units("previous_price").alias("previous_price_u"),
        "time",
        zero.alias("n_idle"),
        zero.alias("n_hold"),
        zero.alias("n_buy"),
        zero.alias("n_sell"),
        F.lit(fold_mod.ALWAYS_FROM).cast("bigint").alias("from_us"),
        (F.lit(fold_mod.ALWAYS_UNTIL) if until_us is None else until_us).cast("bigint").alias("until_us"),
    )


def history_windows(valid: DataFrame, interval_seconds: float = 8.0, price_scale: int = 2) -> DataFrame:
    """Valid ticks conflated per ticker and window, in the fold's layout."""
    return window_units(conflate(strategy_ticks(valid, price_scale), interval_seconds))


def _state_from_units(df: DataFrame) -> list:
    return [
        from_units("cash_u").alias("cash"),
        F.col("numb_share"),
        from_units("previous_price_u").alias("previous_price"),
        from_units("profit_u").alias("profit"),
        F.col("time"),
        from_units("total_value_u").alias("total_value"),
    ]


def final_outcomes(
    accounts: DataFrame,
    windows: DataFrame,
    limits: FoldLimits | None = None,
    days_per_pass: int | None = None,
    count_all: bool = False,
) -> DataFrame:
    """Every accounts row with its final state and numbers of buys and sells.

    ``accounts`` are typed accounts; ``windows`` come from ``history_windows``.
    Rows the fold did not touch keep their stored values and have null counts.
    Idle and hold steps are counted with ``count_all`` only, as that means
    visiting every window.
    """
    mode = "counted" if count_all else "final"
    result = fold(account_units(accounts), windows, mode, limits, days_per_pass=days_per_pass)
    folded = result.select(
        *KEY,
        *_state_from_units(result),
        "n_idle",
        "n_hold",
        "n_buy",
        "n_sell",
        F.lit(True).alias("_evaluated"),
    )
    a = accounts.alias("a")
    f = folded.alias("f")
    joined = a.join(f, KEY, "left")
    merged = [F.col("ticker"), F.col("user_name"), F.col("a.buy").alias("buy")]
    for c in ("cash", "numb_share", "previous_price", "profit"):
        merged.append(F.coalesce(F.col(f"f.{c}"), F.col(f"a.{c}")).alias(c))
    merged.append(F.col("a.sell").alias("sell"))
    merged.append(F.coalesce(F.col("f.time"), F.col("a.time")).alias("time"))
    merged.append(F.coalesce(F.col("f.total_value"), F.col("a.total_value")).alias("total_value"))
    merged += [
        F.col("f.n_idle").alias("n_idle"),
        F.col("f.n_hold").alias("n_hold"),
        F.col("f.n_buy").alias("n_buy"),
        F.col("f.n_sell").alias("n_sell"),
        F.coalesce(F.col("f._evaluated"), F.lit(False)).alias("evaluated"),
        F.col("a.profit").alias("stored_profit"),
    ]
    return joined.select(*merged)


def strategy_backtest(
    accounts: DataFrame,
    valid: DataFrame,
    interval_seconds: float = 8.0,
    price_scale: int = 2,
    limits: FoldLimits | None = None,
    days_per_pass: int | None = None,
) -> DataFrame:
    """Final account states after the strategy has met every window of the history."""
    windows = history_windows(valid, interval_seconds, price_scale)
    return final_outcomes(accounts, windows, limits, days_per_pass).select(*ACCOUNT_COLUMNS)


def trade_log(
    accounts: DataFrame,
    windows: DataFrame,
    keep_actions: tuple[str, ...] = fold_mod.ACTION_NAMES,
    limits: FoldLimits | None = None,
    days_per_pass: int | None = None,
) -> DataFrame:
    """One row per complete account and window of its ticker: tick, action, state after."""
    log = fold(account_units(accounts), windows, "log", limits, keep_actions, days_per_pass)
    return log.select(
        "ticker",
        "user_name",
        "step",
        F.timestamp_micros("window_us").alias("window_start"),
        F.timestamp_micros("ts_us").alias("ts"),
        F.date_from_unix_date("day").alias("trade_date"),
        "time_new",
        "volume",
        "price",
        "action",
        "buy",
        "sell",
        "cash",
        "numb_share",
        "total_value",
        "profit",
        "previous_price",
        "time",
    )


def backtest_trade_log(accounts: DataFrame, valid: DataFrame, interval_seconds: float = 8.0, price_scale: int = 2) -> DataFrame:
    windows = history_windows(valid, interval_seconds, price_scale)
    return trade_log(accounts, windows).select(
        "ticker", "user_name", "step", "window_start", "ts", "time_new", "volume", "price",
        "action", "cash", "numb_share", "total_value", "profit", "previous_price", "time",
    )


def backtest_history(accounts: DataFrame, valid: DataFrame, interval_seconds: float = 8.0, price_scale: int = 2) -> DataFrame:
    """History rows the live job would store: the account at each idle step, volume 0.

    Only idle steps leave the fold, so trades cost no output rows.
    """
    windows = history_windows(valid, interval_seconds, price_scale)
    idle = trade_log(accounts, windows, keep_actions=("idle",))
    return idle.select(
        "ticker", "user_name", "buy", "cash", "numb_share", "previous_price", "profit", "sell",
        "time", "total_value", "trade_date", "time_new",
        F.lit(0).cast("bigint").alias("volume"), "price",
    )


def backtest_summary(accounts: DataFrame, valid: DataFrame, interval_seconds: float = 8.0, price_scale: int = 2) -> DataFrame:
    """Per account: steps by action and the final cash, holding, basis and profit."""
    windows = history_windows(valid, interval_seconds, price_scale)
    out = final_outcomes(accounts, windows, count_all=True)
    zero = F.lit(0).cast("bigint")
    return out.select(
        "ticker",
        "user_name",
        F.coalesce("n_idle", zero).alias("idle_steps"),
        F.coalesce("n_hold", zero).alias("hold_steps"),
        F.coalesce("n_buy", zero).alias("buy_signals"),
        F.coalesce("n_sell", zero).alias("sell_signals"),
        "cash",
        "numb_share",
        "total_value",
        "profit",
    )


def backtest_daily_state(
    accounts: DataFrame,
    valid: DataFrame,
    interval_seconds: float = 8.0,
    price_scale: int = 2,
    limits: FoldLimits | None = None,
) -> DataFrame:
    """Every account's state at the close of each trading day of the history.

    The fold emits a snapshot on the days an account's ticker traded; the
    other days carry the last snapshot forward (or the stored state) with a
    window per account ordered by day.  The day list is one row per trading
    day, a calendar-bounded table that is broadcast to build the grid.
    """
    windows = history_windows(valid, interval_seconds, price_scale)
    snaps = fold(account_units(accounts), windows, "daily", limits)
    snaps = snaps.select(
        *KEY, F.date_from_unix_date("day").alias("trade_date"),
        F.struct(*_state_from_units(snaps)).alias("_snap"),
    )
    days = valid.select("trade_date").distinct()
    grid = accounts.join(F.broadcast(days), how="inner")
    withsnap = grid.join(snaps, [*KEY, "trade_date"], "left")
    upto = Window.partitionBy(*KEY).orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    carried = withsnap.withColumn("_last", F.last("_snap", ignorenulls=True).over(upto))
    cols = [F.col("ticker"), F.col("user_name"), F.col("buy")]
    for c in ("cash", "numb_share", "previous_price", "profit"):
        cols.append(F.coalesce(F.col(f"_last.{c}"), F.col(c)).alias(c))
    cols.append(F.col("sell"))
    cols.append(F.coalesce(F.col("_last.time"), F.col("time")).alias("time"))
    cols.append(F.coalesce(F.col("_last.total_value"), F.col("total_value")).alias("total_value"))
    cols.append(F.col("trade_date"))
    return carried.select(*cols)


def account_value_at_close(
    accounts: DataFrame, valid: DataFrame, interval_seconds: float = 8.0, price_scale: int = 2
) -> DataFrame:
    """Each account's market value at the close of every trading day of the backtest.

    The close price of a ticker on a day is its last strategy tick (rounded,
    ties to even) of that day or, on a day without ticks, of the latest
    earlier day; it is null before the ticker's first tick.  ``market_value``
    is cash plus shares at that price, ``unrealised`` the shares' value minus
    their cost basis.  Tickers are few and days are a calendar, so the
    carried-forward close is a window per ticker over its days.
    """
    state = backtest_daily_state(accounts, valid, interval_seconds, price_scale)
    ticks = strategy_ticks(valid, price_scale)
    closes = ticks.groupBy("ticker", "trade_date").agg(
        F.max_by("price", F.struct("ts", "time_new", "price", "volume")).alias("_close")
    )
    days = valid.select("trade_date").distinct()
    tickers = accounts.select("ticker").distinct()
    grid = tickers.join(F.broadcast(days), how="inner").join(closes, ["ticker", "trade_date"], "left")
    upto = Window.partitionBy("ticker").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    carried = grid.select("ticker", "trade_date", F.last("_close", ignorenulls=True).over(upto).alias("close_price"))
    joined = state.join(carried, ["ticker", "trade_date"], "left")
    held = (F.col("numb_share") * F.col("close_price")).cast(MONEY_SQL)
    return joined.select(
        "ticker",
        "user_name",
        "trade_date",
        "close_price",
        "cash",
        "numb_share",
        "total_value",
        "profit",
        (F.col("cash") + held).cast(MONEY_SQL).alias("market_value"),
        (held - F.col("total_value")).cast(MONEY_SQL).alias("unrealised"),
    )


def ticker_leaderboard(accounts: DataFrame, valid: DataFrame, interval_seconds: float = 8.0, price_scale: int = 2) -> DataFrame:
    """Tickers ranked by the realised profit their accounts gained in the backtest.

    The ranking runs over one row per ticker, a table far smaller than any
    input, so a single ordered window is cheap.  It compares whole sums; a gain
    beyond 18 digits ranks by its value and is shown as null, as all such money is.
    """
    windows = history_windows(valid, interval_seconds, price_scale)
    out = final_outcomes(accounts, windows)
    complete_row = F.col("buy").isNotNull() & F.col("sell").isNotNull() & F.col("stored_profit").isNotNull() & F.col("cash").isNotNull() & F.col("numb_share").isNotNull() & F.col("previous_price").isNotNull() & F.col("time").isNotNull() & F.col("total_value").isNotNull()
    gain = F.when(complete_row, F.col("profit") - F.col("stored_profit"))
    traded = (F.coalesce("n_buy", F.lit(0)) + F.coalesce("n_sell", F.lit(0))) > 0
    per_ticker = out.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count(F.when(traded, F.lit(1))).alias("traded_accounts"),
        F.coalesce(F.sum(gain), F.lit(0)).alias("gain"),
    )
    return per_ticker.select(
        "ticker", "accounts", "traded_accounts", F.col("gain").try_cast(MONEY_SQL).alias("profit_gain"),
        F.rank().over(Window.orderBy(F.col("gain").desc())).cast("bigint").alias("rank"),
    )


def _grid(lo: float, hi: float, step: float) -> list[float]:
    n = int(round((hi - lo) / step))
    return [round(lo + i * step, 4) for i in range(n + 1)]


def fresh_accounts(tickers: DataFrame, cash: float, buy_grid: tuple, sell_grid: tuple) -> DataFrame:
    """An account with nothing but ``cash`` for each ticker and (buy, sell) pair of the grids.

    The grid is a fixed handful of pairs (56 by default), broadcast to the tickers.
    """
    pairs = [(b, s) for b in _grid(*buy_grid) for s in _grid(*sell_grid)]
    grid = tickers.sparkSession.createDataFrame(pairs, "buy double, sell double").select(
        F.col("buy").cast(MONEY_SQL).alias("buy"), F.col("sell").cast(MONEY_SQL).alias("sell")
    )
    zero = F.lit(0)
    return tickers.join(F.broadcast(grid), how="inner").select(
        "ticker",
        F.format_string("buy=%s sell=%s", F.col("buy").cast("string"), F.col("sell").cast("string")).alias("user_name"),
        "buy",
        F.lit(cash).cast(MONEY_SQL).alias("cash"),
        zero.cast("bigint").alias("numb_share"),
        zero.cast(MONEY_SQL).alias("previous_price"),
        zero.cast(MONEY_SQL).alias("profit"),
        "sell",
        zero.cast("bigint").alias("time"),
        zero.cast(MONEY_SQL).alias("total_value"),
    )


#: Cash of a fresh account, and lowest, highest and step of the thresholds tried on it.
SWEEP_CASH = 10_000.0
BUY_GRID = (0.10, 0.40, 0.05)
SELL_GRID = (0.05, 0.40, 0.05)


def threshold_sweep(
    valid: DataFrame,
    interval_seconds: float = 8.0,
    price_scale: int = 2,
    cash: float = SWEEP_CASH,
    buy_grid: tuple[float, float, float] = BUY_GRID,
    sell_grid: tuple[float, float, float] = SELL_GRID,
) -> DataFrame:
    """Backtest a grid of (buy, sell) thresholds with a fresh account per ticker and pair."""
    windows = history_windows(valid, interval_seconds, price_scale)
    stand_ins = fresh_accounts(windows.select("ticker").distinct(), cash, buy_grid, sell_grid)
    out = final_outcomes(stand_ins, windows)
    return out.select(
        "ticker", "buy", "sell", "cash", "numb_share", "total_value", "profit",
        F.coalesce("n_buy", F.lit(0).cast("bigint")).alias("buy_signals"),
        F.coalesce("n_sell", F.lit(0).cast("bigint")).alias("sell_signals"),
    )
