"""The backtest fold: every account's strategy over its ticker's windows, in order.

The strategy is path dependent: whether a tick is a signal depends on the
anchor price, which only the previous signal sets.  No window frame expresses
that, so the work is a fold.  Parallelism comes from accounts:

1. Accounts are grouped by ticker and cut into shards of bounded size; the
   number of shards of a ticker follows from its account count, so a ticker
   holding a third of all accounts becomes many evenly sized groups.
2. Each ticker's conflated windows are copied to each of its shards.  A
   ticker has at most ``86400 / interval`` windows per trading day, a bound
   that does not grow with the data; long histories are folded in passes of
   ``days_per_pass`` days, the state checkpointed between passes.
3. ``groupBy(...).applyInArrow`` hands buckets of shards with their tickers'
   windows to a Python worker and takes results back batch by batch, so a
   worker never holds all steps of its accounts.  The accounts of a bucket go
   through their windows together, whatever their tickers
   (``tickfold.operators.signals``), with numpy on BIGINT ten-thousandths, so
   money stays exact.

A JVM ``aggregate`` lambda expresses the same fold but is interpreted row by row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.operators import signals
from tickfold.session import require_checkpoint_dir

ACTION_NAMES = signals.ACTION_NAMES

ACCOUNT_UNIT_COLUMNS = (
    "ticker",
    "user_name",
    "buy_u",
    "sell_u",
    "cash_u",
    "numb_share",
    "total_value_u",
    "profit_u",
    "previous_price_u",
    "time",
    "n_idle",
    "n_hold",
    "n_buy",
    "n_sell",
    "from_us",
    "until_us",
)

# An account steps only the windows with from_us <= window_us < until_us.
ALWAYS_FROM = -(2**62)
ALWAYS_UNTIL = 2**62

WINDOW_UNIT_COLUMNS = (
    "ticker",
    "window_us",
    "ts_us",
    "day",
    "time_new",
    "volume",
    "price_u",
)

FINAL_SCHEMA = (
    "ticker string, user_name string, cash_u bigint, numb_share bigint, total_value_u bigint, "
    "profit_u bigint, previous_price_u bigint, time bigint, "
    "n_idle bigint, n_hold bigint, n_buy bigint, n_sell bigint"
)

STEPS_SCHEMA = (
    "ticker string, user_name string, buy decimal(18,4), sell decimal(18,4), "
    "cash decimal(18,4), numb_share bigint, total_value decimal(18,4), "
    "profit decimal(18,4), previous_price decimal(18,4), time bigint, "
    "steps array<struct<step:bigint,window_us:bigint,ts_us:bigint,day:int,time_new:bigint,volume:bigint,"
    "price:decimal(18,4),code:tinyint>>"
)

DAILY_SCHEMA = (
    "ticker string, user_name string, day int, cash_u bigint, numb_share bigint, "
    "total_value_u bigint, profit_u bigint, previous_price_u bigint, time bigint"
)

TRADE_SCHEMA = (
    "ticker string, user_name string, window_us bigint, time_new bigint, price_u bigint, is_buy boolean, "
    "shares bigint, profit_u bigint"
)

ORDERS_SCHEMA = "ticker string, window_us bigint, traders bigint, bought bigint, sold bigint"

STARTS_SCHEMA = (
    "ticker string, user_name string, starts bigint, losing_starts bigint, worst_u bigint, best_u bigint, worst_day int"
)

RUN_SCHEMA = (
    "ticker string, user_name string, buy_u bigint, sell_u bigint, cash_u bigint, numb_share bigint, "
    "total_value_u bigint, profit_u bigint, previous_price_u bigint, time bigint, first int, steps int"
)

POSITION_SCHEMA = (
    "ticker string, user_name string, position bigint, opened_us bigint, closed_us bigint, buys bigint, "
    "shares bigint, cost_u bigint, profit_u bigint"
)

SCORE_SCHEMA = "ticker string, user_name string, gain_u bigint, hold_gain_u bigint, drawdown_u bigint"


@dataclass(frozen=True)
class FoldLimits:
    """Group sizes of the fold.

    ``accounts_per_shard`` bounds the accounts a worker steps together, and
    ``accounts_per_log_shard`` those whose every step becomes a row;
    ``groups_per_call`` is the size of the buckets of groups handed to one Python call,
    and ``accounts_per_call`` that in accounts, so that its memory does not grow with the tables.
    """

    accounts_per_shard: int = 4096
    accounts_per_log_shard: int = 256
    groups_per_call: int = 64
    accounts_per_call: int = 8192


LOG_COLUMNS = (
    "ticker", "user_name", "step", "window_us", "ts_us", "day", "time_new", "volume", "price", "action",
    "buy", "sell", "cash", "numb_share", "total_value", "profit", "previous_price", "time",
)


def _names(schema: str) -> tuple[str, ...]:
    return tuple(part.strip().split(" ")[0] for part in schema.replace("(18,4)", "").split(","))


FINAL_COLUMNS = _names(FINAL_SCHEMA)


def _shard(accounts: DataFrame, windows: DataFrame, per_shard: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Assign each account a shard of its ticker and copy windows to every shard.

    Shard sizes follow from account counts alone, so the windows are read once,
    by the fold itself.
    """
    # One row per ticker; no hint, so adaptive execution broadcasts it only
    # when its measured size allows.
    count = F.count(F.lit(1))
    shards = accounts.groupBy("ticker").agg(F.ceil(count / F.lit(per_shard)).cast("int").alias("_shards"), count.alias("_accounts"))
    sharded_accounts = accounts.join(shards, "ticker").withColumn(
        "_shard", F.pmod(F.xxhash64("user_name"), F.col("_shards")).cast("int")
    )
    sharded_windows = windows.join(shards, "ticker").withColumn(
        "_shard", F.explode(F.sequence(F.lit(0), F.col("_shards") - 1))
    )
    return sharded_accounts.drop("_shards", "_accounts"), sharded_windows.drop("_shards", "_accounts"), shards


def fold_partitions(spark) -> int:
    """Tasks for the fold stage: the larger of shuffle partitions and cluster cores."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


_NUMBERS = ACCOUNT_UNIT_COLUMNS[2:]

SIGNALS_SCHEMA = f"ticker string, user_name string, {', '.join(f'{name} bigint' for name in _NUMBERS)}, signals binary"


def _per_bucket(run_all):
    """Give ``run_all`` the windows and accounts of a bucket and pass on its tables.

    Inputs arrive and results leave as Arrow batches, so the many rows of a
    per-step log never become Python objects.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        is_account = rows["numbers"].is_valid()
        windows, accounts = rows.filter(rows["numbers"].is_null()), rows.filter(is_account)
        if accounts.num_rows == 0 or windows.num_rows == 0:
            return
        del rows, is_account
        numbers = accounts["numbers"].combine_chunks().flatten().to_numpy().reshape(-1, len(_NUMBERS))
        accounts = accounts.select([c for c in ("ticker", "_shard", "user_name", "signals") if c in accounts.column_names])
        for name, values in zip(_NUMBERS, numbers.T):
            accounts = accounts.append_column(name, pa.array(np.ascontiguousarray(values)))
        for table in run_all(windows.select(["_shard", *WINDOW_UNIT_COLUMNS]), accounts):
            yield from table.to_batches()

    return run


def _run(accounts: DataFrame, windows: DataFrame, mode: str, limits: FoldLimits, keep: tuple[int, ...]) -> DataFrame:
    per_shard = min(limits.accounts_per_shard, limits.accounts_per_log_shard) if mode == "log" else limits.accounts_per_shard
    accounts, windows, shards = _shard(accounts, windows, per_shard)
    # Python calls are costly per call, so (ticker, shard) groups travel in
    # hashed buckets of about ``groups_per_call``, at least one per core, and
    # more of them where many accounts would meet in one.
    groups, people = (total or 0 for total in shards.agg(F.sum("_shards"), F.sum("_accounts")).first())
    buckets = max(
        fold_partitions(accounts.sparkSession), -(-groups // limits.groups_per_call), -(-people // limits.accounts_per_call)
    )
    # The numbers of an account travel as one list, which windows lack.
    known = [c for c in accounts.columns if c == "signals"]
    numbers = accounts.select("ticker", "_shard", "user_name", F.array(*_NUMBERS).alias("numbers"), *known)
    both = windows.select("_shard", *WINDOW_UNIT_COLUMNS).unionByName(numbers, allowMissingColumns=True)
    # Shards of one ticker go to buckets side by side, and every bucket to a task of its own.
    bucket = F.pmod(F.pmod(F.xxhash64("ticker"), F.lit(buckets)) + F.col("_shard"), F.lit(buckets)).cast("int")
    grouped = both.withColumn("_bucket", bucket).repartitionById(buckets, "_bucket").groupBy("_bucket")
    run_all, schema = _MODES[mode]
    if mode == "log":
        run_all = partial(run_all, keep=keep)
    found = grouped.applyInArrow(_per_bucket(run_all), schema)
    if mode != "log":
        return found
    action = F.element_at(F.array(*map(F.lit, ACTION_NAMES)), F.col("code") + 1)
    return found.select("*", F.inline("steps")).select(*[action.alias(c) if c == "action" else c for c in LOG_COLUMNS])


_MODES = {
    "final": (signals.final_states, FINAL_SCHEMA),
    "trades": (signals.trade_rows, TRADE_SCHEMA),
    "orders": (signals.orders, ORDERS_SCHEMA),
    "positions": (signals.positions, POSITION_SCHEMA),
    "starts": (signals.starting_days, STARTS_SCHEMA),
    "runs": (signals.run_rows, RUN_SCHEMA),
    "signals": (signals.signal_bits, SIGNALS_SCHEMA),
    "daily": (signals.daily_states, DAILY_SCHEMA),
    "log": (signals.step_rows, STEPS_SCHEMA),
    "counted": (signals.counted_states, FINAL_SCHEMA),
    "scores": (signals.scores, SCORE_SCHEMA),
}


def window_units(windows: DataFrame) -> DataFrame:
    """Conflated windows in the fold's integer layout."""
    return windows.select(
        "ticker",
        F.unix_micros("window_start").alias("window_us"),
        F.unix_micros("ts").alias("ts_us"),
        F.unix_date("trade_date").alias("day"),
        "time_new",
        "volume",
        (F.col("price") * F.lit(10_000)).cast("bigint").alias("price_u"),
    )


def _day_chunks(windows: DataFrame, days_per_pass: int | None) -> list[tuple[int, int]] | None:
    """Ranges of ``day`` covering the windows, ``days_per_pass`` trading days each.

    Only the distinct trading days reach the driver (a few hundred per year).
    """
    if not days_per_pass:
        return None
    days = sorted(r[0] for r in windows.select("day").distinct().collect())
    if len(days) <= days_per_pass:
        return None
    return [
        (days[i], days[min(i + days_per_pass, len(days)) - 1])
        for i in range(0, len(days), days_per_pass)
    ]


def fold(
    accounts: DataFrame,
    windows: DataFrame,
    mode: str = "final",
    limits: FoldLimits | None = None,
    keep_actions: tuple[str, ...] = ACTION_NAMES,
    days_per_pass: int | None = None,
) -> DataFrame:
    """Fold ``windows`` (see ``window_units``) over ``accounts`` (``ACCOUNT_UNIT_COLUMNS``).

    ``mode`` says what is returned:

    - ``final``: state after the last window and numbers of buys and sells;
    - ``counted``: the same with numbers of idle and hold steps, which takes longer;
    - ``trades``: one row per step that changed an account's shares;
    - ``orders``: per ticker, shard and window, the accounts that traded and their shares;
    - ``starts``: gains of each account if it started on any one of the days;
    - ``runs``: one row per stretch of windows between two signals, in which the account stays as it is;
    - ``signals``: each account as it came, with a bit per window that tells whether it was a signal;
    - ``positions``: one row per position, from first purchase to sale;
    - ``scores``: gain, gain of holding and largest fall in value;
    - ``daily``: state at the last window of each day the ticker traded;
    - ``log``: one row per account and window, the state after the step; only
      ``keep_actions`` are emitted.

    Accounts that come with the ``signals`` of the same windows follow them instead of searching.
    Accounts whose ticker has no window are not returned.  ``positions``, ``starts``
    and ``scores`` look at the whole history at once, so they take no ``days_per_pass``.
    """
    limits = limits or FoldLimits()
    if mode not in _MODES:
        raise ValueError(f"unknown fold mode {mode!r}")
    if days_per_pass and mode in ("positions", "starts", "scores"):
        raise ValueError(f"mode {mode!r} cannot be split into passes")
    keep = tuple(ACTION_NAMES.index(a) for a in keep_actions)
    chunks = _day_chunks(windows, days_per_pass)
    if chunks is None:
        return _run(accounts, windows, mode, limits, keep)

    require_checkpoint_dir(accounts.sparkSession)
    state = accounts
    outputs: list[DataFrame] = []
    states_only = mode in ("final", "counted")
    for lo, hi in chunks:
        part = windows.where(F.col("day").between(lo, hi))
        final = _run(state, part, mode if states_only else "final", limits, keep)
        if not states_only:
            outputs.append(_run(state, part, mode, limits, keep).checkpoint(eager=True))
        # Accounts without a window in this pass carry their state unchanged.
        moved = final.join(
            state.select("ticker", "user_name", "buy_u", "sell_u", "from_us", "until_us"),
            ["ticker", "user_name"],
        )
        untouched = state.join(final.select("ticker", "user_name"), ["ticker", "user_name"], "left_anti")
        state = (
            moved.select(*ACCOUNT_UNIT_COLUMNS)
            .unionByName(untouched.select(*ACCOUNT_UNIT_COLUMNS))
            .checkpoint(eager=True)
        )
    if states_only:
        traded = windows.select("ticker").distinct()
        return state.join(traded, "ticker", "left_semi").select(*FINAL_COLUMNS)
    out = outputs[0]
    for o in outputs[1:]:
        out = out.unionByName(o)
    return out
