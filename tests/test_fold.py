"""Backtest fold properties over the stored sf0.001 tables."""

from pyspark.sql import functions as F

from tests.helpers import account, packed
from tests.helpers import accounts as made_up_accounts
from tests.helpers import valid_ticks as made_up_ticks
from tickfold.operators import backtest as bt
from tickfold.operators.fold import FoldLimits, fold
from tickfold.operators.ticks import valid_ticks
from tickfold.sources import tables

KEY = ["ticker", "user_name"]


def _inputs(spark, root):
    return tables.scan_accounts(spark, root), valid_ticks(tables.ticks(spark, root))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_laws_hold(spark, sf001):
    accounts, ticks = _inputs(spark, sf001)
    final = bt.strategy_backtest(accounts, ticks)
    joined = final.alias("f").join(accounts.alias("a"), KEY)
    broken = joined.where(
        (F.col("f.cash") + F.col("f.total_value") != F.col("a.cash") + F.col("a.total_value"))
    ).count()
    assert broken == 0
    assert final.count() == accounts.count()


def test_sharding_and_passes_change_nothing(spark, sf001):
    accounts, ticks = _inputs(spark, sf001)
    base = _rows(bt.strategy_backtest(accounts, ticks))
    small_shards = _rows(bt.strategy_backtest(accounts, ticks, limits=FoldLimits(accounts_per_shard=3)))
    by_days = _rows(bt.strategy_backtest(accounts, ticks, days_per_pass=3))
    assert small_shards == base
    assert by_days == base


def test_trade_log_ends_at_final_state(spark, sf001):
    accounts, ticks = _inputs(spark, sf001)
    log = bt.backtest_trade_log(accounts, ticks)
    last = log.groupBy(*KEY).agg(F.max_by(F.struct("cash", "numb_share", "total_value", "profit", "previous_price", "time"), "step").alias("s"))
    final = bt.strategy_backtest(accounts, ticks)
    mism = last.join(final, KEY).where(
        (F.col("s.cash") != F.col("cash")) | (F.col("s.profit") != F.col("profit")) | (F.col("s.numb_share") != F.col("numb_share"))
    )
    assert mism.count() == 0
    summary = bt.backtest_summary(accounts, ticks)
    steps = summary.select(F.sum(F.col("idle_steps") + F.col("hold_steps") + F.col("buy_signals") + F.col("sell_signals"))).first()[0]
    assert steps == log.count()
    idle = bt.backtest_history(accounts, ticks).count()
    assert idle == log.where("action = 'idle'").count()


def test_daily_state_last_day_is_final(spark, sf001):
    accounts, ticks = _inputs(spark, sf001)
    daily = bt.backtest_daily_state(accounts, ticks)
    last_day = daily.agg(F.max("trade_date")).first()[0]
    got = _rows(daily.where(F.col("trade_date") == last_day).drop("trade_date"))
    assert got == _rows(bt.strategy_backtest(accounts, ticks))
    days = ticks.select("trade_date").distinct().count()
    assert daily.count() == accounts.count() * days


def test_shards_of_a_ticker_fold_in_tasks_of_their_own(spark):
    people = made_up_accounts(spark, [account("AAA", f"user{n}", 0.1, 0.1, 20, 1000) for n in range(64)])
    windows = bt.history_windows(made_up_ticks(spark, [(packed(10, 0, 0), "AAA", 100, 19)]))
    found = fold(bt.account_units(people), windows, limits=FoldLimits(accounts_per_shard=8))
    shard = F.pmod(F.xxhash64("user_name"), F.lit(8))
    tasks = found.select(F.spark_partition_id().alias("task"), shard.alias("shard")).distinct().collect()
    assert len(tasks) == len({r["task"] for r in tasks}) == len({r["shard"] for r in tasks}) > 4


def test_many_accounts_are_spread_over_more_calls(spark):
    people = made_up_accounts(spark, [account(f"T{n}", "user", 0.1, 0.1, 20, 1000) for n in range(200)])
    windows = bt.history_windows(made_up_ticks(spark, [(packed(10, 0, 0), f"T{n}", 100, 19) for n in range(200)]))
    found = fold(bt.account_units(people), windows, "positions", FoldLimits(accounts_per_call=4))
    per_task = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 200
    assert len(per_task) > 30
