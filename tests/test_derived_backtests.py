"""Backtest-derived jobs checked against brute-force versions built from simpler jobs."""

import math
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from tests.helpers import account, packed
from tests.helpers import accounts as made_up_accounts
from tests.helpers import valid_ticks as made_up_ticks
from tickfold.operators import backtest as bt
from tickfold.operators import generate as gen
from tickfold.operators.ticks import valid_ticks
from tickfold.sources import tables


def _inputs(spark, root):
    return tables.scan_accounts(spark, root), valid_ticks(tables.ticks(spark, root))


def test_leaderboard_from_final_states(spark, sf001):
    accounts, ticks = _inputs(spark, sf001)
    final = {(r["ticker"], r["user_name"]): r for r in bt.strategy_backtest(accounts, ticks).collect()}
    summary = {(r["ticker"], r["user_name"]): r for r in bt.backtest_summary(accounts, ticks).collect()}
    gains, counts, traded = {}, Counter(), Counter()
    for row in accounts.collect():
        key = (row["ticker"], row["user_name"])
        counts[row["ticker"]] += 1
        s = summary[key]
        if s["buy_signals"] + s["sell_signals"] > 0:
            traded[row["ticker"]] += 1
        if all(row[c] is not None for c in row.__fields__):
            gains[row["ticker"]] = gains.get(row["ticker"], Decimal(0)) + final[key]["profit"] - row["profit"]
    board = {r["ticker"]: r for r in bt.ticker_leaderboard(accounts, ticks).collect()}
    assert set(board) == set(counts)
    for ticker, r in board.items():
        gain = gains.get(ticker, Decimal(0))
        assert r["accounts"] == counts[ticker] and r["traded_accounts"] == traded[ticker]
        assert r["profit_gain"] == gain
        assert r["rank"] == 1 + sum(1 for g in board.values() if g["profit_gain"] > gain)


def test_leaderboard_ranks_gains_beyond_18_digits(spark):
    """Made-up accounts so rich that the gains of one ticker add up to more than money can hold."""
    people = [account("RICH", f"user{n}", 0.1, 0.1, 20, 6 * 10**13) for n in range(3)] + [account("POOR", "user", 0.1, 0.1, 20, 1000)]
    ticks = [(packed(10, minute, 0), ticker, 100, price) for ticker in ("RICH", "POOR") for minute, price in ((0, 10), (1, 20))]
    board = bt.ticker_leaderboard(made_up_accounts(spark, people), made_up_ticks(spark, ticks)).collect()
    assert {(r["ticker"], r["profit_gain"], r["rank"]) for r in board} == {("RICH", None, 1), ("POOR", Decimal(1000), 2)}


def test_threshold_sweep_equals_single_account_backtests(spark, sf001):
    _, ticks = _inputs(spark, sf001)
    sweep = bt.threshold_sweep(ticks)
    busiest = ticks.groupBy("ticker").count().orderBy(F.desc("count"), "ticker").first()["ticker"]
    rows = {(str(r["buy"]), str(r["sell"])): r for r in sweep.where(F.col("ticker") == busiest).collect()}
    assert len(rows) == 7 * 8
    for buy, sell in [("0.1000", "0.0500"), ("0.2500", "0.4000"), ("0.4000", "0.1500")]:
        stand_in = spark.createDataFrame(
            [(busiest, "probe", Decimal(buy), Decimal("10000"), 0, Decimal(0), Decimal(0), Decimal(sell), 0, Decimal(0))],
            "ticker string, user_name string, buy decimal(18,4), cash decimal(18,4), numb_share bigint, "
            "previous_price decimal(18,4), profit decimal(18,4), sell decimal(18,4), time bigint, total_value decimal(18,4)",
        )
        want = bt.strategy_backtest(stand_in, ticks).first()
        got = rows[(buy, sell)]
        assert (got["cash"], got["numb_share"], got["total_value"], got["profit"]) == (
            want["cash"], want["numb_share"], want["total_value"], want["profit"])


def test_ticker_draws_follow_activity(spark, sf001):
    _, ticks = _inputs(spark, sf001)
    n = 20_000
    drawn = Counter(r["ticker"] for r in gen.sample_tickers_by_activity(spark, ticks, n, seed=3).collect())
    weights = {r["ticker"]: r["count"] for r in ticks.groupBy("ticker").count().collect()}
    total = sum(weights.values())
    assert sum(drawn.values()) == n and set(drawn) <= set(weights)
    for ticker, w in weights.items():
        p = w / total
        assert abs(drawn[ticker] - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1, ticker
    again = Counter(r["ticker"] for r in gen.sample_tickers_by_activity(spark, ticks.repartition(3), n, seed=3).collect())
    assert again == drawn
