"""Positions, scores and weekly thresholds against plain loops over each account's trade log."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import account, accounts, as_set, packed, valid_ticks
from tickfold.operators import backtest as bt
from tickfold.operators import signals
from tickfold.operators.fold import FoldLimits


@pytest.fixture(scope="module")
def market(spark):
    """Made-up accounts and ticks: zero volumes, thresholds of 0, shares held from before, a ticker without accounts."""
    draw = random.Random(8)
    rows, people = [], []
    for ticker in ("AAA", "BBB", "CCC", "ONE"):
        price = 20.0
        for second in range(0, 8 if ticker == "ONE" else 2400, 8):
            price = max(1, price + draw.choice([-0.4, -0.2, -0.05, 0, 0.05, 0.2, 0.4]))
            rows.append((packed(10, second // 60, second % 60), ticker, draw.choice([0, 100, 100, 100]), round(price, 2)))
        if ticker != "CCC":
            for n in range(9):
                shares = draw.choice([0, 0, 7])
                people.append(account(ticker, f"{ticker}{n}", draw.choice([0, 0.1, 0.3]), draw.choice([0, 0.1, 0.5]), draw.choice([0, 20]), draw.choice([5, 1000]), shares, 20 * shares))
    ticks = valid_ticks(spark, rows)
    later = ticks.withColumn("trade_date", F.date_add("trade_date", 9)).withColumn("ts", F.col("ts") + F.expr("interval 9 days"))
    return accounts(spark, people).cache(), ticks.unionByName(later).cache()


def _logs(market):
    people, ticks = market
    stored = {(r["ticker"], r["user_name"]): r for r in people.collect()}
    logs = {}
    for r in bt.backtest_trade_log(people, ticks).collect():
        logs.setdefault((r["ticker"], r["user_name"]), []).append(r)
    return {key: (stored[key], sorted(log, key=lambda r: r["step"])) for key, log in logs.items()}


@pytest.mark.parametrize("walk_from", [64, 1])
def test_jumping_equals_stepping(market, monkeypatch, walk_from):
    monkeypatch.setattr(signals, "_WALK_ACCOUNTS", walk_from)
    monkeypatch.setattr(signals, "_WALK_WINDOWS", walk_from)
    people, ticks = market
    windows = bt.history_windows(ticks)
    cols = ["ticker", "user_name", "cash", "numb_share", "previous_price", "profit", "time", "total_value", "n_buy", "n_sell"]
    stepped = as_set(bt.final_outcomes(people, windows, count_all=True), cols)
    assert as_set(bt.final_outcomes(people, windows), cols) == stepped
    tiny = FoldLimits(accounts_per_shard=2, groups_per_call=1)
    assert as_set(bt.final_outcomes(people, windows, tiny, days_per_pass=1), cols) == stepped
