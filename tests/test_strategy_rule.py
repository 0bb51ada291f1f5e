"""Hand-worked cases of the strategy rule, through the batch step and the fold.

Every account has buy 0.25 and sell 0.50; each sits on its own made-up
ticker with exactly one tick, so one batch equals a one-window backtest.
"""

import datetime as dt
from decimal import Decimal

import pytest

from helpers import account, accounts, as_set, money, packed, valid_ticks
from tickfold.operators import backtest as bt
from tickfold.operators import batch as step
from tickfold.operators.ticks import one_tick_per_ticker

T = packed(9, 30, 0)

# name: (state before (anchor, cash, shares, basis, profit), volume, price, action, state after)
CASES = {
    "first_tick": ((0, 1000, 0, 0, 0), 100, "20.00", "sell", (20, 1000, 0, 0, 0)),
    "quiet": ((20, 1000, 0, 0, 0), 100, "20.10", "idle", (20, 1000, 0, 0, 0)),
    "zero_volume": ((20, 1000, 0, 0, 0), 0, "19.00", "idle", (20, 1000, 0, 0, 0)),
    "fall_equals_buy": ((20, 1000, 0, 0, 0), 100, "19.75", "hold", (20, 1000, 0, 0, 0)),
    "rise_equals_sell": ((20, 1000, 0, 0, 0), 100, "20.50", "hold", (20, 1000, 0, 0, 0)),
    "rise_between": ((20, 1000, 0, 0, 0), 100, "20.30", "hold", (20, 1000, 0, 0, 0)),
    "buy_beyond_volume": ((20, 1000, 0, 0, 0), 1, "19.00", "buy", (19, 12, 52, 988, 0)),
    "buy_without_cash": ((19, 12, 52, 988, 0), 100, "17.00", "buy", (17, 12, 52, 988, 0)),
    "add_to_position": ((19, 12, 52, 988, 0), 100, "5.00", "buy", (5, 2, 54, 998, 0)),
    "sell_at_gain": ((19, 12, 52, 988, 0), 100, "21.00", "sell", (21, 1000, 0, 0, 104)),
    "sell_at_loss": ((17, 12, 52, 988, 0), 100, "18.00", "sell", (18, 1000, 0, 0, -52)),
    "sell_no_shares": ((21, 1000, 0, 0, 104), 100, "22.00", "sell", (22, 1000, 0, 0, 104)),
    "profit_not_reinvested": ((21, 1000, 0, 0, 104), 100, "20.00", "buy", (20, 0, 50, 1000, 104)),
}


@pytest.fixture(scope="module")
def case_tables(spark):
    acc_rows, tick_rows = [], []
    for i, (name, (before, volume, price, _a, _s)) in enumerate(CASES.items()):
        pp, cash, shares, basis, profit = before
        time = 0 if pp == 0 else packed(9, 0, 0)
        acc_rows.append(account(f"T{i}", name, "0.25", "0.50", pp, cash, shares, basis, profit, time))
        tick_rows.append((T, f"T{i}", volume, price))
    return accounts(spark, acc_rows), valid_ticks(spark, tick_rows)


def _expected_state(name):
    before, _v, _p, action, after = CASES[name]
    pp, cash, shares, basis, profit = after
    return (money(pp), money(cash), shares, money(basis), money(profit))


def test_actions(case_tables):
    acc, ticks = case_tables
    joined = step.join_accounts_ticks(acc, one_tick_per_ticker(ticks))
    got = {r["user_name"]: r["action"] for r in step.trade_signals(joined).collect()}
    assert got == {name: case[3] for name, case in CASES.items()}


def test_batch_step_states(case_tables):
    acc, ticks = case_tables
    merged, history = step.strategy_step(acc, one_tick_per_ticker(ticks))
    rows = {r["user_name"]: r for r in merged.collect()}
    for name in CASES:
        r = rows[name]
        assert (r["previous_price"], r["cash"], r["numb_share"], r["total_value"], r["profit"]) == _expected_state(name), name
    idle = {r["user_name"] for r in history.collect()}
    assert idle == {n for n, c in CASES.items() if c[3] == "idle"}
    assert all(r["volume"] == 0 for r in history.collect())


def test_fold_states_match_cases(case_tables):
    acc, ticks = case_tables
    out = {r["user_name"]: r for r in bt.strategy_backtest(acc, ticks).collect()}
    for name in CASES:
        r = out[name]
        assert (r["previous_price"], r["cash"], r["numb_share"], r["total_value"], r["profit"]) == _expected_state(name), name
        signalled = CASES[name][3] in ("buy", "sell")
        assert (r["time"] == T) == signalled, name


def test_several_batches_scenario(spark):
    acc = accounts(spark, [
        account("AAA", "USER001", "0.25", "0.50", 0, 1000),
        account("ZZZ", "USER002", "0.25", "0.50", 0, 1000),
    ])
    ticks = valid_ticks(spark, [
        (packed(9, 30, 0), "AAA", 100, "20.00"),
        (packed(9, 30, 3), "AAA", 100, "15.00"),
        (packed(9, 30, 8), "AAA", 100, "20.10"),
        (packed(9, 30, 9), "BBB", 100, "7.50"),
        (packed(9, 30, 16), "AAA", 100, "19.00"),
        (packed(9, 30, 24), "AAA", 100, "19.20"),
        (packed(9, 30, 32), "AAA", 100, "19.40"),
        (packed(9, 30, 40), "AAA", 100, "19.60"),
    ])
    final = {r["user_name"]: r for r in bt.strategy_backtest(acc, ticks).collect()}
    u1 = final["USER001"]
    assert (u1["previous_price"], u1["cash"], u1["numb_share"], u1["total_value"], u1["profit"]) == (
        money("19.60"), money(1000), 0, money(0), money("31.20"))
    assert u1["time"] == packed(9, 30, 40)
    u2 = final["USER002"]
    assert (u2["previous_price"], u2["cash"], u2["time"]) == (money(0), money(1000), 0)
    hist = bt.backtest_history(acc, ticks)
    assert as_set(hist, ["user_name", "time_new"]) == {("USER001", packed(9, 30, 8)), ("USER001", packed(9, 30, 24))}
    summary = {r["user_name"]: r for r in bt.backtest_summary(acc, ticks).collect()}
    s1 = summary["USER001"]
    assert (s1["idle_steps"], s1["hold_steps"], s1["buy_signals"], s1["sell_signals"]) == (2, 1, 1, 2)
    assert summary["USER002"]["idle_steps"] == 0


def test_repeated_batches_equal_fold(spark):
    """Stepping batch by batch (one window per batch) gives the fold's result."""
    acc = accounts(spark, [
        account("AAA", "U1", "0.25", "0.50", 0, 1000),
        account("AAA", "U2", "0.10", "0.05", 0, 2500),
        account("BBB", "U3", "0.30", "0.20", 0, 777),
    ])
    prices = ["20.00", "19.50", "19.90", "20.60", "18.00", "18.40", "21.00", "20.95"]
    rows = []
    for i, p in enumerate(prices):
        rows.append((packed(10, 0, 8 * i), "AAA", 100, p))
        rows.append((packed(10, 0, 8 * i + 1), "BBB", 50, str(Decimal(p) - 3)))
    ticks = valid_ticks(spark, rows)
    state = acc
    for i in range(len(prices)):
        lo, hi = packed(10, 0, 8 * i), packed(10, 0, 8 * i + 7)
        batch = one_tick_per_ticker(ticks.where(ticks.time_new.between(lo, hi)))
        state, _ = step.strategy_step(state, batch)
        state = state.checkpoint()
    assert as_set(state) == as_set(bt.strategy_backtest(acc, ticks))


def test_value_at_close(spark):
    """Two made-up days: the close carries into a day without ticks."""
    acc = accounts(spark, [account("AAA", "U1", "0.25", "0.50", 0, 1000), account("BBB", "U2", "0.25", "0.50", 0, 500)])
    day1 = valid_ticks(spark, [(packed(9, 30, 0), "AAA", 100, "20.00"), (packed(9, 30, 16), "AAA", 100, "19.00"),
                               (packed(9, 30, 30), "AAA", 100, "19.10")], dt.date(2026, 3, 2))
    day2 = valid_ticks(spark, [(packed(9, 30, 0), "BBB", 100, "5.00")], dt.date(2026, 3, 3))
    out = {(r["user_name"], str(r["trade_date"])): r for r in bt.account_value_at_close(acc, day1.unionByName(day2)).collect()}
    u1d1 = out[("U1", "2026-03-02")]
    assert (u1d1["numb_share"], u1d1["cash"], u1d1["close_price"]) == (52, money(12), money("19.10"))
    assert u1d1["market_value"] == money(12) + 52 * money("19.10")
    assert u1d1["unrealised"] == 52 * money("19.10") - money(988)
    u1d2 = out[("U1", "2026-03-03")]
    assert u1d2["close_price"] == money("19.10") and u1d2["market_value"] == u1d1["market_value"]
    assert out[("U2", "2026-03-02")]["close_price"] is None
    assert out[("U2", "2026-03-03")]["market_value"] == money(500)
