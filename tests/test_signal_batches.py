"""Results of the signal search leave in batches, however many signals there are."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tickfold.operators import fold, signals


@pytest.fixture
def swings(monkeypatch):
    """Two accounts that buy at every fall and sell at every rise of 400 windows."""
    monkeypatch.setattr(signals, "BATCH_ROWS", 50)
    at = np.arange(400)
    same = {"ticker": ["A"] * 400, "_shard": np.zeros(400, np.int32)}
    windows = pa.table(same | {c: at for c in ("window_us", "ts_us", "day", "time_new")} | {"volume": at + 1, "price_u": 10_000 + at % 2 * 5_000})
    start = {"buy_u": 100, "sell_u": 100, "cash_u": 1_000_000, "numb_share": 0, "total_value_u": 0, "profit_u": 0, "previous_price_u": 15_000}
    start |= {c: 0 for c in ("time", "n_idle", "n_hold", "n_buy", "n_sell")} | {"from_us": 0, "until_us": 400}
    accounts = pa.table({"ticker": ["A", "A"], "_shard": np.zeros(2, np.int32), "user_name": ["u", "v"]} | {c: np.full(2, v) for c, v in start.items()})
    return windows, accounts


def test_orders_of_all_accounts_are_one_row_per_window(swings):
    (orders,) = signals.orders(*swings)
    assert orders.num_rows == 400
    assert set(orders["traders"].to_pylist()) == {2}
    assert sum(orders["bought"].to_pylist()) == sum(orders["sold"].to_pylist()) == 2 * 200 * 100


def test_positions_leave_in_batches(swings):
    tables = list(signals.positions(*swings))
    assert max(t.num_rows for t in tables) <= 52
    found = pa.concat_tables(tables).to_pylist()
    assert len(found) == 400
    assert sorted(p["position"] for p in found if p["user_name"] == "u") == list(range(1, 201))
    assert {(p["buys"], p["shares"], p["profit_u"]) for p in found} == {(1, 100, 500_000)}


def test_starts_on_all_days_are_one_row_per_account(swings):
    (found,) = signals.starting_days(*swings)
    assert found.num_rows == 2
    first = found.to_pylist()[0]
    assert (first["starts"], first["losing_starts"]) == (400, 0)
    # The last rise comes with the last window, so starting there gains nothing.
    assert (first["worst_u"], first["worst_day"]) == (0, 399)


def test_unchanged_steps_are_one_row(swings):
    windows, accounts = swings
    calm = accounts.set_column(accounts.schema.get_field_index("buy_u"), "buy_u", pa.array([20_000, 100]))
    calm = calm.set_column(calm.schema.get_field_index("sell_u"), "sell_u", pa.array([20_000, 100]))
    found = pa.concat_tables(signals.run_rows(windows, calm)).to_pylist()
    # The second account meets a signal at every window, which leaves no step without one.
    assert [(r["user_name"], r["first"], r["steps"]) for r in found] == [("u", 0, 400)]


def test_steps_leave_in_batches(swings):
    tables = list(signals.step_rows(*swings, keep=(0, 1, 2, 3)))
    steps = [len(run) for t in tables for run in t["steps"].to_pylist()]
    assert len(tables) > 10
    assert sum(steps) == 800


@pytest.mark.parametrize("results", [signals.final_states, signals.counted_states, signals.scores])
def test_accounts_of_all_tickers_walk_together(swings, monkeypatch, results):
    monkeypatch.setattr(signals, "_WALK_ACCOUNTS", 1)
    steps = []
    walk = signals.Strategies.walk
    monkeypatch.setattr(signals.Strategies, "walk", lambda *args: (steps.append(s) or s for s in walk(*args)))
    tickers = [pa.array([name] * 400) for name in "ABC"]
    windows = pa.concat_tables([swings[0].set_column(0, "ticker", t) for t in tickers])
    accounts = pa.concat_tables([swings[1].set_column(0, "ticker", t[:2]) for t in tickers])
    found = pa.concat_tables(results(windows, accounts))
    assert found.num_rows == 6
    # As many steps as one ticker has windows, not as many as all have.
    assert len(steps) == 400


def test_stored_signals_take_a_bit_per_window_and_give_the_same_steps(swings):
    windows, accounts = swings
    met = pa.concat_tables(signals.signal_bits(windows, accounts))
    assert [len(bits) for bits in met["signals"].to_pylist()] == [50, 50]
    known = met.append_column("_shard", accounts["_shard"])
    for results in (signals.trade_rows, signals.run_rows, signals.final_states):
        searched, followed = (pa.concat_tables(results(windows, some)).to_pylist() for some in (accounts, known))
        assert sorted(map(str, searched)) == sorted(map(str, followed)) and (searched or results is signals.run_rows)


def test_a_busy_ticker_is_stepped_by_several_tasks(spark):
    accounts = spark.range(1000).selectExpr("'A' as ticker", "string(id) as user_name")
    windows = spark.createDataFrame([("A", 1)], "ticker string, window_us bigint")
    _, copies, _ = fold._shard(accounts, windows, fold.FoldLimits().accounts_per_log_shard)
    assert copies.count() == 4


def test_steps_carry_the_thresholds_of_their_account(swings):
    steps = pa.concat_tables(signals.step_rows(*swings, keep=(0,)))
    assert {str(v) for name in ("buy", "sell") for v in steps[name].to_pylist()} == {"0.0100"}


def test_trades_follow_stored_signals_without_a_search(swings, monkeypatch):
    windows, accounts = swings
    known = pa.concat_tables(signals.signal_bits(windows, accounts)).append_column("_shard", accounts["_shard"])
    monkeypatch.setattr(signals, "_search", None)
    assert sum(t.num_rows for t in signals.trade_rows(windows, known)) == 800


def test_an_account_that_a_sign_up_ends_has_bits_for_its_own_windows(swings):
    windows, accounts = swings
    for name, values in (("from_us", [0, 99]), ("until_us", [99, 400])):
        accounts = accounts.set_column(accounts.schema.get_field_index(name), name, pa.array(values))
    met = pa.concat_tables(signals.signal_bits(windows, accounts))
    assert {r["user_name"]: len(r["signals"]) for r in met.to_pylist()} == {"u": 13, "v": 38}
    known = met.append_column("_shard", accounts["_shard"])
    searched, followed = (pa.concat_tables(signals.trade_rows(windows, some)).to_pylist() for some in (accounts, known))
    assert sorted(map(str, searched)) == sorted(map(str, followed))


def test_small_pieces_take_the_room_of_their_rows():
    rows = signals._Rows()
    tracemalloc.start()
    for at in range(20_000):
        rows.add(np.arange(at % 2), np.ones(at % 2, bool))
    used, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert used < 1_000_000
    assert [len(column) for column in rows.take()] == [10_000, 10_000]
