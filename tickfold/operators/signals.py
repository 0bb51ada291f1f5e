"""The strategy of many accounts by jumping from signal to signal.

Between two signals nothing about an account changes, and only a few windows in a
hundred are signals.  The next one is the first window with volume whose price lies
below ``anchor - buy`` or above ``anchor + sell``.  A tree of lowest and highest prices
over the windows finds it in a few steps, as each looks at 16 nodes at once.  All
accounts of a call take their steps together, whatever their tickers, so thousands of
tickers with a few windows each cost no more than one.

Looking at a node costs as much as passing dozens of windows.  So as long as many accounts
are on their way, they walk side by side, each through the windows of its own ticker, and
only the last ones search.

Results leave in batches of bounded size, as there can be many more signals than accounts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_NEVER = 1 << 62
_BITS = 4
_WIDTH = 1 << _BITS
#: Accounts and windows to go from which on accounts walk instead of searching.
_WALK_ACCOUNTS, _WALK_WINDOWS = 64, _WIDTH
#: Accounts that walk together; their numbers fit the processor's cache.
_TOGETHER = 8192
#: Rows of one batch of results.
BATCH_ROWS = 250_000
ACTION_NAMES = ("idle", "hold", "buy", "sell")
IDLE_CODE, HOLD_CODE, BUY_CODE, SELL_CODE = range(4)


class _PriceTree:
    """Lowest and highest price of each aligned run of 1, 16, 256, ... windows, in one array per side."""

    def __init__(self, prices: np.ndarray, volumes: np.ndarray):
        low, high = np.where(volumes != 0, prices, _NEVER), np.where(volumes != 0, prices, -_NEVER)
        lows, highs = [], []
        while True:
            rest = -len(low) % _WIDTH
            low, high = np.pad(low, (0, rest), constant_values=_NEVER), np.pad(high, (0, rest), constant_values=-_NEVER)
            lows.append(low)
            highs.append(high)
            if len(low) <= _WIDTH:
                break
            low, high = low.reshape(-1, _WIDTH).min(1), high.reshape(-1, _WIDTH).max(1)
        self.offsets = np.r_[0, np.cumsum([len(part) for part in lows])]
        self.low, self.high = (np.concatenate(side).reshape(-1, _WIDTH) for side in (lows, highs))

    def first_outside(self, level: np.ndarray, run: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The first run from ``run`` to the end of its sixteen that leaves [low, high], or the sixteen's end."""
        row, place = self.offsets[level] + run >> _BITS, run & _WIDTH - 1
        outside = (self.low[row] < low[:, None]) | (self.high[row] > high[:, None])
        outside &= place[:, None] <= np.arange(_WIDTH)
        first = outside.argmax(1)
        return run - place + np.where(outside[np.arange(len(run)), first], first, _WIDTH)


def _first_at(times: np.ndarray, start: np.ndarray, end: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Per account, the first place in [start, end) whose time is ``value`` or later, or ``end``."""
    low, high = start.copy(), end.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        earlier = open_ & (times[np.minimum(middle, len(times) - 1)] < value)
        low[earlier] = middle[earlier] + 1
        later = open_ & ~earlier
        high[later] = middle[later]
    return low


def _groups(windows: pa.Table, accounts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """One number per (ticker, shard), the same in both tables."""
    names = [pc.binary_join_element_wise(t["ticker"].combine_chunks(), t["_shard"].combine_chunks().cast(pa.string()), "\n") for t in (windows, accounts)]
    numbers = pa.concat_arrays(names).dictionary_encode().indices.to_numpy().astype(np.int64)
    return numbers[: windows.num_rows], numbers[windows.num_rows :]


def _search(accounts: np.ndarray, start: np.ndarray, end: np.ndarray, tree: _PriceTree, low: np.ndarray, high: np.ndarray) -> Iterator[tuple]:
    """Take each account from signal to signal, whatever its ticker."""
    run, last = start[accounts], end[accounts]
    level = np.zeros(len(accounts), np.int64)
    while len(accounts):
        at = tree.first_outside(level, run, low[accounts], high[accounts])
        hit = at >> _BITS == run >> _BITS
        found = hit & (level == 0) & (at < last)
        if found.any():
            yield accounts[found], at[found]
        run = at + found  # the search goes on behind a signal
        deeper = hit & (level > 0)
        up = ((run & _WIDTH - 1) == 0) & ~deeper
        run = np.where(deeper, run << _BITS, np.where(up, run >> _BITS, run))
        level = level + up - deeper
        going = run << _BITS * level < last
        if not going.all():
            accounts, run, level, last = (x[going] for x in (accounts, run, level, last))


class Strategies:
    """Accounts on their way through the windows of their (ticker, shard), in time order.

    Money is in whole ten-thousandths.  An account sees the windows from its ``from_us``
    until before its ``until_us``.
    """

    def __init__(self, windows: pa.Table, accounts: pa.Table):
        window_group, self.group = _groups(windows, accounts)
        order = np.lexsort((windows["window_us"].to_numpy(), window_group))
        window_group = window_group[order]
        self.accounts, self.window_group = accounts, window_group
        self.windows = {name: windows[name].to_numpy()[order] for name in ("window_us", "ts_us", "day", "time_new", "volume", "price_u")}
        names = ("cash_u", "numb_share", "total_value_u", "profit_u", "previous_price_u", "time", "n_buy", "n_sell")
        self.state = {name: accounts[name].to_numpy().copy() for name in names}
        self.buy, self.sell = accounts["buy_u"].to_numpy(), accounts["sell_u"].to_numpy()
        self.first = np.searchsorted(window_group, self.group, "left")
        end, at = np.searchsorted(window_group, self.group, "right"), self.windows["window_us"]
        self.start = _first_at(at, self.first, end, accounts["from_us"].to_numpy())
        self.end = _first_at(at, self.start, end, accounts["until_us"].to_numpy())
        self.tree = _PriceTree(self.windows["price_u"], self.windows["volume"])
        anchor = self.state["previous_price_u"]
        self.low, self.high = anchor - self.buy, anchor + self.sell
        self.known = accounts["signals"] if "signals" in accounts.column_names else None

    def sets(self, start: np.ndarray, end: np.ndarray) -> Iterator[np.ndarray]:
        """Accounts that see a window, those with the most windows first, in sets that walk together."""
        order = np.argsort(start - end, kind="stable")[: np.count_nonzero(start < end)]
        for at in range(0, len(order), _TOGETHER):
            yield order[at : at + _TOGETHER]

    def walk(self, who: np.ndarray, start: np.ndarray, steps: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Take a set of accounts side by side through ``steps`` windows each, the most first.

        Per step: the windows and prices of the accounts still going, which come first in
        ``who``, and the places of those that meet a signal.  ``trade`` must follow each.
        """
        prices, volumes, first = self.windows["price_u"], self.windows["volume"], start[who]
        below, above = self.low[who], self.high[who]
        going = len(who) - np.searchsorted(steps[::-1], np.arange(steps[0]), "right")
        for step, n in enumerate(going.tolist()):
            at = first[:n] + step
            price = prices[at]
            hit = np.flatnonzero((price < below[:n]) | (price > above[:n]))
            hit = hit[volumes[at[hit]] != 0]
            yield at, price, hit
            a = who[hit]
            below[hit], above[hit] = self.low[a], self.high[a]

    def signals(self, start: np.ndarray | None = None, end: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Accounts and the windows of their next signals; ``trade`` must follow each."""
        if self.known is not None and start is None and end is None:
            yield from self._known_signals()
            return
        start, end = self.start if start is None else start, self.end if end is None else end
        for who in self.sets(start, end):
            steps = (end - start)[who]
            # So far, enough accounts are on their way.
            walked = steps[_WALK_ACCOUNTS - 1] if len(who) >= _WALK_ACCOUNTS else 0
            if walked >= _WALK_WINDOWS:
                for at, _, hit in self.walk(who, start, np.minimum(steps, walked)):
                    if len(hit):
                        yield who[hit], at[hit]
                who = who[steps > walked]
            else:
                walked = 0
            yield from _search(who, start + walked, end, self.tree, self.low, self.high)

    def _known_signals(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The signals that ``signal_bits`` found, without looking at a price."""
        for who in self.sets(self.start, self.end):
            used = _bytes_used((self.end - self.start)[who])
            bits = np.zeros(used.shape, np.uint8)
            bits[used] = np.frombuffer(b"".join(self.known.take(pa.array(who)).to_pylist()), np.uint8)
            for place, column in enumerate(np.ascontiguousarray(bits.T)):
                for bit in range(8) if column.any() else ():
                    hit = np.flatnonzero(column >> bit & 1)
                    if len(hit):
                        yield who[hit], self.start[who[hit]] + 8 * place + bit

    def trade(self, a: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
        """Apply the signals of accounts ``a`` at windows ``at``: is it a purchase, shares moved, profit made."""
        cash, shares, basis, profit, anchor, time, n_buy, n_sell = self.state.values()
        price, money, held, cost = self.windows["price_u"][at], cash[a], shares[a], basis[a]
        is_buy = price < self.low[a]
        q = np.floor_divide(money, price, out=-held, where=is_buy)  # shares bought, or all sold
        gained = np.where(is_buy, 0, held * price - cost)
        paid = np.where(is_buy, q * price, -cost)
        cash[a], basis[a], shares[a] = money - paid, cost + paid, held + q
        profit[a] += gained
        anchor[a], time[a] = price, self.windows["time_new"][at]
        n_buy[a] += is_buy
        n_sell[a] += ~is_buy
        self.low[a], self.high[a] = price - self.buy[a], price + self.sell[a]
        return is_buy, q, gained

    def names(self, who: np.ndarray) -> dict[str, pa.Array]:
        """Ticker and user of accounts ``who``."""
        rows = pa.array(who)
        return {name: self.accounts[name].take(rows) for name in ("ticker", "user_name")}


def _bytes_used(windows: np.ndarray) -> np.ndarray:
    """Which bytes of a row per account hold a bit for one of its windows."""
    return np.arange(-(-windows.max() // 8)) < -(-windows // 8)[:, None]


class _Rows:
    """Columns that grow by many small pieces, handed out as soon as they hold ``BATCH_ROWS`` rows.

    Pieces are copied at once: most hold a row or none, and kept as arrays they
    would take many times the room of their rows.
    """

    def __init__(self) -> None:
        self.columns: list[np.ndarray] = []
        self.filled = self.size = 0

    def add(self, *columns: np.ndarray, size: int | None = None) -> bool:
        """Keep a piece; true if it is time to ``take`` what there is."""
        end = self.filled + len(columns[0])
        if not self.columns:
            self.columns = [np.empty(0, column.dtype) for column in columns]
        if end > len(self.columns[0]):
            more = max(end, 1024)
            self.columns = [np.concatenate([column, np.empty(more, column.dtype)]) for column in self.columns]
        if end > self.filled:
            for kept, column in zip(self.columns, columns, strict=True):
                kept[self.filled : end] = column
        self.filled = end
        self.size += len(columns[0]) if size is None else size
        return self.size >= BATCH_ROWS

    def take(self) -> list[np.ndarray]:
        columns = [column[: self.filled] for column in self.columns]
        self.columns, self.filled, self.size = [], 0, 0
        return columns


def final_states(windows: pa.Table, accounts: pa.Table) -> Iterator[pa.Table]:
    """The accounts that saw a window, with their final state and numbers of signals."""
    s = Strategies(windows, accounts)
    for a, at in s.signals():
        s.trade(a, at)
    table = accounts.select(["ticker", "user_name", "n_idle", "n_hold"])
    for name, values in s.state.items():
        table = table.append_column(name, pa.array(values))
    yield table.filter(pa.array(s.start < s.end))


def signal_bits(windows: pa.Table, accounts: pa.Table) -> Iterator[pa.Table]:
    """Each account as it was before its windows, with a bit per window that tells whether it was a signal.

    Together with the windows this gives every later state, in far less room than a row per signal.
    """
    s = Strategies(windows, accounts)
    row = np.zeros(len(s.start), np.int64)
    for who in s.sets(s.start, s.end):
        used = _bytes_used((s.end - s.start)[who])
        bits, row[who] = np.zeros(used.shape, np.uint8), np.arange(len(who))
        end = s.start.copy()
        end[who] = s.end[who]
        for a, at in s.signals(s.start, end):
            s.trade(a, at)
            place = at - s.start[a]
            bits[row[a], place >> 3] |= (1 << (place & 7)).astype(np.uint8)
        offsets = np.r_[0, np.cumsum(used.sum(1))].astype(np.int32)
        found = pa.Array.from_buffers(pa.binary(), len(who), [None, pa.py_buffer(offsets), pa.py_buffer(bits[used])])
        yield accounts.drop_columns(["_shard"]).take(pa.array(who)).append_column("signals", found)


def counted_states(windows: pa.Table, accounts: pa.Table) -> Iterator[pa.Table]:
    """``final_states`` with the numbers of idle and hold steps, for which accounts pass every window."""
    s = Strategies(windows, accounts)
    volumes, anchor, near = s.windows["volume"], s.state["previous_price_u"], np.minimum(s.buy, s.sell)
    loud = np.zeros_like(anchor)
    for who in s.sets(s.start, s.end):
        before, inside, moves = anchor[who], near[who], np.zeros(len(who), np.int64)
        for at, price, hit in s.walk(who, s.start, (s.end - s.start)[who]):
            n = len(at)
            moves[:n] += (np.abs(price - before[:n]) >= inside[:n]) & (volumes[at] != 0)
            if len(hit):
                s.trade(who[hit], at[hit])
                before[hit] = price[hit]
        loud[who] = moves
    signals = sum(s.state[name] - accounts[name].to_numpy() for name in ("n_buy", "n_sell"))
    table = accounts.select(["ticker", "user_name"])
    counts = {"n_idle": s.end - s.start - loud, "n_hold": loud - signals}
    for name, values in (s.state | {name: accounts[name].to_numpy() + more for name, more in counts.items()}).items():
        table = table.append_column(name, pa.array(values))
    yield table.filter(pa.array(s.start < s.end))


def scores(windows: pa.Table, accounts: pa.Table) -> Iterator[pa.Table]:
    """What each account gained, what holding would have gained, and its largest fall in value.

    A trade leaves the value of an account as it is, so it can be taken before the trade.
    """
    s = Strategies(windows, accounts)
    prices, cash, profit, shares = s.windows["price_u"], s.state["cash_u"], s.state["profit_u"], s.state["numb_share"]
    for who in s.sets(s.start, s.end):
        first, last = prices[s.start[who]], prices[s.end[who] - 1]
        money, held = cash[who] + profit[who], shares[who]
        at_first, hold_gain = money + held * first, (held + cash[who] // first) * (last - first)
        peak, fall = at_first.copy(), np.zeros_like(at_first)
        for at, price, hit in s.walk(who, s.start, (s.end - s.start)[who]):
            n = len(at)
            value = money[:n] + held[:n] * price
            np.maximum(peak[:n], value, out=peak[:n])
            np.maximum(fall[:n], peak[:n] - value, out=fall[:n])
            if len(hit):
                a = who[hit]
                s.trade(a, at[hit])
                money[hit], held[hit] = cash[a] + profit[a], shares[a]
        gain = money + held * last - at_first
        yield pa.table(s.names(who) | {"gain_u": gain, "hold_gain_u": hold_gain, "drawdown_u": fall})


def daily_states(windows: pa.Table, accounts: pa.Table) -> Iterator[pa.Table]:
    """The state of each account at the last window of every day its ticker traded."""
    s = Strategies(windows, accounts)
    at = s.start
    while (going := at < s.end).any():
        days = s.windows["day"][np.minimum(at, len(s.windows["day"]) - 1)]
        day = days[going].min()
        # The days of a ticker's windows rise, so they can be searched like times.
        until = np.where(going & (days == day), _first_at(s.windows["day"], at, s.end, np.full(len(at), day + 1)), at)
        for a, window in s.signals(at, until):
            s.trade(a, window)
        who = np.flatnonzero(until > at)
        state = {name: values[who] for name, values in s.state.items() if name not in ("n_buy", "n_sell")}
        yield pa.table(s.names(who) | state | {"day": np.full(len(who), day, np.int32)})
        at = until


#: Accounts whose starts are stepped together.
_STARTERS = 8192


def starting_days(windows: pa.Table, accounts: pa.Table) -> Iterator[pa.Table]:
    """What each account gains if it starts on any one day its ticker traded: number of starts, worst and best."""
    accounts = accounts.sort_by([("ticker", "ascending"), ("_shard", "ascending")])
    for at in range(0, accounts.num_rows, _STARTERS):
        some = accounts.slice(at, _STARTERS)
        s = Strategies(windows, some)
        day, group = s.windows["day"], s.window_group
        opens = np.flatnonzero(np.r_[True, (day[1:] != day[:-1]) | (group[1:] != group[:-1])])
        first, end = np.searchsorted(opens, s.start), np.searchsorted(opens, s.end)
        starts = np.where(s.start < s.end, end - first, 0)
        who = np.repeat(np.arange(len(starts)), starts)
        if not len(who):
            continue
        begins = np.cumsum(starts) - starts
        opened = opens[np.arange(len(who)) + np.repeat(first - begins, starts)]
        place = some.schema.get_field_index("from_us")
        fresh = Strategies(windows, some.take(pa.array(who)).set_column(place, "from_us", pa.array(s.windows["window_us"][opened])))
        for a, window in fresh.signals():
            fresh.trade(a, window)
        state = fresh.state
        gain = state["profit_u"] + state["numb_share"] * fresh.windows["price_u"][fresh.end - 1] - state["total_value_u"]
        own = np.flatnonzero(starts)
        cuts = begins[own]
        worst = np.minimum.reduceat(gain, cuts)
        on_worst = np.where(gain == np.repeat(worst, starts[own]), day[opened], np.iinfo(np.int32).max)
        yield pa.table(s.names(own) | {
            "starts": starts[own], "losing_starts": np.add.reduceat((gain < 0).astype(np.int64), cuts),
            "worst_u": worst, "best_u": np.maximum.reduceat(gain, cuts), "worst_day": np.minimum.reduceat(on_worst, cuts).astype(np.int32),
        })


def trade_rows(windows: pa.Table, accounts: pa.Table) -> Iterator[pa.Table]:
    """One row per step that changed an account's shares."""
    s, rows = Strategies(windows, accounts), _Rows()

    def table() -> pa.Table:
        who, at, is_buy, shares, profit = rows.take()
        seen = {name: s.windows[name][at] for name in ("window_us", "time_new", "price_u")}
        return pa.table(s.names(who) | seen | {"is_buy": is_buy, "shares": shares, "profit_u": profit})

    for a, at in s.signals():
        is_buy, q, gained = s.trade(a, at)
        moved = q != 0
        if rows.add(*(x[moved] for x in (a, at, is_buy, q, gained))):
            yield table()
    if rows.size:
        yield table()


def orders(windows: pa.Table, accounts: pa.Table) -> Iterator[pa.Table]:
    """Per (ticker, shard) and window, how many accounts traded and the shares they bought and sold."""
    s = Strategies(windows, accounts)
    traders, bought, sold = np.zeros((3, len(s.windows["window_us"])), np.int64)
    for a, at in s.signals():
        _, q, _ = s.trade(a, at)
        np.add.at(traders, at, q != 0)
        np.add.at(bought, at, np.maximum(q, 0))
        np.add.at(sold, at, np.maximum(-q, 0))
    some = np.flatnonzero(traders)
    # Any account of the group tells its ticker.
    seeing = np.flatnonzero(s.start < s.end)
    groups, member = np.unique(s.first[seeing], return_index=True)
    who = seeing[member[np.searchsorted(groups, some, "right") - 1]]
    yield pa.table({
        "ticker": s.names(who)["ticker"], "window_us": s.windows["window_us"][some],
        "traders": traders[some], "bought": bought[some], "sold": sold[some],
    })


def positions(windows: pa.Table, accounts: pa.Table) -> Iterator[pa.Table]:
    """One row per position: from the first purchase to the next sale, or still open."""
    s, rows = Strategies(windows, accounts), _Rows()
    shares, basis, ts = s.state["numb_share"], s.state["total_value_u"], s.windows["ts_us"]
    number, buys, opened = np.ones_like(shares), np.zeros_like(shares), np.full_like(shares, -1)

    def table() -> pa.Table:
        who, nth, first, last, bought, held, cost, profit = rows.take()
        when = lambda at: pa.array(ts[at], mask=at < 0)
        return pa.table(s.names(who) | {
            "position": nth, "opened_us": when(first), "closed_us": when(last), "buys": bought,
            "shares": held, "cost_u": cost, "profit_u": pa.array(profit, mask=last < 0),
        })

    for a, at in s.signals():
        held, cost = shares[a], basis[a]
        is_buy, q, gained = s.trade(a, at)
        bought, sold = is_buy & (q != 0), ~is_buy & (q != 0)
        opens = a[bought & (held == 0)]
        opened[opens] = at[bought & (held == 0)]
        buys[a[bought]] += 1
        who = a[sold]
        full = rows.add(who, number[who], opened[who], at[sold], buys[who], held[sold], cost[sold], gained[sold])
        number[who] += 1
        buys[who], opened[who] = 0, -1
        if full:
            yield table()
    who = np.flatnonzero((s.start < s.end) & (shares != 0))
    rows.add(who, number[who], opened[who], np.full(len(who), -1), buys[who], shares[who], basis[who], np.zeros_like(who))
    if rows.size:
        yield table()


def money_array(units: np.ndarray) -> pa.Array:
    """BIGINT ten-thousandths as an Arrow DECIMAL(18,4) array, without arithmetic.

    A decimal128 value is its unscaled integer in 16 little-endian bytes: the
    int64 itself, then its sign extension.
    """
    words = np.empty((len(units), 2), dtype=np.int64)
    words[:, 0] = units
    words[:, 1] = units >> 63
    return pa.Array.from_buffers(pa.decimal128(18, 4), len(units), [None, pa.py_buffer(words)])


_RUN_STATE = ("cash_u", "numb_share", "total_value_u", "profit_u", "previous_price_u", "time")


def _runs(s: Strategies) -> Iterator[list[np.ndarray]]:
    """Stretches of windows from one signal until before the next, in batches.

    Columns are the account, its first window, the window behind its last, the action at
    the first (idle if no signal began the run) and the state from there on.
    """
    rows, since, action = _Rows(), s.start.copy(), np.zeros(len(s.start), np.int64)

    def ended(who: np.ndarray, at: np.ndarray) -> bool:
        some = at > since[who]
        who, at = who[some], at[some]
        return rows.add(who, since[who], at, action[who], *(s.state[c][who] for c in _RUN_STATE), size=int((at - since[who]).sum()))

    for a, at in s.signals():
        full = ended(a, at)
        is_buy, _, _ = s.trade(a, at)
        since[a], action[a] = at, np.where(is_buy, BUY_CODE, SELL_CODE)
        if full:
            yield rows.take()
    ended(np.arange(len(since)), s.end)
    yield rows.take()


def run_rows(windows: pa.Table, accounts: pa.Table) -> Iterator[pa.Table]:
    """One row per run without its signal: the state, how many windows it lasted and at which it began.

    ``first`` counts the ticker's windows from 0.
    """
    s = Strategies(windows, accounts)
    for who, first, end, action, *state in _runs(s):
        first = first + (action != IDLE_CODE)
        some = first < end
        who, first, end = who[some], first[some], end[some]
        state = {name: values[some] for name, values in zip(_RUN_STATE, state, strict=True)}
        place = {"first": (first - s.first[who]).astype(np.int32), "steps": (end - first).astype(np.int32)}
        yield pa.table(s.names(who) | {"buy_u": s.buy[who], "sell_u": s.sell[who]} | state | place)


def step_rows(windows: pa.Table, accounts: pa.Table, keep: tuple[int, ...]) -> Iterator[pa.Table]:
    """One row per run with the list of its steps, of which only actions in ``keep`` stay."""
    s = Strategies(windows, accounts)
    w, kept = s.windows, np.isin(np.arange(len(ACTION_NAMES)), keep)
    before = sum(accounts[name].to_numpy() for name in ("n_idle", "n_hold", "n_buy", "n_sell"))
    for runs in _runs(s):
        lengths = runs[2] - runs[1]
        cuts = np.searchsorted(np.cumsum(lengths), np.arange(BATCH_ROWS, lengths.sum() + BATCH_ROWS, BATCH_ROWS), "right")
        for some in np.split(np.arange(len(lengths)), np.unique(cuts)):
            if not len(some):
                continue
            who, first, end, signal, *state = (column[some] for column in runs)
            length, starts = end - first, np.cumsum(end - first) - (end - first)
            at = np.arange(length.sum()) + np.repeat(first - starts, length)
            price, anchor = w["price_u"][at], np.repeat(state[4], length)
            moved = np.abs(price - anchor)
            quiet = (moved < np.repeat(np.minimum(s.buy, s.sell)[who], length)) | (w["volume"][at] == 0)
            code = np.where(quiet, IDLE_CODE, HOLD_CODE).astype(np.int8)
            code[starts[signal != IDLE_CODE]] = signal[signal != IDLE_CODE]
            stays = kept[code]
            offsets = np.r_[0, np.cumsum(stays)][np.r_[starts, len(at)]].astype(np.int32)
            step = (at + np.repeat(before[who] - s.first[who] + 1, length))[stays]
            at = at[stays]
            steps = pa.StructArray.from_arrays(
                [pa.array(step), *(pa.array(w[name][at]) for name in ("window_us", "ts_us")), pa.array(w["day"][at].astype(np.int32)),
                 *(pa.array(w[name][at]) for name in ("time_new", "volume")), money_array(price[stays]), pa.array(code[stays])],
                ["step", "window_us", "ts_us", "day", "time_new", "volume", "price", "code"],
            )
            table = s.names(who) | {"buy": money_array(s.buy[who]), "sell": money_array(s.sell[who])} | {
                name.removesuffix("_u"): money_array(values) if name.endswith("_u") else pa.array(values)
                for name, values in zip(_RUN_STATE, state, strict=True)
            }
            yield pa.table(table | {"steps": pa.ListArray.from_arrays(pa.array(offsets), steps)})
