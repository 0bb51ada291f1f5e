"""The threshold strategy rule as Column expressions over integer money units.

For an account and the tick it meets, with ``d = price - previous_price``:

- idle:  the tick has volume 0, or ``|d| < buy`` and ``|d| < sell``;
- buy:   otherwise, when ``-d > buy``: ``q = floor(cash / price)`` shares are
         bought, ``numb_share += q``, ``total_value += q * price``,
         ``cash -= q * price``;
- sell:  otherwise, when ``d > sell``: ``profit += numb_share * price -
         total_value``, the cost basis returns to cash, shares and basis go to 0;
- hold:  anything else changes nothing.

A buy or a sell also sets ``time = time_new`` and ``previous_price = price``.
All comparisons are strict.  Money columns are BIGINT ten-thousandths
(suffix ``_u``), so every operation is exact.  The backtest fold applies the
same rule in numpy (``tickfold.operators.fold``); tests hold the two together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickfold.schemas import BUY, HOLD, IDLE, SELL


def move(price_u: str = "price_u", previous_u: str = "previous_price_u") -> Column:
    return F.col(price_u) - F.col(previous_u)


def is_quiet(volume: str = "volume") -> Column:
    """The tick changes nothing: zero volume, or a move inside both thresholds."""
    d = F.abs(move())
    return (F.col(volume) == 0) | ((d < F.col("buy_u")) & (d < F.col("sell_u")))


def action() -> Column:
    """'idle', 'buy', 'sell' or 'hold', judged against the state before the step."""
    d = move()
    return (
        F.when(is_quiet(), F.lit(IDLE))
        .when(-d > F.col("buy_u"), F.lit(BUY))
        .when(d > F.col("sell_u"), F.lit(SELL))
        .otherwise(F.lit(HOLD))
    )


def shares_affordable() -> Column:
    """floor(cash / price) in exact integer arithmetic (price is positive)."""
    return F.expr("(cash_u - pmod(cash_u, price_u)) div price_u")


def buy_shares(is_buy: Column) -> Column:
    """A buy adds every whole share the cash affords."""
    return F.when(is_buy, F.col("numb_share") + shares_affordable()).otherwise(F.col("numb_share"))


def buy_cost_basis(is_buy: Column) -> Column:
    """A buy adds what it paid to the cost basis."""
    paid = shares_affordable() * F.col("price_u")
    return F.when(is_buy, F.col("total_value_u") + paid).otherwise(F.col("total_value_u"))


def buy_cash(is_buy: Column) -> Column:
    """A buy pays for the shares out of cash."""
    paid = shares_affordable() * F.col("price_u")
    return F.when(is_buy, F.col("cash_u") - paid).otherwise(F.col("cash_u"))


def sell_profit(is_sell: Column) -> Column:
    """A sell realises the holding's value minus its cost basis."""
    gain = F.col("numb_share") * F.col("price_u") - F.col("total_value_u")
    return F.when(is_sell, F.col("profit_u") + gain).otherwise(F.col("profit_u"))


def sell_cash(is_sell: Column) -> Column:
    """A sell returns the cost basis, not the proceeds, to cash."""
    return F.when(is_sell, F.col("cash_u") + F.col("total_value_u")).otherwise(F.col("cash_u"))


def sell_reset_cost_basis(is_sell: Column) -> Column:
    return F.when(is_sell, F.lit(0).cast("bigint")).otherwise(F.col("total_value_u"))


def sell_reset_shares(is_sell: Column) -> Column:
    return F.when(is_sell, F.lit(0).cast("bigint")).otherwise(F.col("numb_share"))


def stamp_signal_time(is_signal: Column) -> Column:
    """A buy or sell records the tick's packed time."""
    return F.when(is_signal, F.col("time_new")).otherwise(F.col("time"))


def move_anchor_price(is_signal: Column) -> Column:
    """A buy or sell moves the anchor to the tick's price, shares traded or not."""
    return F.when(is_signal, F.col("price_u")).otherwise(F.col("previous_price_u"))


def next_state(act: Column) -> dict[str, Column]:
    """State columns after the step, given the step's action column.

    Buy and sell exclude each other, so each column takes the buy or the sell
    assignment, judged on the state before the step.
    """
    is_buy = act == BUY
    is_sell = act == SELL
    signal = is_buy | is_sell
    return {
        "cash_u": F.when(is_buy, buy_cash(is_buy)).otherwise(sell_cash(is_sell)),
        "numb_share": F.when(is_buy, buy_shares(is_buy)).otherwise(sell_reset_shares(is_sell)),
        "total_value_u": F.when(is_buy, buy_cost_basis(is_buy)).otherwise(sell_reset_cost_basis(is_sell)),
        "profit_u": sell_profit(is_sell),
        "previous_price_u": move_anchor_price(signal),
        "time": stamp_signal_time(signal),
    }
