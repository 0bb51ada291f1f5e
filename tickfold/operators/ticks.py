"""Tick validation, rounding, ordering, conflation and activity counts.

All of these are built-in DataFrame operations.  Picking one tick per ticker
(or per ticker and window) is a grouped ``min_by``/``max_by`` over a struct of
the ordering keys, so Spark combines partial picks map-side before the
shuffle: a ticker with a third of all ticks sends one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfold.functions import packed_time as pt
from tickfold.functions.money import money, round_price
from tickfold.operators.numbering import number_rows

VALID_TICK_COLUMNS = ("trade_date", "ts", "time_new", "ticker", "volume", "price")


def check_ticks(raw: DataFrame) -> DataFrame:
    """Each raw tick row with its typed columns and a ``reject_reason``.

    A row is valid when time_new, ticker, volume and price are present, the
    ticker is non-empty, volume >= 0, price > 0 and finite, and time_new is a
    valid packed time.  Valid rows have a null reason.
    """
    price_dec = money("price")
    reason = (
        F.when(
            F.col("time_new").isNull()
            | F.col("ticker").isNull()
            | F.col("volume").isNull()
            | F.col("price").isNull(),
            F.lit("missing field"),
        )
        .when(F.col("ticker") == "", F.lit("empty ticker"))
        .when(F.col("volume") < 0, F.lit("negative volume"))
        .when(F.isnan("price") | (F.col("price") <= 0), F.lit("price not positive"))
        .when(price_dec.isNull(), F.lit("price out of range"))
        .when(~pt.is_valid("time_new"), F.lit("invalid packed time"))
    )
    return raw.select(
        F.col("trade_date").cast("date").alias("trade_date"),
        pt.timestamp_on("trade_date", "time_new").alias("ts"),
        F.col("time_new").cast("bigint").alias("time_new"),
        F.col("ticker").cast("string").alias("ticker"),
        F.col("volume").cast("bigint").alias("volume"),
        price_dec.alias("price"),
        F.col("price").alias("raw_price"),
        reason.alias("reject_reason"),
    )


def valid_ticks(raw: DataFrame) -> DataFrame:
    """Valid ticks: trade_date, ts, time_new, ticker, volume, price DECIMAL(18,4).

    Exact repeats stay separate rows; tickers are kept exactly as stored.
    """
    return check_ticks(raw).where(F.col("reject_reason").isNull()).select(*VALID_TICK_COLUMNS)


def tick_rejects(raw: DataFrame) -> DataFrame:
    """Rejected tick rows with the stored values and the reason."""
    checked = check_ticks(raw).where(F.col("reject_reason").isNotNull())
    return checked.select(
        "trade_date",
        "time_new",
        "ticker",
        "volume",
        F.col("raw_price").alias("price"),
        "reject_reason",
    )


def round_prices(valid: DataFrame, price_scale: int = 2) -> DataFrame:
    """Valid ticks plus ``rounded_price``: price at ``price_scale`` places, ties to even."""
    return valid.withColumn("rounded_price", round_price("price", price_scale))


def strategy_ticks(valid: DataFrame, price_scale: int = 2) -> DataFrame:
    """Ticks as the strategy sees them: price rounded, ties to even; 0 dropped."""
    return valid.withColumn("price", round_price("price", price_scale)).where(F.col("price") > 0)


def _pick_key() -> Column:
    return F.struct("ts", "time_new", "price", "volume")


def _pick(ticks: DataFrame, keys: list[str], last: bool) -> DataFrame:
    row = F.struct(*VALID_TICK_COLUMNS)
    chooser = F.max_by if last else F.min_by
    picked = ticks.groupBy(*keys).agg(chooser(row, _pick_key()).alias("_t"))
    others = [c for c in VALID_TICK_COLUMNS if c not in keys]
    return picked.select(*keys, *[F.col(f"_t.{c}").alias(c) for c in others])


def one_tick_per_ticker(valid: DataFrame, price_scale: int = 2, last: bool = False) -> DataFrame:
    """Each ticker's batch tick: its first (or last) tick by ts, time_new, price, volume."""
    picked = _pick(strategy_ticks(valid, price_scale), ["ticker"], last)
    return picked.select("ticker", "trade_date", "ts", "time_new", "volume", "price")


def window_start(ts: Column | str, interval_seconds: float) -> Column:
    """Start of the epoch-aligned window of length ``interval_seconds`` holding ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    step = int(round(interval_seconds * 1_000_000))
    if step <= 0:
        raise ValueError("interval must be positive")
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def conflate(ticks: DataFrame, interval_seconds: float = 8.0) -> DataFrame:
    """One tick per ticker and window: the window's first tick.

    ``ticks`` are strategy ticks (rounded, zero prices dropped).
    """
    step = int(round(interval_seconds * 1_000_000))
    keyed = ticks.withColumn("window_start", window_start("ts", interval_seconds))
    picked = _pick(keyed, ["ticker", "window_start"], last=False)
    return picked.select(
        "ticker",
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(step)).alias("window_end"),
        "trade_date",
        "ts",
        "time_new",
        "volume",
        "price",
    )


def conflate_ticks(valid: DataFrame, interval_seconds: float = 8.0, price_scale: int = 2) -> DataFrame:
    """Valid ticks reduced to one price per ticker per epoch-aligned window."""
    return conflate(strategy_ticks(valid, price_scale), interval_seconds)


def sort_ticks(raw: DataFrame) -> DataFrame:
    """Every raw tick row numbered in (trade_date, time_new, ticker, price, volume) order."""
    order = [
        F.col(c).asc_nulls_last() for c in ("trade_date", "time_new", "ticker", "price", "volume")
    ]
    numbered = number_rows(
        raw.select("trade_date", "time_new", "ticker", "volume", "price"), order, name="position"
    )
    return numbered.select("position", "trade_date", "time_new", "ticker", "volume", "price")


def decode_tick_times(raw: DataFrame) -> DataFrame:
    """Distinct (trade_date, time_new) pairs with their clock text and UTC timestamp."""
    pairs = raw.where(F.col("time_new").isNotNull()).select("trade_date", "time_new").distinct()
    return pairs.select(
        "trade_date",
        "time_new",
        pt.clock("time_new").alias("clock"),
        pt.timestamp_on("trade_date", "time_new").alias("ts"),
    )


def ticker_trade_counts(valid: DataFrame) -> DataFrame:
    """Valid trades and traded volume per ticker, and each ticker's share of all trades."""
    per_ticker = valid.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("volume").cast("bigint").alias("volume")
    )
    # One row per ticker: small enough to add up in one task.
    total = F.sum("trades").over(Window.partitionBy())
    return per_ticker.select("ticker", "trades", "volume", (F.col("trades") / total).alias("share"))
