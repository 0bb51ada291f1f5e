"""Misprinted prices in the tick history, and missing values of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickfold.operators.reports import history_latest
from tickfold.schemas import ACCOUNT_COLUMNS
from tickfold.session import require_checkpoint_dir

FACTOR = 5
_ORDER = ("trade_date", "time_new", "price", "volume")


def misprints(valid: DataFrame, factor: int = FACTOR) -> DataFrame:
    """(ticker, trade_date, time_new, price, volume) of prices far off both neighbours.

    A ticker's distinct ticks are put in order over all its days.  The table is sorted
    in ranges, so a busy ticker spans many tasks; each range passes the first and last
    price of a ticker on to the ranges beside it.
    """
    require_checkpoint_dir(valid.sparkSession)
    keys = ["ticker", *_ORDER]
    ranged = valid.select(*keys).distinct().repartitionByRange(*keys).withColumn("range", F.spark_partition_id()).checkpoint()
    place = F.struct(*_ORDER)
    edges = ranged.groupBy("ticker", "range").agg(F.min_by("price", place).alias("first"), F.max_by("price", place).alias("last"))
    by_range = Window.partitionBy("ticker").orderBy("range")  # one row per range and ticker
    edges = edges.select("ticker", "range", F.lag("last").over(by_range).alias("from_left"), F.lead("first").over(by_range).alias("from_right"))
    inside = Window.partitionBy("ticker", "range").orderBy(*_ORDER)
    near = ranged.select(*keys, "range", F.lag("price").over(inside).alias("left"), F.lead("price").over(inside).alias("right"))
    near = near.join(edges, ["ticker", "range"])
    price, before, after = F.col("price"), F.coalesce("left", "from_left"), F.coalesce("right", "from_right")
    too_high = (price >= factor * before) & (price >= factor * after)
    too_low = (factor * price <= before) & (factor * price <= after)
    return near.filter(too_high | too_low).select(*keys)


def clean_tick_prices(valid: DataFrame, factor: int = FACTOR) -> tuple[DataFrame, DataFrame]:
    """``valid`` without misprints, and the removed ticks; exact repeats share one verdict."""
    wrong = misprints(valid, factor).checkpoint()
    keys = wrong.columns
    return valid.join(wrong, keys, "left_anti").select(*valid.columns), valid.join(wrong, keys, "left_semi").select(*valid.columns)


def repair_accounts(accounts: DataFrame, points: DataFrame) -> DataFrame:
    """Accounts with nulls filled from their latest stored history row, and whether any was.

    The row is used only if it agrees with all values that the account still has; an
    account that has moved on since stays as stored.
    """
    columns = [c for c in ACCOUNT_COLUMNS if c not in ("ticker", "user_name")]
    has_null = F.greatest(*(F.col(c).isNull() for c in columns))
    broken = accounts.filter(has_null)
    kinds = dict(accounts.dtypes)
    latest = history_latest(points, broken.select("user_name").distinct())
    state = F.struct(*(F.col(c).cast(kinds[c]).alias(c) for c in columns))
    known = latest.groupBy("ticker", "user_name").agg(F.max_by(state, F.struct("trade_date", "time_new")).alias("known"))
    joined = broken.join(known, ["ticker", "user_name"], "left")
    agrees = F.least(*(F.coalesce(F.col(c) == F.col(f"known.{c}"), F.col(c).isNull()) for c in columns))
    filled = F.greatest(*(F.col(c).isNull() & F.col(f"known.{c}").isNotNull() for c in columns))
    fits = F.coalesce(agrees & F.col("known").isNotNull(), F.lit(False))
    repaired = joined.select(
        *(F.when(fits, F.coalesce(F.col(c), F.col(f"known.{c}"))).otherwise(F.col(c)).alias(c) if c in columns else F.col(c) for c in ACCOUNT_COLUMNS),
        (fits & filled).alias("repaired"),
    )
    return accounts.filter(~has_null).select(*ACCOUNT_COLUMNS, F.lit(False).alias("repaired")).unionByName(repaired)
