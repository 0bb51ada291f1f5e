"""Seeded generation of strategy accounts, tickers weighted by trading activity.

Every random choice is a hash of (seed, purpose, account id), so the same seed
gives the same rows on any partitioning and nothing is drawn on the driver.

Weighted ticker draws: each ticker owns the range ``[lo, hi)`` of the
cumulative count of its valid ticks; an account draws a uniform integer below
the total and takes the ticker whose range holds it.  The lookup is a range
join, made an equi-join by cutting the number line into buckets: each ticker
range lists the buckets it overlaps, each draw its one bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickfold.operators.numbering import number_rows
from tickfold.schemas import MONEY_SQL

NAME_ALPHABET_SIZE = 36  # A-Z and 0-9
NAME_LENGTH = 7
NAME_SPACE = NAME_ALPHABET_SIZE**NAME_LENGTH
_RANGE_BUCKETS = 4096


def draw(seed: int, purpose: str, key: Column | str, modulus: Column | int) -> Column:
    """A uniform integer in [0, modulus) from (seed, purpose, key)."""
    key = F.col(key) if isinstance(key, str) else key
    m = modulus if isinstance(modulus, Column) else F.lit(modulus)
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(purpose), key), m)


def ticker_ranges(valid: DataFrame) -> DataFrame:
    """Each ticker with a valid tick and its [lo, hi) slice of the cumulative count.

    One row per ticker: ordering that small dimension in one task is cheap.
    """
    counts = valid.groupBy("ticker").agg(F.count(F.lit(1)).alias("trades"))
    upto = Window.orderBy("ticker").rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("hi", F.sum("trades").over(upto)).withColumn(
        "lo", F.col("hi") - F.col("trades")
    )


def weighted_tickers(draws: DataFrame, key: str, valid: DataFrame, seed: int, purpose: str = "ticker") -> DataFrame:
    """Add ``ticker`` to each row of ``draws``, drawn by trading activity."""
    ranges = ticker_ranges(valid)
    total = ranges.agg(F.max("hi")).first()[0] or 0
    if total == 0:
        return draws.withColumn("ticker", F.lit(None).cast("string")).limit(0)
    width = max(1, -(-total // _RANGE_BUCKETS))
    per_bucket = ranges.select(
        "ticker", "lo", "hi",
        F.explode(F.sequence(F.floor(F.col("lo") / width).cast("bigint"),
                             F.floor((F.col("hi") - 1) / width).cast("bigint"))).alias("_bucket"),
    )
    drawn = draws.withColumn("_u", draw(seed, purpose, key, total)).withColumn(
        "_bucket", F.floor(F.col("_u") / width).cast("bigint")
    )
    joined = drawn.join(per_bucket, "_bucket").where(
        (F.col("_u") >= F.col("lo")) & (F.col("_u") < F.col("hi"))
    )
    return joined.drop("_bucket", "_u", "lo", "hi")


def sample_tickers_by_activity(spark: SparkSession, valid: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """``n`` accounts (ids 0..n-1), each with a ticker drawn by its number of valid ticks."""
    ids = spark.range(n).select(F.col("id").alias("account_id"))
    return weighted_tickers(ids, "account_id", valid, seed).select("account_id", "ticker")


def _name(x: Column) -> Column:
    return F.lpad(F.conv(x.cast("string"), 10, 36), NAME_LENGTH, "0")


def _multiplier(seed: int) -> int:
    """An odd multiplier not divisible by 3, so ``a * id + b`` permutes Z / 36^7."""
    a = (seed * 2654435761 + 1_048_576) % 2_000_000 + 1_048_576
    while a % 2 == 0 or a % 3 == 0:
        a += 1
    return a


def new_user_names(spark: SparkSession, taken: DataFrame, n: int, seed: int) -> DataFrame:
    """``n`` distinct seven-character names from A-Z0-9, none of them in ``taken``.

    Candidate ``i`` is ``a * i + b`` modulo 36^7 written in base 36, a seeded
    permutation, so candidates never collide with each other.  Enough
    candidates are made to cover every taken name; the first ``n`` survivors
    by candidate number are kept, numbered without a single-task sort.
    """
    n_taken = taken.select("user_name").distinct().count()
    a, b = _multiplier(seed), (seed * 40503 + 12345) % NAME_SPACE
    candidates = spark.range(n + n_taken).select(
        F.col("id").alias("_cand"),
        _name(F.pmod(F.col("id") * F.lit(a) + F.lit(b), F.lit(NAME_SPACE))).alias("user_name"),
    )
    free = candidates.join(taken.select("user_name"), "user_name", "left_anti")
    numbered = number_rows(free, [F.col("_cand").asc()], name="account_id", start=0)
    return numbered.where(F.col("account_id") < n).select("account_id", "user_name")


def generate_accounts(
    spark: SparkSession,
    valid: DataFrame,
    accounts: DataFrame,
    directory: DataFrame,
    n: int = 10_000,
    seed: int = 42,
) -> DataFrame:
    """``n`` fresh strategy accounts on tickers drawn by activity.

    buy is uniform over 0.10..0.40 and sell over 0.05..0.40 in cents, cash
    over the whole dollars 2,000..400,000, bounds included; the position is 0.
    """
    taken = accounts.select("user_name").unionByName(directory.select("user_name"))
    names = new_user_names(spark, taken, n, seed)
    with_ticker = weighted_tickers(names, "account_id", valid, seed)

    def cents(lo: int, count: int, purpose: str) -> Column:
        return ((F.lit(lo) + draw(seed, purpose, "account_id", count)) / 100).cast(MONEY_SQL)

    zero = F.lit(0)
    return with_ticker.select(
        "ticker",
        "user_name",
        cents(10, 31, "buy").alias("buy"),
        (F.lit(2000) + draw(seed, "cash", "account_id", 398_001)).cast(MONEY_SQL).alias("cash"),
        zero.cast("bigint").alias("numb_share"),
        zero.cast(MONEY_SQL).alias("previous_price"),
        zero.cast(MONEY_SQL).alias("profit"),
        cents(5, 36, "sell").alias("sell"),
        zero.cast("bigint").alias("time"),
        zero.cast(MONEY_SQL).alias("total_value"),
    )
