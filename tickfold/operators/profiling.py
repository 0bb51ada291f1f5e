"""Data quality and load profiles: rejects per source, late ticks, batch and ticker load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickfold.operators.ticks import check_ticks, window_start
from tickfold.sources.archives import checked_archive_lines
from tickfold.sources.messages import check_messages


def _counts(source: str, checked: DataFrame, valid) -> DataFrame:
    return checked.agg(
        F.lit(source).alias("source"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(valid, F.lit(1))).alias("accepted"),
    ).withColumn("rejected", F.col("rows") - F.col("accepted"))


def tick_reject_counts(ticks: DataFrame, taq_lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Rows, accepted and rejected per tick source."""
    t = _counts("ticks", check_ticks(ticks), F.col("reject_reason").isNull())
    a = _counts(
        "taq_lines",
        checked_archive_lines(taq_lines),
        F.col("reject_reason").isNull() & F.col("trade_date").isNotNull(),
    )
    m = _counts("tick_messages", check_messages(messages, 2), F.col("reject_reason").isNull())
    return t.unionByName(a).unionByName(m)


def late_ticks(
    messages: DataFrame,
    min_lateness_seconds: float = 1.0,
    price_scale: int = 2,
    offsets_per_block: int = 100_000,
) -> DataFrame:
    """Valid ticks whose ts lies behind an earlier valid tick of the same topic partition.

    Lateness is the latest ts among earlier valid ticks of the partition (by
    offset) minus the tick's own ts; rows with lateness >= the threshold.

    The running maximum is split so that no task holds a whole topic
    partition: offsets fall into blocks of ``offsets_per_block``; a window
    inside each block gives the maximum so far within it, and a window over
    the small table of block maxima gives the maximum of all earlier blocks.
    """
    decoded = check_messages(messages, price_scale).where(F.col("reject_reason").isNull())
    keyed = decoded.withColumn("_us", F.unix_micros("ts")).withColumn(
        "_block", F.floor(F.col("msg_offset") / F.lit(offsets_per_block)).cast("bigint")
    )
    within = Window.partitionBy("msg_partition", "_block").orderBy("msg_offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    keyed = keyed.withColumn("_in_block", F.max("_us").over(within))
    blocks = keyed.groupBy("msg_partition", "_block").agg(F.max("_us").alias("_block_max"))
    earlier = Window.partitionBy("msg_partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.max("_block_max").over(earlier)).select(
        "msg_partition", "_block", "_before"
    )
    seen = F.greatest(F.col("_in_block"), F.col("_before"))
    joined = keyed.join(blocks, ["msg_partition", "_block"])
    lateness = seen - F.col("_us")
    threshold = int(round(min_lateness_seconds * 1_000_000))
    return joined.where(lateness >= threshold).select(
        "msg_offset", "msg_partition", "ticker", "ts", "msg_ts", lateness.alias("lateness_us")
    )


def batch_load_profile(
    messages: DataFrame, accounts: DataFrame, interval_seconds: float = 8.0, price_scale: int = 2
) -> DataFrame:
    """Per arrival batch: messages, valid ticks, distinct tickers and accounts touched."""
    checked = check_messages(messages, price_scale).withColumn(
        "batch_start", window_start("msg_ts", interval_seconds)
    )
    per_batch = checked.groupBy("batch_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("reject_reason").isNull(), F.lit(1))).alias("valid_ticks"),
    )
    batch_tickers = (
        checked.where(F.col("reject_reason").isNull()).select("batch_start", "ticker").distinct()
    )
    per_ticker_accounts = accounts.groupBy("ticker").agg(F.count(F.lit(1)).alias("_accounts"))
    touched = (
        batch_tickers.join(per_ticker_accounts, "ticker", "left")
        .groupBy("batch_start")
        .agg(
            F.count(F.lit(1)).alias("tickers"),
            F.coalesce(F.sum("_accounts"), F.lit(0)).cast("bigint").alias("accounts"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return per_batch.join(touched, "batch_start", "left").select(
        "batch_start",
        "messages",
        "valid_ticks",
        F.coalesce("tickers", zero).alias("tickers"),
        F.coalesce("accounts", zero).alias("accounts"),
    )


def ticker_account_load(accounts: DataFrame, windows: DataFrame, valid: DataFrame | None = None) -> DataFrame:
    """Accounts, windows and strategy steps per ticker, and each ticker's share of steps.

    ``windows`` are conflated ticks (one row per ticker and window); tickers
    of ``valid`` ticks whose prices all round to 0 appear with 0 windows.
    """
    acc = accounts.groupBy("ticker").agg(F.count(F.lit(1)).alias("accounts"))
    win = windows.groupBy("ticker").agg(F.count(F.lit(1)).alias("windows"))
    if valid is not None:
        traded = valid.select("ticker").distinct()
        win = win.join(traded, "ticker", "full")
    zero = F.lit(0).cast("bigint")
    load = acc.join(win, "ticker", "full").select(
        "ticker",
        F.coalesce("accounts", zero).alias("accounts"),
        F.coalesce("windows", zero).alias("windows"),
    ).withColumn("steps", F.col("accounts") * F.col("windows"))
    total = load.agg(F.sum("steps")).scalar()
    share = F.when(total > 0, F.col("steps") / total).otherwise(F.lit(0.0))
    return load.withColumn("steps_share", share.cast("double"))
