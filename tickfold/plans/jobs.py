"""Jobs over a folder of stored tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds ``ticks``, ``taq_lines``, ``tick_messages``, ``accounts``,
``directory``, ``registrations`` and ``graph_points`` as ``<name>.parquet``.
Parameters have the defaults the live system uses: 8-second windows and
prices compared in cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickfold.operators import accounts as acc_ops
from tickfold.operators import backtest as bt
from tickfold.operators import batch as step_ops
from tickfold.operators import cleaning
from tickfold.operators import generate as gen
from tickfold.operators import judging
from tickfold.operators import profiling as prof
from tickfold.operators import reports as rep
from tickfold.operators import ticks as tick_ops
from tickfold.plans import writers
from tickfold.session import work_path
from tickfold.sources import archives as arch
from tickfold.sources import messages as msg
from tickfold.sources import tables
from tickfold.sources import tick_files

INTERVAL = 8.0
PRICE_SCALE = 2


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return tick_ops.valid_ticks(tables.ticks(spark, root))


def _accounts(spark: SparkSession, root: str) -> DataFrame:
    return tables.scan_accounts(spark, root)


# Ticks ------------------------------------------------------------------------------------


def load_tick_files(spark: SparkSession, root: str) -> DataFrame:
    return tick_files.load_tick_files(tables.ticks(spark, root))[0]


def round_prices(spark: SparkSession, root: str, price_scale: int = PRICE_SCALE) -> DataFrame:
    return tick_ops.round_prices(_valid(spark, root), price_scale)


def decode_tick_times(spark: SparkSession, root: str) -> DataFrame:
    return tick_ops.decode_tick_times(tables.ticks(spark, root))


def sort_ticks(spark: SparkSession, root: str) -> DataFrame:
    return tick_ops.sort_ticks(tables.ticks(spark, root))


def write_tick_csv(spark: SparkSession, root: str) -> DataFrame:
    return tick_files.tick_csv_lines(tables.ticks(spark, root))


def one_tick_per_ticker(spark: SparkSession, root: str, price_scale: int = PRICE_SCALE) -> DataFrame:
    return tick_ops.one_tick_per_ticker(_valid(spark, root), price_scale)


def last_tick_per_ticker(spark: SparkSession, root: str, price_scale: int = PRICE_SCALE) -> DataFrame:
    return tick_ops.one_tick_per_ticker(_valid(spark, root), price_scale, last=True)


def conflate_ticks(
    spark: SparkSession, root: str, interval_seconds: float = INTERVAL, price_scale: int = PRICE_SCALE
) -> DataFrame:
    return tick_ops.conflate_ticks(_valid(spark, root), interval_seconds, price_scale)


def clean_tick_prices(spark: SparkSession, root: str) -> DataFrame:
    """Valid ticks without misprints; the removed ones are stored under the work folder."""
    kept, removed = cleaning.clean_tick_prices(_valid(spark, root))
    removed.write.parquet(work_path(spark, "misprints"))
    return kept


def ticker_trade_counts(spark: SparkSession, root: str) -> DataFrame:
    return tick_ops.ticker_trade_counts(_valid(spark, root))


# Archives ---------------------------------------------------------------------------------


def scan_trade_archives(spark: SparkSession, root: str) -> DataFrame:
    return arch.scan_trade_archives(tables.taq_lines(spark, root))


def drop_short_records(spark: SparkSession, root: str) -> DataFrame:
    return arch.drop_short_records(arch.scan_trade_archives(tables.taq_lines(spark, root)))


def project_tick_fields(spark: SparkSession, root: str) -> DataFrame:
    return arch.project_tick_fields(arch.scan_trade_archives(tables.taq_lines(spark, root)))


def drop_trailer_rows(spark: SparkSession, root: str, trailer_rows: int = 2) -> DataFrame:
    return arch.drop_trailer_rows(tables.taq_lines(spark, root), trailer_rows)


def cast_ticks(spark: SparkSession, root: str) -> DataFrame:
    projected = arch.project_tick_fields(arch.scan_trade_archives(tables.taq_lines(spark, root)))
    return arch.cast_ticks(projected).select(
        "file_name", "line_no", "time_new", "ticker", "volume", "price", "reject_reason"
    )


def ingest_trade_archives(spark: SparkSession, root: str) -> DataFrame:
    return arch.ingest_trade_archives(tables.taq_lines(spark, root))


# Messages ---------------------------------------------------------------------------------


def decode_tick_messages(spark: SparkSession, root: str, price_scale: int = PRICE_SCALE) -> DataFrame:
    return msg.decode_tick_messages(tables.tick_messages(spark, root), price_scale)


def message_rejects(spark: SparkSession, root: str, price_scale: int = PRICE_SCALE) -> DataFrame:
    return msg.message_rejects(tables.tick_messages(spark, root), price_scale)


def export_tick_arrays(spark: SparkSession, root: str) -> DataFrame:
    return msg.export_tick_arrays(_valid(spark, root))


def export_tick_envelopes(spark: SparkSession, root: str) -> DataFrame:
    return msg.export_tick_envelopes(_valid(spark, root))


def tick_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    return prof.tick_reject_counts(
        tables.ticks(spark, root), tables.taq_lines(spark, root), tables.tick_messages(spark, root)
    )


def late_ticks(spark: SparkSession, root: str, min_lateness_seconds: float = 1.0) -> DataFrame:
    return prof.late_ticks(tables.tick_messages(spark, root), min_lateness_seconds)


def batch_load_profile(spark: SparkSession, root: str, interval_seconds: float = INTERVAL) -> DataFrame:
    return prof.batch_load_profile(tables.tick_messages(spark, root), _accounts(spark, root), interval_seconds)


# One batch --------------------------------------------------------------------------------


def _batch(spark: SparkSession, root: str, price_scale: int) -> dict[str, DataFrame]:
    return step_ops.batch_frames(_accounts(spark, root), _valid(spark, root), price_scale)


def join_accounts_ticks(spark: SparkSession, root: str, price_scale: int = PRICE_SCALE) -> DataFrame:
    return _batch(spark, root, price_scale)["joined"].select(*step_ops.JOINED_COLUMNS)


def mask_quiet_volume(spark: SparkSession, root: str, price_scale: int = PRICE_SCALE) -> DataFrame:
    return _batch(spark, root, price_scale)["masked"].select(*step_ops.JOINED_COLUMNS)


def route_idle(spark: SparkSession, root: str, price_scale: int = PRICE_SCALE) -> DataFrame:
    return _batch(spark, root, price_scale)["idle"].select(*step_ops.JOINED_COLUMNS)


def route_active(spark: SparkSession, root: str, price_scale: int = PRICE_SCALE) -> DataFrame:
    return _batch(spark, root, price_scale)["active"].select(*step_ops.JOINED_COLUMNS)


def trade_signals(spark: SparkSession, root: str, price_scale: int = PRICE_SCALE) -> DataFrame:
    return step_ops.trade_signals(_batch(spark, root, price_scale)["joined"])


def project_account_state(spark: SparkSession, root: str, price_scale: int = PRICE_SCALE) -> DataFrame:
    return _batch(spark, root, price_scale)["updated"]


def unchanged_accounts(spark: SparkSession, root: str, price_scale: int = PRICE_SCALE) -> DataFrame:
    return _batch(spark, root, price_scale)["unchanged"]


def strategy_step(spark: SparkSession, root: str, price_scale: int = PRICE_SCALE) -> DataFrame:
    ticks = tick_ops.one_tick_per_ticker(_valid(spark, root), price_scale)
    merged, _history = step_ops.strategy_step(_accounts(spark, root), ticks)
    return merged


# Backtests --------------------------------------------------------------------------------


def strategy_backtest(
    spark: SparkSession, root: str, interval_seconds: float = INTERVAL, price_scale: int = PRICE_SCALE
) -> DataFrame:
    return bt.strategy_backtest(_accounts(spark, root), _valid(spark, root), interval_seconds, price_scale)


def backtest_trade_log(spark: SparkSession, root: str) -> DataFrame:
    return bt.backtest_trade_log(_accounts(spark, root), _valid(spark, root), INTERVAL, PRICE_SCALE)


def backtest_history(spark: SparkSession, root: str) -> DataFrame:
    return bt.backtest_history(_accounts(spark, root), _valid(spark, root), INTERVAL, PRICE_SCALE)


def backtest_summary(spark: SparkSession, root: str) -> DataFrame:
    return bt.backtest_summary(_accounts(spark, root), _valid(spark, root), INTERVAL, PRICE_SCALE)


def backtest_daily_state(spark: SparkSession, root: str) -> DataFrame:
    return bt.backtest_daily_state(_accounts(spark, root), _valid(spark, root), INTERVAL, PRICE_SCALE)


def account_value_at_close(spark: SparkSession, root: str) -> DataFrame:
    return bt.account_value_at_close(_accounts(spark, root), _valid(spark, root), INTERVAL, PRICE_SCALE)


def ticker_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return bt.ticker_leaderboard(_accounts(spark, root), _valid(spark, root), INTERVAL, PRICE_SCALE)


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    return bt.threshold_sweep(_valid(spark, root), INTERVAL, PRICE_SCALE)


def round_trips(spark: SparkSession, root: str) -> DataFrame:
    return judging.round_trips(_accounts(spark, root), _valid(spark, root), INTERVAL, PRICE_SCALE)


def strategy_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return judging.strategy_scorecard(_accounts(spark, root), _valid(spark, root), INTERVAL, PRICE_SCALE)


def fill_capacity(spark: SparkSession, root: str) -> DataFrame:
    return judging.fill_capacity(_accounts(spark, root), _valid(spark, root), INTERVAL, PRICE_SCALE)


def entry_day_risk(spark: SparkSession, root: str) -> DataFrame:
    return judging.entry_day_risk(_accounts(spark, root), _valid(spark, root), INTERVAL, PRICE_SCALE)


def strategy_backtest_passes(spark: SparkSession, root: str) -> DataFrame:
    """Account states after every five trading days, saved under a new work folder."""
    work = work_path(spark, "backtest-passes")
    return writers.run_backtest_passes(spark, work, _accounts(spark, root), _valid(spark, root), INTERVAL, PRICE_SCALE)


def walk_forward_thresholds(spark: SparkSession, root: str) -> DataFrame:
    return judging.walk_forward_thresholds(_valid(spark, root), INTERVAL, PRICE_SCALE)


def ticker_account_load(spark: SparkSession, root: str) -> DataFrame:
    valid = _valid(spark, root)
    windows = tick_ops.conflate_ticks(valid, INTERVAL, PRICE_SCALE)
    return prof.ticker_account_load(_accounts(spark, root), windows, valid)


def message_backtest(spark: SparkSession, root: str) -> DataFrame:
    decoded = msg.decode_tick_messages(tables.tick_messages(spark, root), PRICE_SCALE)
    ticks = decoded.select("trade_date", "ts", "time_new", "ticker", "volume", "price")
    return bt.strategy_backtest(_accounts(spark, root), ticks, INTERVAL, PRICE_SCALE)


def archive_backtest(spark: SparkSession, root: str) -> DataFrame:
    ticks = arch.archive_ticks(tables.taq_lines(spark, root)).select(
        "trade_date", "ts", "time_new", "ticker", "volume", "price"
    )
    return bt.strategy_backtest(_accounts(spark, root), ticks, INTERVAL, PRICE_SCALE)


def generated_load_backtest(spark: SparkSession, root: str, n: int = 10_000, seed: int = 42) -> DataFrame:
    """Backtest ``n`` freshly generated accounts over the whole tick history."""
    valid = _valid(spark, root)
    fresh = gen.generate_accounts(
        spark, valid, _accounts(spark, root), tables.directory(spark, root), n, seed
    )
    return bt.strategy_backtest(fresh, valid, INTERVAL, PRICE_SCALE)


# Accounts ---------------------------------------------------------------------------------


def scan_accounts(spark: SparkSession, root: str) -> DataFrame:
    return _accounts(spark, root)


def register_accounts(spark: SparkSession, root: str) -> DataFrame:
    return acc_ops.register_accounts(_accounts(spark, root), tables.registrations(spark, root))


def registration_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return acc_ops.registration_outcomes(tables.registrations(spark, root))


def directory_after_registration(spark: SparkSession, root: str) -> DataFrame:
    return acc_ops.directory_after_registration(tables.directory(spark, root), tables.registrations(spark, root))


def generate_accounts(spark: SparkSession, root: str, n: int = 10_000, seed: int = 42) -> DataFrame:
    return gen.generate_accounts(
        spark, _valid(spark, root), _accounts(spark, root), tables.directory(spark, root), n, seed
    )


def sample_tickers_by_activity(spark: SparkSession, root: str, n: int = 10_000, seed: int = 42) -> DataFrame:
    return gen.sample_tickers_by_activity(spark, _valid(spark, root), n, seed)


def lookup_tickers(spark: SparkSession, root: str) -> DataFrame:
    return acc_ops.lookup_tickers(_accounts(spark, root), tables.directory(spark, root))


def resolve_accounts(spark: SparkSession, root: str) -> DataFrame:
    return acc_ops.resolve_accounts(_accounts(spark, root), tables.directory(spark, root))


def directory_gaps(spark: SparkSession, root: str) -> DataFrame:
    return acc_ops.directory_gaps(_accounts(spark, root), tables.directory(spark, root))


def stale_accounts(spark: SparkSession, root: str) -> DataFrame:
    return acc_ops.stale_accounts(_accounts(spark, root), tables.directory(spark, root))


def reconcile_directory(spark: SparkSession, root: str) -> DataFrame:
    """The repairs; the repaired accounts and directory are stored under a new work folder."""
    work = work_path(spark, "reconciled")
    return writers.write_reconciliation(_accounts(spark, root), tables.directory(spark, root), work)


def duplicate_users(spark: SparkSession, root: str) -> DataFrame:
    return acc_ops.duplicate_users(_accounts(spark, root))


def repair_accounts(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.repair_accounts(_accounts(spark, root), tables.graph_points(spark, root))


def validate_accounts(spark: SparkSession, root: str) -> DataFrame:
    return acc_ops.validate_accounts(_accounts(spark, root))


# Reports ----------------------------------------------------------------------------------


def account_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return rep.account_snapshot(_accounts(spark, root), tables.directory(spark, root))


def history_latest(spark: SparkSession, root: str) -> DataFrame:
    return rep.history_latest(tables.graph_points(spark, root))


def history_by_batch(spark: SparkSession, root: str) -> DataFrame:
    return rep.history_by_batch(tables.graph_points(spark, root))


def account_history(spark: SparkSession, root: str) -> DataFrame:
    return rep.account_history(tables.graph_points(spark, root))


def all_metric_series(spark: SparkSession, root: str) -> DataFrame:
    return rep.all_metric_series(tables.graph_points(spark, root))


def one_metric_series(spark: SparkSession, root: str, metric: str = "profit") -> DataFrame:
    return rep.one_metric_series(tables.graph_points(spark, root), metric)


def user_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard of everyone who sent a sign-up request."""
    users = tables.registrations(spark, root).where("user_name != ''")
    return rep.user_dashboard(users, tables.directory(spark, root), _accounts(spark, root), tables.graph_points(spark, root))


__all__ = [name for name, value in list(globals().items()) if callable(value) and not name.startswith("_") and value.__module__ == __name__]
