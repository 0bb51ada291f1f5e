"""DuckDB SQL that states what some jobs return, kept beside the jobs' code.

Each ``.sql`` file reads the stored tables as views named after them
(``ticks``, ``accounts``, ...) and computes one job's result with default
parameters.  Tests run them against the same tables and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent

# Query name -> SQL file, relative to the package.
SQL_FILES = {
    "load_tick_files": "operators/load_tick_files.sql",
    "conflate_ticks": "operators/conflate_ticks.sql",
    "scan_accounts": "operators/scan_accounts.sql",
    "registration_outcomes": "operators/registration_outcomes.sql",
    "register_accounts": "operators/register_accounts.sql",
    "directory_after_registration": "operators/directory_after_registration.sql",
    "lookup_tickers": "operators/lookup_tickers.sql",
    "resolve_accounts": "operators/resolve_accounts.sql",
    "duplicate_users": "operators/duplicate_users.sql",
    "stale_accounts": "operators/stale_accounts.sql",
    "directory_gaps": "operators/directory_gaps.sql",
    "reconcile_directory": "operators/reconcile_directory.sql",
    "validate_accounts": "operators/validate_accounts.sql",
    "history_latest": "operators/history_latest.sql",
    "ticker_trade_counts": "operators/ticker_trade_counts.sql",
    "decode_tick_times": "operators/decode_tick_times.sql",
    "join_accounts_ticks": "operators/join_accounts_ticks.sql",
    "project_account_state": "operators/project_account_state.sql",
    "round_prices": "operators/round_prices.sql",
    "account_snapshot": "operators/account_snapshot.sql",
    "one_metric_series": "operators/one_metric_series.sql",
    "ticker_account_load": "operators/ticker_account_load.sql",
    "scan_trade_archives": "sources/scan_trade_archives.sql",
    "drop_short_records": "sources/drop_short_records.sql",
    "project_tick_fields": "sources/project_tick_fields.sql",
    "drop_trailer_rows": "sources/drop_trailer_rows.sql",
    "sort_ticks": "operators/sort_ticks.sql",
    "account_history": "operators/account_history.sql",
}


def sql_for(name: str) -> str:
    return (_HERE / SQL_FILES[name]).read_text()


def all_sql() -> dict[str, str]:
    return {name: sql_for(name) for name in SQL_FILES}
