"""Accounts and the user directory: registration, lookups and consistency checks.

Names and tickers compare exactly (case, blanks, dots and Unicode count).
Registration resets an account: a user keeps one account, on the ticker of
their latest valid sign-up, with fresh cash and no position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfold.functions.money import money
from tickfold.schemas import ACCOUNT_COLUMNS, MONEY_SQL

KEY = ["ticker", "user_name"]


def _non_negative(c: str) -> Column:
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col) & (col >= 0)


def _text_present(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def check_registrations(requests: DataFrame) -> DataFrame:
    """Each sign-up request with ``valid`` and, when invalid, ``reject_reason``."""
    reason = (
        F.when(~_text_present("user_name"), F.lit("missing user name"))
        .when(~_text_present("ticker"), F.lit("missing ticker"))
        .when(~_non_negative("buy"), F.lit("buy missing or negative"))
        .when(~_non_negative("sell"), F.lit("sell missing or negative"))
        .when(~_non_negative("cash_start"), F.lit("starting cash missing or negative"))
    )
    return requests.withColumn("reject_reason", reason).withColumn(
        "valid", F.col("reject_reason").isNull()
    )


def applied_requests(requests: DataFrame) -> DataFrame:
    """Each user's latest valid request by requested_at, then request_seq."""
    checked = check_registrations(requests).where("valid")
    latest = checked.groupBy("user_name").agg(
        F.max_by(F.struct(*[c for c in checked.columns if c not in ("user_name",)]),
                 F.struct("requested_at", "request_seq")).alias("_r")
    )
    return latest.select("user_name", "_r.*").drop("valid", "reject_reason")


def registration_outcomes(requests: DataFrame) -> DataFrame:
    """Every request as 'applied', 'superseded' or 'rejected'."""
    checked = check_registrations(requests)
    applied = applied_requests(requests).select("request_seq", F.lit(True).alias("_applied"))
    joined = checked.join(applied, "request_seq", "left")
    outcome = (
        F.when(~F.col("valid"), F.lit("rejected"))
        .when(F.coalesce(F.col("_applied"), F.lit(False)), F.lit("applied"))
        .otherwise(F.lit("superseded"))
    )
    return joined.select("request_seq", "user_name", outcome.alias("outcome"))


def registration_rejects(requests: DataFrame) -> DataFrame:
    """Rejected requests as typed, with the reason."""
    return check_registrations(requests).where(~F.col("valid")).drop("valid")


def fresh_accounts(applied: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Zeroed accounts for applied requests: given thresholds and cash, no position.

    Columns named in ``keep`` are carried along after the ten account columns.
    """
    zero_money = F.lit(0).cast(MONEY_SQL)
    zero = F.lit(0).cast("bigint")
    return applied.select(
        "ticker",
        "user_name",
        money("buy").alias("buy"),
        money("cash_start").alias("cash"),
        zero.alias("numb_share"),
        zero_money.alias("previous_price"),
        zero_money.alias("profit"),
        money("sell").alias("sell"),
        zero.alias("time"),
        zero_money.alias("total_value"),
        *keep,
    )


def register_accounts(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """The account table after applying sign-ups: applied users reset, others kept.

    Applying the same requests again gives the same table.
    """
    applied = applied_requests(requests)
    kept = accounts.join(applied.select("user_name"), "user_name", "left_anti")
    return kept.select(*ACCOUNT_COLUMNS).unionByName(fresh_accounts(applied))


def directory_after_registration(directory: DataFrame, requests: DataFrame) -> DataFrame:
    """The directory with each applied user's row set to the request's ticker."""
    applied = applied_requests(requests).select("user_name", "ticker")
    kept = directory.join(applied.select("user_name"), "user_name", "left_anti")
    return kept.select("user_name", "ticker").unionByName(applied)


def only_users(rows: DataFrame, users: DataFrame | None) -> DataFrame:
    """The rows of the given users (a table with ``user_name``); all rows if none are given."""
    return rows if users is None else rows.join(users.select("user_name"), "user_name", "left_semi")


def lookup_tickers(accounts: DataFrame, directory: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Every distinct account user with their directory ticker, null when absent."""
    users = only_users(accounts.select("user_name"), users).distinct()
    return users.join(directory.select("user_name", "ticker"), "user_name", "left")


def resolve_accounts(accounts: DataFrame, directory: DataFrame) -> DataFrame:
    """From each directory row to the account on exactly that (ticker, user_name)."""
    return directory.select(*KEY).join(accounts, KEY, "inner").select(*ACCOUNT_COLUMNS)


def directory_gaps(accounts: DataFrame, directory: DataFrame) -> DataFrame:
    """Users whose directory entry and account rows disagree, one row per problem."""
    users = accounts.select("user_name").distinct()
    no_account = directory.join(users, "user_name", "left_anti").select(
        "user_name", "ticker", F.lit("no_account").alias("issue")
    )
    no_directory = users.join(directory, "user_name", "left_anti").select(
        "user_name", F.lit(None).cast("string").alias("ticker"), F.lit("no_directory").alias("issue")
    )
    mismatch = (
        directory.join(users, "user_name", "left_semi")
        .join(accounts.select(*KEY), KEY, "left_anti")
        .select("user_name", "ticker", F.lit("ticker_mismatch").alias("issue"))
    )
    return no_account.unionByName(no_directory).unionByName(mismatch)


def stale_accounts(accounts: DataFrame, directory: DataFrame) -> DataFrame:
    """Account rows on a ticker other than the user's directory ticker."""
    d = directory.select("user_name", F.col("ticker").alias("directory_ticker"))
    return (
        accounts.select(*KEY)
        .join(d, "user_name")
        .where(F.col("ticker") != F.col("directory_ticker"))
        .select("ticker", "user_name", "directory_ticker")
    )


def reconcile_directory(accounts: DataFrame, directory: DataFrame) -> DataFrame:
    """What makes accounts and directory agree again, one row per user of either.

    The account on the directory's ticker stays and the user's others go; without one,
    the directory takes the ticker of an only account.  ``ticker`` is the directory's
    afterwards.  Other users are ``unresolved``, as nothing tells which account is current.
    """
    held = accounts.groupBy("user_name").agg(F.sort_array(F.collect_list("ticker")).alias("_held"))
    both = directory.select("user_name", "ticker").join(held, "user_name", "full")
    has = F.coalesce(F.array_contains("_held", F.col("ticker")), F.lit(False))
    moves = ~has & (F.coalesce(F.size("_held"), F.lit(0)) == 1)
    none = F.array().cast("array<string>")
    removed = F.when(has, F.array_remove("_held", F.col("ticker"))).otherwise(none)
    return both.select(
        "user_name",
        F.when(moves, F.get("_held", F.lit(0))).otherwise(F.col("ticker")).alias("ticker"),
        F.when(moves | (F.size(removed) > 0), "repaired").when(has, "unchanged").otherwise("unresolved").alias("outcome"),
        removed.alias("removed_tickers"),
    )


def apply_reconciliation(accounts: DataFrame, directory: DataFrame, repairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accounts and directory after ``repairs``, the result of ``reconcile_directory``."""
    removed = repairs.select("user_name", F.explode("removed_tickers").alias("ticker"))
    repaired = repairs.where(F.col("outcome") == "repaired").select("user_name", "ticker")
    kept = directory.select("user_name", "ticker").join(repaired, "user_name", "left_anti")
    return accounts.join(removed, KEY, "left_anti").select(*accounts.columns), kept.unionByName(repaired)


def duplicate_users(accounts: DataFrame) -> DataFrame:
    """Users holding more than one account row, with their tickers sorted.

    A user's rows are few (one per ticker signed up on), so collecting a
    user's tickers is bounded.
    """
    grouped = accounts.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_list("ticker")).alias("tickers")
    )
    return grouped.where(F.col("rows") > 1)


def validate_accounts(accounts: DataFrame) -> DataFrame:
    """One row per account row and broken rule; tests on nulls do not fire."""
    c = F.col
    non_key = [x for x in ACCOUNT_COLUMNS if x not in KEY]
    rules = [
        ("null_value", F.greatest(*[c(x).isNull() for x in non_key])),
        ("negative_cash", c("cash") < 0),
        ("negative_shares", c("numb_share") < 0),
        ("basis_mismatch", (c("numb_share") == 0) != (c("total_value") == 0)),
        ("bad_threshold", (c("buy") < 0) | (c("sell") < 0)),
        ("no_anchor", (c("previous_price") == 0) != (c("time") == 0)),
    ]
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    found = F.filter(flags, lambda x: x.isNotNull())
    return accounts.select(*KEY, F.explode(found).alias("problem"))
