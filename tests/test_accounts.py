"""Registration, directory upkeep and account checks."""

import datetime as dt

from helpers import account, accounts, as_set, money
from tickfold.operators import accounts as acc

REQ_DDL = (
    "request_seq bigint, requested_at timestamp, user_name string, ticker string, "
    "buy double, sell double, cash_start double"
)


def _requests(spark):
    # Made-up sign-up requests: a resubmission, missing and negative fields, a padded ticker.
    t = dt.datetime(2026, 3, 1, 18, 0)
    rows = [
        (1, t, "USER003", "AAA", 0.25, 0.50, 1000.0),
        (2, t + dt.timedelta(minutes=1), "USER003", "BBB", 0.10, 0.10, 500.0),
        (3, t, "USER004", "AAA", 0.25, 0.50, None),
        (4, t, "USER005", "AAA", None, 0.50, 1000.0),
        (5, t, "USER006", "AAA", -1.0, -1.0, 1000.0),
        (6, t, "OLD", " abc ", 0.2, 0.3, 50.0),
    ]
    return spark.createDataFrame(rows, REQ_DDL)


def test_outcomes(spark):
    out = {r["request_seq"]: r["outcome"] for r in acc.registration_outcomes(_requests(spark)).collect()}
    assert out == {1: "superseded", 2: "applied", 3: "rejected", 4: "rejected", 5: "rejected", 6: "applied"}


def test_register_resets_users_and_keeps_others(spark):
    stored = accounts(spark, [
        account("XYZ", "OLD", "0.1", "0.1", 5, 10, 3, 15, 7, 123),
        account("QQQ", "OLD", "0.1", "0.1", 5, 10, 3, 15, 7, 123),
        account("AAA", "KEEP", "0.2", "0.2", 0, 100),
    ])
    after = {(r["ticker"], r["user_name"]): r for r in acc.register_accounts(stored, _requests(spark)).collect()}
    assert set(after) == {("BBB", "USER003"), (" abc ", "OLD"), ("AAA", "KEEP")}
    u3 = after[("BBB", "USER003")]
    assert (u3["buy"], u3["sell"], u3["cash"], u3["numb_share"], u3["time"]) == (money("0.1"), money("0.1"), money(500), 0, 0)
    twice = acc.register_accounts(acc.register_accounts(stored, _requests(spark)), _requests(spark))
    assert as_set(twice) == as_set(acc.register_accounts(stored, _requests(spark)))


def test_directory_after_registration(spark):
    directory = spark.createDataFrame([("USER003", "AAA"), ("OTHER", "ZZZ")], "user_name string, ticker string")
    out = as_set(acc.directory_after_registration(directory, _requests(spark)))
    assert out == {("USER003", "BBB"), ("OTHER", "ZZZ"), ("OLD", " abc ")}


def test_validate_and_gaps(spark):
    stored = accounts(spark, [
        account("AAA", "A", "0.25", "0.5", 0, 100),
        account("AAA", "B", "-0.25", "0.5", 20, -5, 3, 0, 0, 0),
        account("AAA", "C", "0.25", "0.5", 20, 5, 0, 0, 0, 93000000000000),
    ])
    problems = as_set(acc.validate_accounts(stored), ["user_name", "problem"])
    assert problems == {("B", "negative_cash"), ("B", "basis_mismatch"), ("B", "bad_threshold"), ("B", "no_anchor")}
    directory = spark.createDataFrame([("A", "AAA"), ("B", "BBB"), ("Z", "AAA")], "user_name string, ticker string")
    gaps = as_set(acc.directory_gaps(stored, directory), ["user_name", "issue"])
    assert gaps == {("Z", "no_account"), ("C", "no_directory"), ("B", "ticker_mismatch")}
    stale = as_set(acc.stale_accounts(stored, directory))
    assert stale == {("AAA", "B", "BBB")}
