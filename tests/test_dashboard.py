"""The dashboard of a set of users, on made-up rows."""

import datetime as dt
from decimal import Decimal

from tickfold.operators import reports
from tickfold.schemas import METRICS
from tickfold.sources import tables

DAY = dt.date(2026, 3, 2)


def _points(spark, *rows):
    """(user, time_new, price, batch_id) as stored history."""
    schema = (
        "user_name string, trade_date date, time_new bigint, ticker string, buy double, cash double, numb_share bigint, "
        "previous_price double, profit double, sell double, time bigint, total_value double, volume bigint, price double, batch_id bigint"
    )
    full = [(u, DAY, t, "AAA", 1.0, 50.0, 2, 9.0, 1.5, 1.0, 0, 18.0, 0, p, b) for u, t, p, b in rows]
    return spark.createDataFrame(full, schema)


def test_each_user_has_one_row_whoever_else_is_asked_for(spark, sf001):
    accounts = spark.createDataFrame(
        [("AAA", "ann", *map(Decimal, ("1", "50.125")), 2, Decimal(9), Decimal("1.5"), Decimal(1), 93000000000000, Decimal(18))],
        tables.scan_accounts(spark, sf001).schema,
    )
    directory = spark.createDataFrame([("ann", "AAA"), ("bob", "BBB")], "user_name string, ticker string")
    points = _points(spark, ("ann", 2, 10.0, 1), ("ann", 1, 11.0, 1), ("ann", 2, 12.0, 2), ("Ann", 1, 1.0, 1), ("gone", 5, 3.0, 1))

    def shown(*names):
        users = spark.createDataFrame([(n,) for n in names], "user_name string")
        return {r.user_name: r for r in reports.user_dashboard(users, directory, accounts, points).collect()}

    found = shown("ann", "bob", "gone", "nobody", "ann")
    assert set(found) == {"ann", "bob", "gone", "nobody"}
    ann = found["ann"]
    assert (ann.ticker, ann.cash, ann.total_value) == ("AAA", "50.12", "18.0000")
    assert [(p.time_new, p.price) for p in ann.history] == [(1, Decimal(11)), (2, Decimal(12))]
    assert (found["bob"].ticker, found["bob"].cash, found["bob"].history) == ("BBB", None, [])
    assert found["gone"].ticker is None and len(found["gone"].history) == 1
    assert found["nobody"].history == []
    assert shown("ann")["ann"] == ann


def test_series_and_history_of_some_users_are_those_rows_of_all(spark, sf001):
    points = tables.graph_points(spark, sf001)
    users = points.select("user_name").distinct().orderBy("user_name").limit(3)
    names = [r.user_name for r in users.collect()]
    for report in (reports.account_history, reports.all_metric_series, reports.one_metric_series):
        some = sorted(map(str, report(points, users=users).collect()))
        everyone = report(points)
        assert some == sorted(map(str, everyone.where(everyone.user_name.isin(names)).collect()))
    assert reports.all_metric_series(points).count() == reports.history_latest(points).count() * len(METRICS)
