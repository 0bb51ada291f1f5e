"""Retry counts of stored history, and batch numbers of the live history."""

import datetime as dt

from tickfold.operators.reports import history_by_batch


def test_rows_of_each_batch_are_new_rewritten_or_repeated(spark):
    day = dt.date(2026, 3, 2)
    # user, time, batch: the first point is written again by batch 2 and twice by batch 3.
    rows = [("a", day, 1, 1), ("a", day, 2, 1), ("a", day, 1, 2), ("a", day, 1, 3), ("a", day, 1, 3), ("b", day, 1, 3)]
    points = spark.createDataFrame(rows, "user_name string, trade_date date, time_new bigint, batch_id bigint")
    got = {tuple(r) for r in history_by_batch(points).collect()}
    assert got == {(1, 2, 2, 0, 0, 0), (2, 1, 0, 1, 0, 1), (3, 3, 1, 1, 1, 2)}
