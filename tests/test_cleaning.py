"""Misprints and account repairs on made-up rows."""

import random

from pyspark.sql import functions as F

from tests.helpers import account, accounts, as_set, packed, valid_ticks
from tickfold.operators import cleaning
from tickfold.plans import jobs


def test_misprints_equal_a_walk_over_each_ticker(spark):
    draw = random.Random(4)
    rows = [(packed(10, 0, 0, n), t, 100, draw.choice([10, 10, 10, 11, 100, 1, 60])) for t in ("HOT", "HOT2") for n in range(600)]
    rows += rows[:50] + [(packed(10, 0, 0), "ALONE", 1, 5), (packed(10, 0, 1), "TWO", 1, 5), (packed(10, 0, 2), "TWO", 1, 500)]
    ticks = valid_ticks(spark, rows)
    wrong = set()
    for ticker in {r[1] for r in rows}:
        line = sorted({(r[0], r[3], r[2]) for r in rows if r[1] == ticker})
        for a, b, c in zip(line, line[1:], line[2:]):
            if b[1] >= 5 * max(a[1], c[1]) or 5 * b[1] <= min(a[1], c[1]):
                wrong.add((b[0], ticker, b[2], b[1]))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps the small table in several ranges
    try:
        kept, removed = cleaning.clean_tick_prices(ticks)
        assert wrong and as_set(removed, ["time_new", "ticker", "volume", "price"]) == wrong
        assert kept.count() == sum((r[0], r[1], r[2], r[3]) not in wrong for r in rows)
        assert kept.columns == ticks.columns
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_accounts_are_filled_only_from_an_agreeing_history(spark):
    full = account("AAA", "sure", 0.1, 0.2, 20, 100, 3, 60, 1, 5)
    gap = lambda row, name, *places: (row[0], name, *(None if i in places else v for i, v in enumerate(row[2:], 2)))
    people = accounts(spark, [full, gap(full, "gap", 5, 8), gap(account("AAA", "moved", 0.1, 0.2, 20, 999), "moved", 5), gap(full, "stranger", 5)])
    names = people.columns
    history = spark.createDataFrame(
        [(n, "AAA", d, t, b, *full[2:]) for n in ("sure", "gap", "moved") for d, t, b in (("2026-03-02", 1, 1), ("2026-03-03", 1, 2))],
        "user_name string, ticker string, trade_date string, time_new bigint, batch_id bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in people.schema[2:]),
    ).selectExpr("*", "cast(20 as double) as price", "0L as volume").withColumn("trade_date", F.col("trade_date").cast("date"))
    got = {r["user_name"]: r for r in cleaning.repair_accounts(people, history).collect()}
    assert tuple(got["gap"][n] for n in names[2:]) == full[2:] and got["gap"]["repaired"]
    assert {n for n, r in got.items() if r["repaired"]} == {"gap"} and got["moved"]["previous_price"] is None
    again = cleaning.repair_accounts(cleaning.repair_accounts(people, history).drop("repaired"), history)
    assert as_set(again, names) == {tuple(r[n] for n in names) for r in got.values()}


def test_repair_over_the_stored_tables(spark, sf001):
    stored, repaired = jobs.scan_accounts(spark, sf001), jobs.repair_accounts(spark, sf001)
    assert repaired.count() == stored.count()
