"""Tick message decoding, rejects and export round trips."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tickfold.operators.ticks import valid_ticks
from tickfold.sources import messages as msg
from tickfold.sources import tables

TS = dt.datetime(2026, 3, 2, 9, 30, 5)

# Made-up topic records: good ones in both forms, and every kind of bad body.
RECORDS = [
    (0, '[93000123456789, "AAA", 100, 20.125]', True),
    (1, '{"17":["93000123456789","AAA","100","20.125"]}', True),
    (2, '[93000123456789,"A\\u00e9 B",0,"20.10"]', True),
    (3, 'oops', False),
    (4, '', False),
    (5, None, False),
    (6, '[93000123456789,"AAA",100]', False),
    (7, '[93000123456789,"AAA",100,"NaN"]', False),
    (8, '[93000123456789,"AAA",100,20.125] ' + "#" * 2000, False),
    (9, '[93000123456789,5,100,20.1]', False),
    (10, '[93000123456789,"AAA","many",20.1]', False),
    (11, '[93000123456789,"AAA",-5,20.1]', False),
    (12, '[93000123456789,"AAA",100,0.004]', False),
    (13, '{"1":[93000123456789,"AAA",100,20.1],"2":[93000123456789,"AAA",100,20.1]}', False),
    (14, '[250000000000000,"AAA",100,20.1]', False),
    (15, '[93000123456789,"",100,20.1]', False),
    (16, '[9.3e13,"AAA",100,20.1]', False),
    (17, '[93000123456789,"AAA",100,20.1]\u0085', False),
    (18, '[93000123456789,"AAA","100\\n",20.1]', False),
    (19, '[93000123456789,"AAA",100,"007.5"]', False),
    (20, '[93000123456789,"AAA",100,20.125000000000004]', True),
    (21, '[93000123456789,"AAA",100,20.1250000000000000000000000000001]', True),
    (22, '["' + "x" * 1_000_000 + '","AAA",100,20.1]', False),
    (23, '["093000123456789","AAA",100,20.1]', False),
    (24, '[93000123456789,"AAA","007",20.1]', False),
    (25, '[93000123456789,"AAA",100,0.0000000000000000000020125e22]', True),
]


def _frame(spark):
    rows = [(o, 0, None, v, TS) for o, v, _ in RECORDS]
    return spark.createDataFrame(rows, "msg_offset bigint, msg_partition int, msg_key string, value string, msg_ts timestamp")


def test_decode_and_rejects_partition_every_message(spark):
    m = _frame(spark)
    good = {r["msg_offset"]: r for r in msg.decode_tick_messages(m).collect()}
    bad = {r["msg_offset"]: r for r in msg.message_rejects(m).collect()}
    assert set(good) == {o for o, _, ok in RECORDS if ok}
    assert set(bad) == {o for o, _, ok in RECORDS if not ok}
    assert all(r["reject_reason"] for r in bad.values())
    assert bad[8]["value"] == RECORDS[8][1]
    g0 = good[0]
    assert (g0["time_new"], g0["ticker"], g0["volume"], str(g0["price"])) == (93000123456789, "AAA", 100, "20.1200")
    assert g0["ts"] == dt.datetime(2026, 3, 2, 9, 30, 0, 123456)
    assert g0["trade_date"] == dt.date(2026, 3, 2)
    assert good[1]["price"] == good[25]["price"] == g0["price"]
    assert good[2]["ticker"] == "Aé B"
    assert str(good[20]["price"]) == str(good[21]["price"]) == "20.1300"  # above the tie, by however little
    assert bad[22]["value"] == RECORDS[22][1]


def test_exported_ticker_keeps_any_character(spark):
    row = (dt.date(2026, 3, 2), 93000000000000, "A\u2028B", 1, 20.0)
    ticks = spark.createDataFrame([row], "trade_date date, time_new bigint, ticker string, volume bigint, price double")
    value = msg.export_tick_arrays(ticks.withColumn("price", F.col("price").cast("decimal(18,4)"))).first()["value"]
    assert json.loads(value)[1] == "A\u2028B"


def test_export_arrays_round_trip(spark, sf001):
    valid = valid_ticks(tables.ticks(spark, sf001))
    exported = msg.export_tick_arrays(valid)
    as_messages = exported.select(
        F.monotonically_increasing_id().alias("msg_offset"), F.lit(0).alias("msg_partition"),
        F.col("msg_key"), F.col("value"), F.to_timestamp(F.col("trade_date")).alias("msg_ts"),
    )
    decoded = msg.decode_tick_messages(as_messages, price_scale=4)
    cols = ["time_new", "ticker", "volume", "price"]
    assert sorted(map(tuple, decoded.select(*cols).collect())) == sorted(map(tuple, valid.select(*cols).collect()))
    assert msg.message_rejects(as_messages, 4).count() == 0


def test_export_envelopes_number_rows_per_day(spark, sf001):
    valid = valid_ticks(tables.ticks(spark, sf001))
    env = msg.export_tick_envelopes(valid)
    per_day = env.groupBy("trade_date").agg(F.min("row_num").alias("lo"), F.max("row_num").alias("hi"), F.count("*").alias("n"))
    for r in per_day.collect():
        assert r["lo"] == 0 and r["hi"] == r["n"] - 1
    first = env.where("row_num = 0").first()
    assert first["value"].startswith('{"0":["')
    assert env.count() == valid.count()
