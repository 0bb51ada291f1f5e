"""Load and quality profiles checked against brute-force versions."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tickfold.operators import profiling as prof
from tickfold.sources import messages as msg
from tickfold.sources import tables


def test_late_ticks_blocks_equal_whole_partition_scan(spark, sf001):
    m = tables.tick_messages(spark, sf001)
    decoded = msg.decode_tick_messages(m).join(m.select("msg_offset", "msg_partition"), "msg_offset")
    earlier = Window.partitionBy("msg_partition").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    brute = (
        decoded.withColumn("late", F.max(F.unix_micros("ts")).over(earlier) - F.unix_micros("ts"))
        .where("late >= 1000000")
        .select("msg_offset", "late")
    )
    want = {tuple(r) for r in brute.collect()}
    assert want
    for block in (100_000, 13, 2):
        got = {(r["msg_offset"], r["lateness_us"]) for r in prof.late_ticks(m, offsets_per_block=block).collect()}
        assert got == want, block


def test_reject_counts_add_up(spark, sf001):
    counts = {r["source"]: r for r in prof.tick_reject_counts(
        tables.ticks(spark, sf001), tables.taq_lines(spark, sf001), tables.tick_messages(spark, sf001)).collect()}
    assert set(counts) == {"ticks", "taq_lines", "tick_messages"}
    m = tables.tick_messages(spark, sf001)
    assert counts["tick_messages"]["accepted"] == msg.decode_tick_messages(m).count()
    assert counts["tick_messages"]["rejected"] == msg.message_rejects(m).count()
    for r in counts.values():
        assert r["rows"] == r["accepted"] + r["rejected"]


def test_batch_load_profile_by_hand(spark, sf001):
    m = tables.tick_messages(spark, sf001)
    accounts = tables.scan_accounts(spark, sf001)
    step = 8_000_000
    start_of = {r["msg_offset"]: r["us"] - r["us"] % step for r in m.select("msg_offset", F.unix_micros("msg_ts").alias("us")).collect()}
    per_ticker = {}
    for r in accounts.select("ticker").collect():
        per_ticker[r["ticker"]] = per_ticker.get(r["ticker"], 0) + 1
    want = {}
    for off, start in start_of.items():
        want.setdefault(start, {"messages": 0, "valid": 0, "tickers": set()})["messages"] += 1
    for r in msg.decode_tick_messages(m).collect():
        b = want[start_of[r["msg_offset"]]]
        b["valid"] += 1
        b["tickers"].add(r["ticker"])
    got = {r["batch_start"]: r for r in prof.batch_load_profile(m, accounts).select(
        F.unix_micros("batch_start").alias("batch_start"), "messages", "valid_ticks", "tickers", "accounts").collect()}
    assert set(got) == set(want)
    for start, b in want.items():
        r = got[start]
        assert (r["messages"], r["valid_ticks"], r["tickers"]) == (b["messages"], b["valid"], len(b["tickers"]))
        assert r["accounts"] == sum(per_ticker.get(t, 0) for t in b["tickers"])
