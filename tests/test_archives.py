"""Archive lines to ticks: splitting, short records, casts, trailer trimming."""

from tickfold.sources import archives as arch

# A made-up archive: a header, two good trades, a short line, a bad volume,
# a zero-volume trade, a count trailer and an empty last line.
LINES = [
    "time|f1|ticker|f3|volume|price|f6",
    "093008000000000|x|AAA|x|200|20.10|x",
    "093000123456789|x|AAA|x|100|20.125|x",
    "093001000000000|x|BBB|x|50",
    "093002000000000|x|BBB|x|many|7.50|x",
    "100000000000000|x|BBB|x|0|7.50|x",
    "END|6",
    "",
]


def _lines(spark, name="trades_20260302_s000.psv.gz"):
    return spark.createDataFrame([(name, i + 1, l) for i, l in enumerate(LINES)], "file_name string, line_no bigint, line string")


def test_scan_and_short_records(spark):
    scanned = arch.scan_trade_archives(_lines(spark))
    rows = {r["line_no"]: r for r in scanned.collect()}
    assert rows[8]["fields"] == [""] and rows[8]["n_fields"] == 1
    assert str(rows[1]["trade_date"]) == "2026-03-02"
    kept = {r["line_no"] for r in arch.drop_short_records(scanned).collect()}
    assert kept == {1, 2, 3, 5, 6}


def test_ingest_gives_three_ticks_in_time_order(spark):
    ticks = arch.ingest_trade_archives(_lines(spark)).orderBy("position").collect()
    assert [(r["time_new"], r["ticker"], r["volume"], str(r["price"])) for r in ticks] == [
        (93000123456789, "AAA", 100, "20.1250"),
        (93008000000000, "AAA", 200, "20.1000"),
        (100000000000000, "BBB", 0, "7.5000"),
    ]
    assert [r["position"] for r in ticks] == [1, 2, 3]
    rejects = {r["line_no"]: r["reject_reason"] for r in arch.archive_rejects(_lines(spark)).collect()}
    assert set(rejects) == {1, 4, 5, 7, 8}


def test_drop_trailer_rows_by_position(spark):
    lines = _lines(spark).unionByName(_lines(spark, "trades_20260303_s000.psv.gz").where("line_no <= 1"))
    out = arch.drop_trailer_rows(lines, 2)
    kept = {(r["file_name"][7:15], r["line_no"]) for r in out.collect()}
    assert kept == {("20260302", i) for i in range(1, 7)}
    assert arch.drop_trailer_rows(lines, 0).count() == lines.count()
