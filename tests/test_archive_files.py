"""Reading gzipped archive files: every line, numbered from 1 within each file."""

import gzip

from tickfold.sources import archives as arch

# Made-up archive contents for two trading days.
FILES = {
    "trades_20260302_s000.psv.gz": ["Time|V|Sym|C|Qty|Px|F|N", "093000000000000|Z|AAA|T|100|20.10|0|1", "END|1", ""],
    "trades_20260303_s000.psv.gz": ["Time|V|Sym|C|Qty|Px|F|N", "100000000000000|Z|BBB|T|5|7.5|0|1", "093000000000000|Z|BBB|T|5|7.4|0|2", "END|2", ""],
}


def test_read_archive_lines_numbers_every_line(spark, scratch):
    for name, lines in FILES.items():
        with gzip.open(f"{scratch}/{name}", "wt") as out:
            out.write("\n".join(lines))
    read = arch.read_archive_lines(spark, f"{scratch}/*.psv.gz")
    got = {(r["file_name"], r["line_no"]): r["line"] for r in read.collect()}
    want = {(n, i + 1): l for n, lines in FILES.items() for i, l in enumerate(lines) if not (l == "" and i == len(lines) - 1)}
    assert got == want
    ticks = arch.ingest_trade_archives(read).orderBy("trade_date", "position").collect()
    assert [(str(r["trade_date"]), r["position"], r["time_new"]) for r in ticks] == [
        ("2026-03-02", 1, 93000000000000),
        ("2026-03-03", 1, 93000000000000),
        ("2026-03-03", 2, 100000000000000),
    ]
