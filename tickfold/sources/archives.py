"""Raw trade archives: pipe-delimited daily files to typed, time-ordered ticks.

Each archive line is one row ``(file_name, line_no, line)``.  Fields 0, 2, 4
and 5 are the packed time, symbol, volume and price; the rest (venue,
condition, flag, trade number) are not used.  Every line ends up either as
a tick or as a reject with a reason; nothing is skipped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickfold.functions import packed_time as pt
from tickfold.operators.numbering import number_rows
from tickfold.schemas import MONEY_SQL
from tickfold.sources.parsing import parse_once

MIN_FIELDS = 6

# Field grammar of a trade line.
TIME_TEXT = r"\A[0-9]{1,18}\z"
VOLUME_TEXT = r"\A-?[0-9]{1,18}\z"
PRICE_TEXT = r"\A([0-9]+(\.[0-9]{0,4})?|\.[0-9]{1,4})\z"


def read_archive_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of gzipped archive files under ``path`` (a folder or glob).

    A gzip file cannot be split, so each file is read by one task in line
    order and ``monotonically_increasing_id`` rises along it; the line number
    is that id minus the file's first id, plus one.  Convert archives once to
    a table of lines; later jobs read the table, which splits freely.
    """
    raw = (
        spark.read.text(path)
        .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))
        .withColumn("_id", F.monotonically_increasing_id())
    )
    firsts = raw.groupBy("file_name").agg(F.min("_id").alias("_first"))
    return raw.join(firsts, "file_name").select(
        "file_name", (F.col("_id") - F.col("_first") + 1).alias("line_no"), "line"
    )


def archive_date(file_name: str = "file_name"):
    """The trading day named by the first eight consecutive digits of the file name."""
    digits = F.regexp_extract(F.col(file_name), r"[0-9]{8}", 0)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def scan_trade_archives(lines: DataFrame) -> DataFrame:
    """Every line split at each '|', empty pieces kept, with its file, position and day."""
    fields = F.split(F.coalesce(F.col("line"), F.lit("")), r"\|", -1)
    return lines.select(
        "file_name",
        "line_no",
        archive_date().alias("trade_date"),
        fields.alias("fields"),
        F.size(fields).cast("int").alias("n_fields"),
    )


def drop_short_records(scanned: DataFrame) -> DataFrame:
    """Lines with at least six fields; trailers, empty and truncated lines go."""
    return scanned.where(F.col("n_fields") >= MIN_FIELDS)


def project_tick_fields(scanned: DataFrame) -> DataFrame:
    """Time, symbol, volume and price text of each long-enough line, unchanged."""
    long_enough = drop_short_records(scanned)
    f = F.col("fields")
    return long_enough.select(
        "file_name",
        "line_no",
        F.get(f, 0).alias("time_text"),
        F.get(f, 2).alias("ticker"),
        F.get(f, 4).alias("volume_text"),
        F.get(f, 5).alias("price_text"),
    )


def drop_trailer_rows(lines: DataFrame, trailer_rows: int = 2) -> DataFrame:
    """Drop the ``trailer_rows`` highest-numbered lines of each file.

    Positions decide, not contents.  Only the tail of each file is ranked:
    with ``g`` gaps in a file's numbering, its ``k`` highest line numbers all
    lie above ``max - k - g``, so the window sees at most ``k + g`` rows per
    file instead of the whole file.
    """
    if trailer_rows <= 0:
        return lines.select("file_name", "line_no", "line")
    stats = lines.groupBy("file_name").agg(
        F.max("line_no").alias("_max"),
        F.min("line_no").alias("_min"),
        F.count(F.lit(1)).alias("_n"),
    )
    gaps = F.col("_max") - F.col("_min") + 1 - F.col("_n")
    tail = (
        lines.join(stats, "file_name")
        .where(F.col("line_no") > F.col("_max") - F.lit(trailer_rows) - gaps)
        .withColumn(
            "_rank",
            F.row_number().over(Window.partitionBy("file_name").orderBy(F.col("line_no").desc())),
        )
        .where(F.col("_rank") <= trailer_rows)
        .select("file_name", "line_no")
    )
    return lines.join(tail, ["file_name", "line_no"], "left_anti").select("file_name", "line_no", "line")


def cast_ticks(projected: DataFrame) -> DataFrame:
    """Typed time, ticker, volume and price of each projected line, with a reject reason.

    Other columns of ``projected`` pass through; the four text columns are replaced.
    """
    time_ok = F.coalesce(F.col("time_text").rlike(TIME_TEXT), F.lit(False))
    volume_ok = F.coalesce(F.col("volume_text").rlike(VOLUME_TEXT), F.lit(False))
    price_ok = F.coalesce(F.col("price_text").rlike(PRICE_TEXT), F.lit(False))
    typed = projected.withColumns(
        {
            "time_new": F.when(time_ok, F.col("time_text").try_cast("bigint")),
            "volume": F.when(volume_ok, F.col("volume_text").try_cast("bigint")),
            "price": F.when(price_ok, F.col("price_text").try_cast(MONEY_SQL)),
        }
    ).drop("time_text", "volume_text", "price_text")
    reason = (
        F.when(F.col("time_new").isNull(), F.lit("time does not parse"))
        .when(F.col("volume").isNull(), F.lit("volume does not parse"))
        .when(F.col("price").isNull(), F.lit("price does not parse"))
        .when(F.coalesce(F.col("ticker"), F.lit("")) == "", F.lit("empty ticker"))
        .when(F.col("volume") < 0, F.lit("negative volume"))
        .when(F.col("price") == 0, F.lit("zero price"))
        .when(~pt.is_valid("time_new"), F.lit("invalid packed time"))
    )
    return typed.withColumn("reject_reason", reason)


def checked_archive_lines(lines: DataFrame) -> DataFrame:
    """Every line: typed fields when it has six or more, and a reason when unusable.

    One pass over the lines: short lines get null fields and their own reason.
    """
    scanned = scan_trade_archives(lines)
    f = F.col("fields")
    projected = scanned.select(
        "file_name",
        "line_no",
        "trade_date",
        "n_fields",
        F.get(f, 0).alias("time_text"),
        F.get(f, 2).alias("ticker"),
        F.get(f, 4).alias("volume_text"),
        F.get(f, 5).alias("price_text"),
    )
    cast = cast_ticks(projected)
    reason = F.when(F.col("n_fields") < MIN_FIELDS, F.lit("too few fields")).otherwise(
        F.col("reject_reason")
    )
    return parse_once(cast.withColumn("reject_reason", reason))


def archive_ticks(lines: DataFrame) -> DataFrame:
    """Valid archive lines as ticks (unordered): the strategy's view of an archive."""
    checked = checked_archive_lines(lines).where(
        F.col("reject_reason").isNull() & F.col("trade_date").isNotNull()
    )
    return checked.select(
        "trade_date",
        pt.timestamp_on("trade_date", "time_new").alias("ts"),
        "time_new",
        "ticker",
        "volume",
        "price",
        "file_name",
        F.col("line_no").alias("seq"),
    )


def ingest_trade_archives(lines: DataFrame) -> DataFrame:
    """Valid archive lines as ticks, numbered per trading day in time order.

    ``position`` counts from 1 within each trade_date by time_new, then
    file_name, then seq (the line number); late reports land at their time.
    """
    ticks = archive_ticks(lines)
    numbered = number_rows(
        ticks,
        [F.col("time_new").asc(), F.col("file_name").asc(), F.col("seq").asc()],
        group=["trade_date"],
        name="position",
    )
    return numbered.select(
        "trade_date", "position", "ts", "time_new", "ticker", "volume", "price", "file_name", "seq"
    )


def archive_rejects(lines: DataFrame) -> DataFrame:
    """Unusable archive lines with file, line number and reason."""
    checked = checked_archive_lines(lines)
    bad = checked.where(F.col("reject_reason").isNotNull() | F.col("trade_date").isNull())
    reason = F.coalesce(F.col("reject_reason"), F.lit("no trading day in file name"))
    return bad.select("file_name", "line_no", reason.alias("reject_reason"))
