"""Exact duplicates with two passes of a Bloom filter, so that unique texts never shuffle.

The first pass notes which bits of the filter the texts' hashes set once and which
more often.  In the second pass a hash may be repeated only if all its bits were
set more often.  Just those rows are grouped; all others pass straight through.
False alarms of the filter cost a little shuffling and change no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfold.llm.texts import sent_if_small, squeeze
from tickfold.session import require_checkpoint_dir

PAGE_BITS = 1 << 15
BITS_A_ROW = 16
#: The filter is sent to every executor and never grows beyond this many pages of 4 kB
#: (256 MB).  Past about a hundred million rows it fills up, more rows are grouped, and
#: the result stays the same.
MOST_PAGES = 1 << 16
#: Up to so many dropped rows (25 MB) are sent to all executors; more are joined.
BROADCAST_ROWS = 250_000
_PROBES = 3


def _places(hashes: np.ndarray, pages: int) -> tuple[np.ndarray, np.ndarray]:
    """Page of each hash, and its three bit positions there."""
    bits = hashes.view(np.uint64)
    page = (bits >> np.uint64(48)).astype(np.int64) * pages >> 16
    spots = np.stack([(bits >> np.uint64(15 * i) & np.uint64(PAGE_BITS - 1)).astype(np.uint16) for i in range(_PROBES)], 1)
    return page, spots


def repeat_filter(hashes: DataFrame) -> tuple[int, dict[int, bytes]]:
    """First pass over the one column of ``hashes`` (bigint): number of pages, and page to bits set repeatedly."""
    rows = hashes.count()
    pages = min(MOST_PAGES, 1 << max(0, (rows * BITS_A_ROW // PAGE_BITS).bit_length()))

    def spots_by_page(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            page, spots = _places(part.column(0).to_numpy(), pages)
            order = np.argsort(page, kind="stable")
            page, spots = page[order], spots[order]
            starts = np.flatnonzero(np.r_[True, page[1:] != page[:-1]]) if len(page) else []
            yield pa.RecordBatch.from_pydict(
                {"page": pa.array(page[starts], pa.int64()), "spots": pa.array([s.tobytes() for s in np.split(spots, starts[1:])] if len(page) else [], pa.binary())}
            )

    def merge(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(PAGE_BITS, np.uint8)
        for part in parts:
            for spots in part.column("spots").to_pylist():
                seen = np.minimum(2, seen + np.minimum(2, np.bincount(np.frombuffer(spots, np.uint16), minlength=PAGE_BITS))).astype(np.uint8)
        yield pa.RecordBatch.from_pydict({"page": [key[0].as_py()], "bits": [np.packbits(seen > 1).tobytes()]})

    merged = (
        hashes.mapInArrow(spots_by_page, "page bigint, spots binary")
        .groupBy("page")
        .applyInArrow(merge, "page bigint, bits binary")
    )
    return pages, {row["page"]: bytes(row["bits"]) for row in merged.toLocalIterator()}


def maybe_repeated(hashes: DataFrame, hash_col: Column) -> Column:
    """Second pass: a condition on rows whose hash may occur more than once in ``hashes``."""
    pages, bits = repeat_filter(hashes)
    shared = hashes.sparkSession.sparkContext.broadcast((pages, bits))

    @F.arrow_udf("boolean")
    def test(values: pa.Array) -> pa.Array:
        count, by_page = shared.value
        page, spots = _places(values.to_numpy(zero_copy_only=False), count)
        if not len(page):
            return pa.array([], pa.bool_())
        known = np.unique(page)
        table = np.stack([np.frombuffer(by_page.get(p, bytes(PAGE_BITS // 8)), np.uint8) for p in known.tolist()])
        row = np.searchsorted(known, page)
        hit = np.ones(len(page), bool)
        for i in range(_PROBES):
            at = spots[:, i]
            hit &= (table[row, at >> 3] >> (7 - (at & 7)) & 1).astype(bool)
        return pa.array(hit)

    return test(hash_col)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal if they are so without white space; null counts as empty.  Of
    equal texts the longest as written stays, then the one with the smallest doc_id
    (null last).  Repeated rows of one doc_id count each, and stay or go together.
    """
    require_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    hashed = docs.select(
        "doc_id", F.char_length(text).alias("n"), F.sha2(squeeze(text), 256).alias("text_sha256")
    ).withColumn("h", F.xxhash64("text_sha256")).checkpoint()
    marked = hashed.withColumn("again", maybe_repeated(hashed.select("h"), F.col("h"))).drop("h").checkpoint()
    alone = marked.filter("not again").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256",
    )
    again = marked.filter("again")
    # Sums per text, combined before they shuffle; saved, so that the join below can split a hot text.
    groups = again.groupBy("text_sha256").agg(
        F.min(F.struct((-F.col("n")).alias("n"), F.col("doc_id").isNull().alias("last"), "doc_id")).alias("best"),
        F.count("*").alias("group_size"),
    ).select("text_sha256", F.col("best.doc_id").alias("keep_id"), "group_size").checkpoint()
    decided = again.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
    return alone.unionByName(decided)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``exact_duplicates`` drops, all columns kept.

    Rows without a doc_id stay unless a row with one has the same text.
    """
    found = exact_duplicates(docs).filter("not kept")
    gone = sent_if_small(found.select(F.col("doc_id").alias("gone_id"), F.col("text_sha256").alias("gone_text")).distinct(), BROADCAST_ROWS)
    same = docs["doc_id"].eqNullSafe(gone["gone_id"]) & (F.sha2(squeeze(docs["text"]), 256) == gone["gone_text"])
    return docs.join(gone, same, "left_anti")
