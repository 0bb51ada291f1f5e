"""Near duplicates by 64-bit fingerprints that differ in three bits at most.

A fingerprint is cut into four quarters.  Three flipped bits leave either two
quarters equal, or one quarter equal and one flipped bit in each other one.  So
two fingerprints within three bits share a key made of two equal quarters, or of
one equal quarter and the Golay codewords near two others.  Joining on the keys
finds all such pairs; the bit distance of each is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.llm.components import connected_components
from tickfold.llm.golay import segment_keys
from tickfold.llm.texts import map_texts, sent_if_small
from tickfold.session import require_checkpoint_dir

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
#: Up to so many doc_ids (8 MB) are sent to all executors to drop their documents; more are joined.
BROADCAST_IDS = 1_000_000
_QUARTER = 16

#: Byte value to eight counters of one byte each, the n-th one the n-th bit.
_SPREAD = np.array(
    [sum((value >> bit & 1) << 8 * bit for bit in range(8)) for value in range(256)], np.uint64
)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer; a text without words has 0.

    A bit is set if more than half of the shingles' XXH64 values have it.
    """
    words = text.lower().split()  # of bytes: A-Z only, and the six ASCII spaces
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles: Iterator = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 255 << 8):  # bounded memory for very long texts
        counters = _SPREAD[hashes[at : at + (255 << 8)].view(np.uint8).reshape(-1, 8)]
        sums = np.add.reduceat(counters, np.arange(0, len(counters), 255), axis=0)
        ones += sums.view(np.uint8).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint bigint) of every whole text."""

    def rows(ids: list, texts: list[bytes]) -> dict[str, list]:
        return {"doc_id": ids, "fingerprint": [fingerprint(t, shingle_words) for t in texts]}

    return map_texts(docs, rows, "doc_id bigint, fingerprint bigint")


def _keys(prints: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows of ``prints``, keys).  ``side`` tells which of two quarters gives all its keys."""
    nearest, near, count = segment_keys(_QUARTER)
    quarters = [(prints >> np.uint64(_QUARTER * i) & np.uint64(0xFFFF)).astype(np.int64) for i in range(4)]
    rows, keys = [], []
    everyone = np.arange(len(prints))
    for kind, (i, j) in enumerate(combinations(range(4), 2)):
        rows.append(everyone)
        keys.append(kind << 40 | quarters[i] << 16 | quarters[j])
    for equal in range(4):
        two = [i for i in range(4) if i != equal][:2]
        wide, narrow = quarters[two[side]], quarters[two[1 - side]]
        copies = count[wide]
        row = np.repeat(everyone, copies)
        nth = np.arange(len(row)) - np.repeat(copies.cumsum() - copies, copies)
        codes = near[wide[row], nth].astype(np.int64), nearest[narrow[row]].astype(np.int64)
        rows.append(row)
        keys.append(6 + equal << 40 | quarters[equal][row] << 24 | codes[side] << 12 | codes[1 - side])
    return np.concatenate(rows), np.concatenate(keys)


def _with_keys(prints: DataFrame, side: int, name: str) -> DataFrame:
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            values = part.column(0).to_numpy().view(np.uint64)
            for at in range(0, len(values), 8192):
                some = values[at : at + 8192]
                rows, keys = _keys(some, side)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(some[rows].view(np.int64))], names=["key", name]
                )

    return prints.select("fingerprint").mapInArrow(batches, f"key bigint, {name} bigint")


def linked_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a < b) of the distinct ``fingerprint`` values within ``max_distance`` (3 at most) bits."""
    if max_distance > MAX_DISTANCE:
        raise ValueError(f"the keys find pairs within {MAX_DISTANCE} bits")
    left, right = _with_keys(prints, 0, "a"), _with_keys(prints, 1, "b")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return left.join(right, (left["key"] == right["key"]) & (F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    component_id is the smallest doc_id that links lead to.  Null and empty texts
    have fingerprint 0 and link like others.  Repeated rows stay repeated; rows
    without a doc_id get the component of their text.
    """
    require_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    # One row per distinct fingerprint: copies, however many, meet only in this sum.
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    found = connected_components(linked_fingerprints(firsts, max_distance))
    joined = firsts.join(found, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    least = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = joined.join(least, "component").select("fingerprint", "component_id").checkpoint()
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest doc_id.

    Rows without a doc_id stay.
    """
    found = near_duplicates(docs, shingle_words, max_distance)
    extra = sent_if_small(found.filter("doc_id != component_id").select(F.col("doc_id").alias("extra_id")).distinct(), BROADCAST_IDS)
    return docs.join(extra, docs["doc_id"] == extra["extra_id"], "left_anti")
