"""Packing documents into fixed-length training sequences with little padding.

Documents longer than a sequence are cut; all pieces then fill sequences by
minimum bin slack: a sequence starts with the longest piece left, and a subset-sum
table over the other lengths, held as the bits of one integer, finds the
combination that fills the rest best.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.llm.texts import map_texts
from tickfold.llm.word_bpe import word_bpe
from tickfold.session import require_checkpoint_dir

CAPACITY = 4096
END_ID = 1
#: Tokens packed together in one task: 256 sequences of 4,096.
GROUP_TOKENS = 1 << 20
#: Times that pieces of sequences with room left are pooled again over all groups.
POOLINGS = 4

_PLACED = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY) -> DataFrame:
    """Each document's ids and the end id, cut into pieces of at most ``capacity`` ids.

    Columns: doc_id, piece (from 0), start, length and the crc32 of the piece's
    ids as little-endian 32-bit integers.  A null or empty text is the end id alone;
    repeated rows give repeated pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([END_ID], "<u4").tobytes()
    columns = ("doc_id", "piece", "start", "length", "ids_crc32")

    def rows(ids: list, texts: list[bytes]) -> dict[str, list]:
        encode = word_bpe(shared.value).encode
        out = []
        for doc_id, text in zip(ids, texts, strict=True):
            tokens = encode(text) + end
            for piece, at in enumerate(range(0, len(tokens), 4 * capacity)):
                part = tokens[at : at + 4 * capacity]
                out.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
        return dict(zip(columns, zip(*out, strict=True), strict=True)) if out else dict.fromkeys(columns, [])

    return map_texts(docs, rows, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def fill_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    """Positions in ``lengths`` (each from 1 to ``capacity``), one list per bin."""
    waiting: dict[int, list[int]] = {}
    for at, length in enumerate(lengths):
        waiting.setdefault(length, []).append(at)
    sizes = sorted(waiting)
    bins = []

    def take(length: int) -> int:
        at = waiting[length].pop()
        if not waiting[length]:
            sizes.pop(bisect_right(sizes, length) - 1)
        return at

    while sizes:
        first = sizes[-1]
        room = capacity - first
        chosen = [take(first)]
        fits, steps, mask = 1, [], (1 << room + 1) - 1  # bit n of fits: some of the pieces seen sum to n
        for i in range(bisect_right(sizes, room) - 1, -1, -1):
            length = sizes[i]
            for _ in range(min(len(waiting[length]), room // length)):
                more = (fits | fits << length) & mask
                if more == fits:
                    break
                steps.append((length, fits))
                fits = more
            if fits >> room:
                break
        total = fits.bit_length() - 1
        for length, before in reversed(steps):
            if not before >> total & 1:  # this sum needs the piece
                chosen.append(take(length))
                total -= length
        bins.append(chosen)
    return bins


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, group_tokens: int = GROUP_TOKENS
) -> DataFrame:
    """Add sequence_id and offset, gapless from 0 in each sequence, to ``pieces``.

    Groups of about ``group_tokens`` tokens are packed side by side.  Pieces of
    sequences that are not full are pooled and packed again, so the count of
    sequences hardly depends on how many groups there are.
    """
    require_checkpoint_dir(pieces.sparkSession)
    left, done, first_group = pieces.checkpoint(), None, 0
    before = math.inf
    for pooling in range(POOLINGS + 1):
        tokens = left.agg(F.sum("length")).first()[0] or 0
        groups = max(1, math.ceil(tokens / group_tokens))
        last = groups == 1 or pooling == POOLINGS or tokens > before / 2
        group = F.pmod(F.xxhash64("doc_id", "piece", F.lit(pooling)), F.lit(groups)) + first_group
        packed = left.withColumn("pack_group", group).groupBy("pack_group").applyInPandas(
            _pack_group(capacity), _PLACED + ", is_full boolean"
        )
        if not last:
            packed = packed.checkpoint()
        sealed = (packed if last else packed.filter("is_full")).drop("is_full")
        done = sealed if done is None else done.unionByName(sealed)
        if last:
            return done
        left = packed.filter("not is_full").drop("is_full", "sequence_id", "offset")
        first_group, before = first_group + groups, tokens
    return done


def _pack_group(capacity: int):
    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        lengths = rows["length"].to_numpy()
        bins = fill_bins(lengths.tolist(), capacity)
        order = np.concatenate([np.array(b) for b in bins])
        sizes = np.array([len(b) for b in bins])
        number = np.repeat(np.arange(len(bins)), sizes)
        ends = lengths[order].cumsum()
        starts = np.r_[0, ends[sizes.cumsum() - 1]][:-1]
        out = rows.iloc[order].drop(columns="pack_group")
        out["sequence_id"] = (int(key[0]) << 32) + number
        out["offset"] = ends - lengths[order] - starts[number]
        out["is_full"] = np.bincount(number, lengths[order])[number] == capacity
        return out

    return pack


def pack_documents(
    docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, group_tokens: int = GROUP_TOKENS
) -> DataFrame:
    """Where every part of every document lies in the packed sequences."""
    return pack_pieces(token_pieces(docs, tokenizer_json, capacity), capacity, group_tokens)
