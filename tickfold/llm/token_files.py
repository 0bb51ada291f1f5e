"""Compressed files of token ids, in the order of the documents.

A dataset is a folder of Parquet files, one per range of doc_ids.  Each row holds
some whole documents: their ids and lengths, and their tokens as independently
coded, checksummed blocks (see ``id_coder``).  Spark commits the files, so a lost
executor leaves no half-written ones behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickfold.llm.id_coder import BLOCK_IDS, LANES, decode_blocks, encode_blocks
from tickfold.llm.texts import utf8_texts
from tickfold.llm.word_bpe import word_bpe

END_ID = 1
#: Tokens after which a row is closed.  A longer document has a row of its own.
ROW_TOKENS = 64 * BLOCK_IDS
_ROWS = "part int, start_in_part bigint, tokens bigint, doc_ids array<bigint>, lengths array<bigint>, blocks array<binary>"


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str) -> None:
    """Tokenise every whole text, end each with the end id, and write them by ascending doc_id.

    Null texts count as empty.  Rows without a doc_id come first; repeated rows are
    written each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([END_ID], "<u4").tobytes()
    ordered = (
        docs.select("doc_id", "text")
        .repartitionByRange(F.col("doc_id").asc_nulls_first())
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first())
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
    )

    def rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_bpe(shared.value).encode
        waiting: list[tuple[list, list[bytes]]] = []
        ids, tokens, size, blocks, start, number = [], [], 0, 0, 0, 0

        def flush() -> pa.RecordBatch:
            nonlocal start
            streams = [np.frombuffer(b"".join(t), "<u4") for _, t in waiting]
            cut = [np.split(s, range(BLOCK_IDS, len(s), BLOCK_IDS)) for s in streams]
            codes = iter(encode_blocks([block for some in cut for block in some]))
            starts = start + np.r_[0, np.cumsum([len(s) for s in streams])]
            start = int(starts[-1])
            return pa.RecordBatch.from_pydict({
                "part": pa.array([number] * len(waiting), pa.int32()),
                "start_in_part": pa.array(starts[:-1], pa.int64()),
                "tokens": pa.array([len(s) for s in streams], pa.int64()),
                "doc_ids": pa.array([i for i, _ in waiting], pa.list_(pa.int64())),
                "lengths": pa.array([[len(x) // 4 for x in t] for _, t in waiting], pa.list_(pa.int64())),
                "blocks": pa.array([[next(codes) for _ in some] for some in cut], pa.list_(pa.binary())),
            })

        for part in parts:
            if part.num_rows:
                number = part.column("part")[0].as_py()
            for doc_id, text in zip(part.column("doc_id").to_pylist(), utf8_texts(part.column("text")), strict=True):
                ids.append(doc_id)
                tokens.append(encode(text) + end)
                size += len(tokens[-1]) // 4
                if size >= ROW_TOKENS:
                    waiting.append((ids, tokens))
                    blocks += -(-size // BLOCK_IDS)
                    ids, tokens, size = [], [], 0
                if blocks >= LANES:
                    yield flush()
                    waiting, blocks = [], 0
        if ids:
            waiting.append((ids, tokens))
        if waiting:
            yield flush()

    ordered.mapInArrow(rows, _ROWS).write.parquet(path)


def _in_runs(part: pa.RecordBatch) -> Iterator[dict]:
    """Rows of a batch in runs of about ``LANES`` blocks."""
    first, blocks = 0, 0
    counts = [len(b) for b in part.column("blocks")]
    for i, count in enumerate(counts):
        blocks += count
        if blocks >= LANES or i == len(counts) - 1:
            yield part.slice(first, i + 1 - first).to_pydict()
            first, blocks = i + 1, 0


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32[, ids]) of each document of a dataset.

    ``start`` counts the ids of all documents before it.  ``ids`` holds little-endian
    unsigned 32-bit integers, and ids_crc32 is their crc32.  A damaged block raises
    an error.
    """
    coded = spark.read.parquet(path)
    names = ["part", "doc_id", "start_in_part", "n_tokens", "ids_crc32"] + ["ids"] * with_ids

    def documents(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for run in _in_runs(part):
                blocks = iter(decode_blocks([code for codes in run["blocks"] for code in codes]))
                out = []
                for number, at, doc_ids, lengths, codes in zip(run["part"], run["start_in_part"], run["doc_ids"], run["lengths"], run["blocks"], strict=True):
                    stream, place = memoryview(np.concatenate([next(blocks) for _ in codes]).tobytes()), 0
                    for doc_id, length in zip(doc_ids, lengths, strict=True):
                        ids = stream[4 * place : 4 * (place + length)]
                        out.append((number, doc_id, at + place, length, zlib.crc32(ids), bytes(ids) if with_ids else b"")[: len(names)])
                        place += length
                kinds = [pa.int32(), *[pa.int64()] * 4, pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*out, strict=True), kinds, strict=False)], names=names)

    found = coded.select("part", "start_in_part", "doc_ids", "lengths", "blocks").mapInArrow(
        documents, "part int, doc_id bigint, start_in_part bigint, n_tokens bigint, ids_crc32 bigint" + ", ids binary" * with_ids
    )
    # One row per file: a bounded table, safe to add up in one task and to broadcast.
    sizes = coded.groupBy("part").agg(F.sum("tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    start = (F.col("before") + F.col("start_in_part")).alias("start")
    return found.join(F.broadcast(offsets), "part").select("doc_id", start, *names[3:])
