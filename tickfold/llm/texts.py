"""Reading whole texts inside Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def utf8_texts(texts: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; a null counts as an empty text."""
    return [text or b"" for text in texts.cast(pa.binary()).to_pylist()]


def map_texts(
    docs: DataFrame,
    rows: Callable[[list, list[bytes]], dict[str, list]],
    schema: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Apply ``rows(ids, texts)`` to each Arrow batch of (id, text).

    Only the two columns leave the JVM, so further columns of ``docs``, whatever
    their names, never meet those of the result.  Spark bounds a batch by rows
    and bytes.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    target = source.sparkSession.createDataFrame([], schema).schema
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(target)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = rows(part.column("id").to_pylist(), utf8_texts(part.column("text")))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[f.name], f.type) for f in arrow], schema=arrow
            )

    return source.mapInArrow(batches, target)


def filter_by_text(docs: DataFrame, keeps: Callable[[list[bytes]], np.ndarray], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` for whose whole texts ``keeps`` is true, all columns kept.

    Rows pass through Python batch by batch, so no more than a batch waits in memory.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            yield part.filter(pa.array(keeps(utf8_texts(part.column(text_col))), pa.bool_()))

    return docs.mapInArrow(batches, docs.schema)


def sent_if_small(rows: DataFrame, most: int) -> DataFrame:
    """``rows``, saved, and to be sent to all executors in joins if they number ``most`` at most.

    So texts joined with them stay where they are.  With more rows Spark shuffles both sides.
    """
    saved = rows.checkpoint()
    return F.broadcast(saved) if saved.count() <= most else saved


def squeeze(text: Column) -> Column:
    """``text`` without its blanks, tabs, line feeds, returns and form feeds; null is empty."""
    out = F.coalesce(text, F.lit(""))
    for space in " \t\n\x0b\x0c\r":
        out = F.replace(out, F.lit(space), F.lit(""))
    return out


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def read_bytes(path: str) -> bytes:
    return Path(path).read_bytes()
