"""Hard negatives: vectors of another label that score high, but not too high, against an anchor.

Scores are inner products of whole numbers, so they are exact.  A vector is stored with
the mean and deviation of each of its segments.  For two segments of length L, the
product is L times the product of their means, give or take L times the product of their
deviations.  Summed up, that bounds a pair's score without its vectors.  Pairs that may
still matter are bounded again over segments half as long, and those that remain
are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfold.session import require_checkpoint_dir

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative's score lies between these hundredths of the positive's score.
LEAST_PERCENT, MOST_PERCENT = 30, 90
#: Length of the segments whose summaries are stored, and how often they are joined in pairs for coarser ones.
SEGMENT = 4
COARSER = 2
ROWS_PER_BLOCK = 8192
ANCHORS_PER_BLOCK = 1024
_STEP = 512
_NO_LIMIT = 1 << 62
_VECTOR = "vector array<int>, means array<float>, deviations array<float>"


def summarised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, vector, means, deviations) of the rows that can be scored.

    A component x becomes floor(scale * x).  Rows without a vec_id or label, without a
    vector, or with a component that is null or not finite are left out.
    """
    x = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(x, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    whole = whole.select("vec_id", "label", F.transform(x, lambda x: F.floor(x * scale).cast("int")).alias("vector"))
    unit = SEGMENT << COARSER

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            column = part.column("vector")
            widest = max((len(v) for v in column), default=0)
            matrix = _matrix(column, -(-max(widest, 1) // unit) * unit)
            segments = matrix.reshape(len(matrix), -1, SEGMENT)
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), part.column("label"), *(_lists(a, kind) for a, kind in ((matrix, np.int32), (segments.mean(2), np.float32), (segments.std(2), np.float32)))],
                names=["vec_id", "label", "vector", "means", "deviations"],
            )

    return whole.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "vector").mapInArrow(batches, f"vec_id bigint, label bigint, {_VECTOR}")


def _lists(matrix: np.ndarray, kind: type) -> pa.Array:
    flat = pa.array(np.ascontiguousarray(matrix, kind).ravel())
    return pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]), flat)


def _matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per list, filled up with zeros."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width))
    row = np.repeat(np.arange(len(lists)), sizes)
    place = np.arange(len(row)) - np.repeat(sizes.cumsum() - sizes, sizes)
    out[row, place] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


class _Summaries:
    """Vectors with the summaries of their segments, the longest segments first."""

    def __init__(self, table: pa.Table, width: int):
        self.ids, self.labels = (table.column(name).to_numpy() for name in ("vec_id", "label"))
        self.vectors = _matrix(table.column("vector"), width)
        means, deviations = (_matrix(table.column(name), width // SEGMENT) for name in ("means", "deviations"))
        self.levels = [(SEGMENT, means, deviations)]
        for _ in range(COARSER):
            length, means, deviations = self.levels[0]
            pairs, own = means.reshape(len(means), -1, 2), deviations.reshape(len(means), -1, 2)
            self.levels.insert(0, (2 * length, pairs.mean(2), np.sqrt((own**2).mean(2) + pairs.std(2) ** 2)))


def _search(rows: pa.Table, anchors: pa.Table, same_label: bool, most: int) -> dict[str, np.ndarray]:
    """The ``most`` best rows of this block for each range of scores of each anchor."""
    width = max(int(t.column("vector").combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max()) for t in (rows, anchors))
    rows, ranges = rows.sort_by("vec_id"), [np.stack(anchors.column(name).to_pylist()) for name in ("low", "high")]
    x, a = _Summaries(rows, width), _Summaries(anchors, width)
    low, high = (r.astype(float) for r in ranges)  # in hundredths; low rises to the worst of the best rows so far
    per_anchor = low.shape[1]
    best = [np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]
    for at in range(0, len(x.ids), _STEP):
        part = slice(at, at + _STEP)
        open_pairs = (a.labels[:, None] == x.labels[part]) == same_label
        open_pairs &= a.ids[:, None] != x.ids[part]
        for (length, means, deviations), (_, row_means, row_deviations) in zip(a.levels, x.levels, strict=True):
            middle, spread = 100 * length * means @ row_means[part].T, 100 * length * deviations @ row_deviations[part].T
            spread += 100 + 1e-5 * (np.abs(middle) + spread)  # more than the summaries' rounding
            within = np.zeros_like(open_pairs)
            for n in range(per_anchor):
                within |= (middle + spread >= low[:, n, None]) & (middle - spread <= high[:, n, None])
            open_pairs &= within
        anchor, row = np.nonzero(open_pairs)
        scores = np.einsum("ij,ij->i", a.vectors[anchor], x.vectors[part][row])
        found = [best]
        for n in range(per_anchor):
            fits = (100 * scores >= low[anchor, n]) & (100 * scores <= high[anchor, n])
            found.append([anchor[fits] * per_anchor + n, scores[fits], x.ids[part][row[fits]]])
        group, scores, ids = (np.concatenate(column) for column in zip(*found, strict=True))
        order = np.lexsort((ids, -scores, group))
        group = group[order]
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(group) else np.zeros(0, int)
        rank = np.arange(len(group)) - np.repeat(starts, np.diff(np.r_[starts, len(group)]))
        order = order[rank < most]
        best = [group[rank < most], scores[order], ids[order]]
        full = rank == most - 1
        low.ravel()[group[full]] = 100 * best[1][np.flatnonzero(rank[rank < most] == most - 1)]
    group, scores, ids = best
    return {"anchor_id": a.ids[group // per_anchor], "nth": group % per_anchor, "vec_id": ids, "score": scores.astype(np.int64)}


def best_rows(stored: DataFrame, anchors: DataFrame, same_label: bool, most: int, blocks: tuple[int, int]) -> DataFrame:
    """(anchor_id, nth, rank, vec_id, score): the ``most`` best rows in each range of each anchor.

    ``anchors`` has the columns of ``stored`` and arrays ``low`` and ``high``, the ranges' ends
    in hundredths.  Only rows of the anchor's label count, or only those of others.  Higher
    scores come first, then smaller vec_ids.  Rows and anchors meet block by block.
    """
    row_blocks, anchor_blocks = blocks
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = stored.withColumn("row_block", own(row_blocks)).withColumn("anchor_block", every(anchor_blocks))
    right = anchors.withColumn("anchor_block", own(anchor_blocks)).withColumn("row_block", every(row_blocks))
    right = right.toDF(*right.columns)  # both sides come from one table; new columns tell them apart
    kinds = {"anchor_id": pa.int64(), "nth": pa.int32(), "vec_id": pa.int64(), "score": pa.int64()}

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        if not rows.num_rows or not queries.num_rows:
            return pa.table({name: pa.array([], kind) for name, kind in kinds.items()})
        found = _search(rows, queries, same_label, most)
        return pa.table({name: pa.array(found[name], kind) for name, kind in kinds.items()})

    keys = "row_block", "anchor_block"
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "anchor_id bigint, nth int, vec_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "nth").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT, scale: int = SCALE,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is a condition on vec_id or label.
    An anchor's positives are the best other rows of its label.  Each gets the best rows of
    other labels whose score lies within the given hundredths of its own.  Ties go to the
    smaller vec_id.  ``summarised`` tells which rows take no part; shorter vectors count as
    filled up with zeros.
    """
    require_checkpoint_dir(vectors.sparkSession)
    stored = summarised(vectors, scale).checkpoint()
    anchors = stored.filter(is_anchor)
    blocks = tuple(max(1, ceil(df.count() / most)) for df, most in ((stored, ROWS_PER_BLOCK), (anchors, ANCHORS_PER_BLOCK)))
    anywhere = anchors.withColumns({"low": F.array(F.lit(-_NO_LIMIT)), "high": F.array(F.lit(_NO_LIMIT))})
    near = best_rows(stored, anywhere, True, positives, blocks).select(
        "anchor_id", (F.col("rank") - 1).alias("nth"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    ).checkpoint()
    scores = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("nth", "positive_score"))).alias("near"))
    # An empty range for each positive that an anchor lacks.
    limit = lambda percent, none: F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda n: F.coalesce(F.get("near", n - 1)["positive_score"] * percent, F.lit(none)))
    ranged = anchors.join(scores, F.col("vec_id") == F.col("anchor_id")).select(
        *stored.columns, limit(least_percent, _NO_LIMIT).alias("low"), limit(most_percent, -_NO_LIMIT).alias("high")
    )
    found = best_rows(stored, ranged, False, negatives, blocks)
    return found.join(near, ["anchor_id", "nth"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
