"""Training texts with labels: a bounded sample, the same on every run."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents of each class that a classifier learns from at most.
SAMPLE_PER_CLASS = 2000


def held_out(doc_id: Column) -> Column:
    """Rows kept for measuring: crc32 of the doc_id as text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_texts(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int = SAMPLE_PER_CLASS
) -> tuple[list[bytes], np.ndarray]:
    """Whole texts and labels (0 or 1) of up to ``per_class`` labelled documents of each class.

    Rows without a doc_id or label, and held-out rows, are never used.  The sample is
    random but fixed: the smallest hashes of doc_id.
    """
    usable = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = usable.groupBy("doc_id").agg(F.max(label).cast("int").alias("y"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = []
    for value in (0, 1):
        # Three times the sample, as some labelled documents may be missing from docs.
        chosen = known.filter(F.col("y") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(3 * per_class)
        found = texts.join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(per_class)
        rows += [(row["text"].encode(), value) for row in found.toLocalIterator()]
    return [text for text, _ in rows], np.array([value for _, value in rows], np.float64)


def calibrate(scores: np.ndarray, labels: np.ndarray, with_shift: bool = True) -> tuple[float, float]:
    """Slope and shift that make sigmoid(slope * score + shift) fit the labels best (Newton's method).

    A weak pull towards slope 1 and shift 0 keeps separable or one-sided labels finite.
    """
    slope, shift = 1.0, 0.0
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(slope * scores + shift, -30, 30)))
        error, weight = p - labels, p * (1 - p)
        gradient = np.array([(error * scores).sum() + 0.5 * (slope - 1), error.sum() + 0.5 * shift])
        curve = np.array([[(weight * scores**2).sum() + 0.5, (weight * scores).sum()], [(weight * scores).sum(), weight.sum() + 0.5]])
        if not with_shift:
            slope -= np.clip(gradient[0] / curve[0, 0], -1, 1)
            continue
        step = np.clip(np.linalg.solve(curve, gradient), -2, 2)
        slope, shift = slope - step[0], shift - step[1]
    return float(max(slope, 1e-3)), float(shift)
