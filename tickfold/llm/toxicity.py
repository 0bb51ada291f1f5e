"""Toxicity scores from averaged subword embeddings and a linear softmax.

Words are bags of themselves and their character n-grams, so a misspelt insult
shares most of its vectors with the known one.  Embeddings and softmax are trained
together.  As everything after the embeddings is linear up to the softmax, a
trained model is one number per n-gram bucket and a constant.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tickfold.llm.labelled import held_out, training_texts
from tickfold.llm.subwords import WordTable, slices, subword_buckets, sums_by_text
from tickfold.llm.texts import map_texts
from tickfold.llm.training import bag_of_subwords, sigmoid

BUCKETS = 1 << 18
DIMENSIONS = 4
STEPS = 100
RATE = 10.0
#: Zero vectors averaged in with each text, which hold short texts back from extreme scores.
PADDING = 100
#: Training texts an n-gram must occur in to count.
FEWEST_TEXTS = 3
#: Labelled documents of each class that the model learns from at most.
SAMPLE_PER_CLASS = 1200
THRESHOLD = 0.7


class ToxicityModel(NamedTuple):
    bucket_weights: np.ndarray
    constant: float


def train_toxicity(texts: list[bytes], labels: np.ndarray, buckets: int = BUCKETS, steps: int = STEPS) -> ToxicityModel:
    """Fit embeddings and softmax to texts labelled 0 and 1.

    Without any text of one class, every score is near the class there is, or 0 without texts.
    """
    share = float(labels.mean()) if len(labels) else 0.0
    if share in (0.0, 1.0):
        return ToxicityModel(np.zeros(buckets, np.float32), 30.0 if share else -30.0)
    bags = bag_of_subwords([b" ".join(distinct_words(text)) for text in texts], buckets, padding=PADDING)
    seen = bags.entries_by_column() >= FEWEST_TEXTS
    draw = np.random.default_rng(7)
    embeddings = draw.normal(0, 0.01, (buckets, DIMENSIONS)).astype(np.float32) * seen[:, None]
    softmax = np.outer(draw.choice([-1, 1], DIMENSIONS), [-1, 1]).astype(np.float32)
    constants = np.zeros(2, np.float32)
    target = np.stack([1 - labels, labels], 1)
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))[:, None] / len(labels)
    moves = [np.zeros_like(p) for p in (embeddings, softmax, constants)]
    for _ in range(steps):
        pooled = bags.times(embeddings)
        logits = pooled @ softmax + constants
        odds = np.exp(logits - logits.max(1, keepdims=True))
        error = ((odds / odds.sum(1, keepdims=True) - target) * weight).astype(np.float32)
        down = bags.turned_times(error @ softmax.T) * seen[:, None]
        # Steps in proportion to the gradient, so that n-grams of many toxic texts lead.
        gradients = down * (RATE / max(np.abs(down).max(), 1e-12)), pooled.T @ error, error.sum(0)
        for parameter, move, gradient in zip((embeddings, softmax, constants), moves, gradients, strict=True):
            move += 0.1 * (gradient - move)
            parameter -= move
    return ToxicityModel(embeddings @ (softmax[:, 1] - softmax[:, 0]), float(constants[1] - constants[0]))


def distinct_words(text: bytes) -> list[bytes]:
    """Each word once, so that a word repeated a thousand times counts like any other."""
    return list(dict.fromkeys(text.split()))


class ToxicityScorer:
    """Scores whole texts; a text without words gets the score of the constant alone."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._words = WordTable(self._sums)

    def _sums(self, words: list[bytes]) -> np.ndarray:
        number, bucket = subword_buckets(words, len(self._model.bucket_weights))
        weights = np.bincount(number, self._model.bucket_weights[bucket], len(words))
        return np.stack([weights, np.bincount(number, minlength=len(words))], 1)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        out = []
        for run in slices(texts):
            splits = [distinct_words(text) for text in run]
            rows = self._words.numbers(splits)
            sums = sums_by_text(self._words.table[rows], np.array([len(s) for s in splits]))
            out.append(sigmoid(sums[:, 0] / (sums[:, 1] + PADDING) + self._model.constant))
        return np.concatenate(out) if out else np.array([])


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``.

    Learns from ``labels.toxic`` of rows not held out.  Null and empty texts are
    scored too; repeated rows get equal scores.
    """
    model = docs.sparkSession.sparkContext.broadcast(train_toxicity(*training_texts(docs, labels, "toxic", SAMPLE_PER_CLASS)))
    scorers: list[ToxicityScorer] = []

    def rows(ids: list, texts: list[bytes]) -> dict[str, list]:
        if not scorers:
            scorers.append(ToxicityScorer(model.value))
        scores = scorers[0].scores(texts)
        return {"doc_id": ids, "score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    scored = map_texts(docs, rows, "doc_id bigint, score double, predicted int")
    return scored.select("doc_id", held_out(scored["doc_id"]).alias("held_out"), "score", "predicted")
