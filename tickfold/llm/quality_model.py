"""Document quality from random-indexing word vectors and a two-layer network.

Each word has a sparse random index vector derived from its spelling, and frequent
words add the index vectors of the words around them.  A document is pooled as the
mean of its word vectors and the mean product of neighbouring ones, which tells
word lists and repetitions from prose.  The network's output is divided by a
temperature fitted on texts that it did not learn from.
"""

from __future__ import annotations

import re
from typing import NamedTuple
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame

from tickfold.llm.labelled import calibrate, held_out, training_texts
from tickfold.llm.subwords import WordTable, slices
from tickfold.llm.texts import filter_by_text, map_texts
from tickfold.llm.training import Adam, sigmoid, text_numbers

DIMENSIONS = 64
NON_ZERO = 4
HIDDEN = 24
STEPS = 300
#: Words seen this often in the training texts get a context vector.
FREQUENT = 20
THRESHOLD = 0.5
_BLOCK = 1 << 15
_PARTS = re.compile(r"[^\W\d_]+|\d+|(?:[^\w\s]|_)+")


class QualityModel(NamedTuple):
    contexts: dict[bytes, np.ndarray]
    centre: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    hidden_constants: np.ndarray
    output: np.ndarray
    output_constant: float
    temperature: float


def index_vectors(words: list[bytes]) -> np.ndarray:
    """A word's letters, digits and signs, and its shape, each set a few random signs."""
    out = np.zeros((len(words), DIMENSIONS), np.float32)
    rows, codes = [], []
    for i, word in enumerate(words):
        parts = _PARTS.findall(word.decode())
        for part in parts:
            shape = "A" if part.isupper() and len(part) > 1 else "Aa" if part[0].isupper() else "a" if part.isalpha() else "0"
            rows += [i, i]
            codes += [crc32(part.lower().encode()), crc32(b"\n" + shape.encode())]
    if rows:
        bits = np.array(codes, np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for n in range(NON_ZERO):
            seven = (bits >> np.uint64(64 - 7 * (n + 1))).astype(np.int64)
            np.add.at(out, (rows, seven >> 1 & DIMENSIONS - 1), np.where(seven & 1, 1, -1).astype(np.float32))
        out /= np.sqrt(np.maximum((out**2).sum(1, keepdims=True), 1))
    return out


def _context_vectors(splits: list[list[bytes]]) -> dict[bytes, np.ndarray]:
    vocabulary = sorted(set().union(*splits)) if splits else []
    rows = text_numbers(splits, {word: i for i, word in enumerate(vocabulary)})
    index = index_vectors(vocabulary)
    text = np.repeat(np.arange(len(splits)), [len(s) for s in splits])
    frequent = np.flatnonzero(np.bincount(rows, minlength=len(vocabulary)) >= FREQUENT)
    place = np.full(len(vocabulary), -1)
    place[frequent] = np.arange(len(frequent))
    sums = np.zeros((len(frequent), DIMENSIONS), np.float32)
    for at in range(0, max(len(rows) - 1, 0), _BLOCK):
        left, right = rows[at : at + _BLOCK], rows[at + 1 : at + 1 + _BLOCK]
        left = left[: len(right)]
        same = text[at : at + len(left)] == text[at + 1 : at + 1 + len(left)]
        for word, near in ((left, right), (right, left)):
            use = same & (place[word] >= 0)
            np.add.at(sums, place[word[use]], index[near[use]])
    sums /= np.sqrt(np.maximum((sums**2).sum(1, keepdims=True), 1))
    return {vocabulary[word]: sums[i] for i, word in enumerate(frequent)}


class Pooling:
    """Document vectors: mean word vector, and mean product of neighbouring word vectors."""

    def __init__(self, contexts: dict[bytes, np.ndarray]):
        self._contexts = contexts
        self._words = WordTable(self._vectors, 200_000)

    def _vectors(self, words: list[bytes]) -> np.ndarray:
        out = index_vectors(words)
        for i, word in enumerate(words):
            context = self._contexts.get(word)
            if context is not None:
                out[i] += context
        return out

    def pool(self, texts: list[bytes]) -> np.ndarray:
        """One row per text; zeros for a text without words."""
        out = [self._pool([text.split() for text in run]) for run in slices(texts)]
        return np.concatenate(out) if out else np.zeros((0, 2 * DIMENSIONS))

    def _pool(self, splits: list[list[bytes]]) -> np.ndarray:
        rows, counts = self._words.numbers(splits), np.array([len(s) for s in splits])
        text = np.repeat(np.arange(len(splits)), counts)
        out = np.zeros((len(splits), 2 * DIMENSIONS))
        for at in range(0, len(rows), _BLOCK):
            vectors = self._words.table[rows[at : at + _BLOCK + 1]]
            of = text[at : at + _BLOCK + 1]
            products = vectors[:-1] * vectors[1:] * (of[:-1] == of[1:])[:, None]
            vectors, of = vectors[:_BLOCK], of[:_BLOCK]
            starts = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
            out[of[starts], :DIMENSIONS] += np.add.reduceat(vectors, starts, axis=0)
            if len(products):
                out[of[starts], DIMENSIONS:] += np.add.reduceat(np.r_[products, np.zeros((1, DIMENSIONS), np.float32)], starts, axis=0)
        return out / np.maximum(counts, 1)[:, None]


def train_quality(texts: list[bytes], labels: np.ndarray) -> QualityModel:
    """Fit the network to texts labelled 0 and 1.

    A fifth of the texts sets the temperature alone.  Without any text of one class
    every score is near the class there is, or 1 without texts.
    """
    contexts = _context_vectors([text.split() for text in texts])
    pooled = Pooling(contexts).pool(texts)
    draw = np.random.default_rng(11)
    width = 2 * DIMENSIONS
    hidden = draw.normal(0, width**-0.5, (width, HIDDEN))
    output = draw.normal(0, HIDDEN**-0.5, (HIDDEN, 1))
    hidden_constants, output_constant = np.zeros((1, HIDDEN)), np.zeros((1, 1))
    share = labels.mean() if len(labels) else 1.0
    if share in (0.0, 1.0):
        return QualityModel(contexts, np.zeros(width), np.ones(width), hidden, hidden_constants, 0 * output, 30.0 if share else -30.0, 1.0)
    centre, spread = pooled.mean(0), pooled.std(0) + 1e-3
    inputs = (pooled - centre) / spread
    kept = draw.random(len(labels)) < 0.2
    x, y = inputs[~kept], labels[~kept][:, None]
    weight = np.where(y == 1, 0.5 / share, 0.5 / (1 - share)) / max(len(y), 1)
    adam = Adam([hidden, hidden_constants, output, output_constant], 0.01)
    for _ in range(STEPS):
        inner = np.tanh(x @ hidden + hidden_constants)
        error = (sigmoid(inner @ output + output_constant) - y) * weight
        back = error @ output.T * (1 - inner**2)
        adam.update([x.T @ back + 1e-4 * hidden, back.sum(0, keepdims=True), inner.T @ error + 1e-4 * output, error.sum(0, keepdims=True)])
    logits = (np.tanh(inputs[kept] @ hidden + hidden_constants) @ output + output_constant)[:, 0]
    slope, _ = calibrate(logits, labels[kept], with_shift=False)
    return QualityModel(contexts, centre, spread, hidden, hidden_constants, output, float(output_constant[0, 0]), 1 / slope)


class QualityScorer:
    def __init__(self, model: QualityModel):
        self._model, self._pooling = model, Pooling(model.contexts)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 for each whole text, empty ones too."""
        m = self._model
        inputs = (self._pooling.pool(texts) - m.centre) / m.spread
        logits = np.tanh(inputs @ m.hidden + m.hidden_constants) @ m.output + m.output_constant
        return sigmoid(logits[:, 0] / m.temperature)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``.

    Learns from ``labels.quality`` of rows not held out.  Null texts count as empty;
    repeated rows get equal scores.
    """
    scorer = _scorer(docs, labels)

    def rows(ids: list, texts: list[bytes]) -> dict[str, list]:
        scores = scorer().scores(texts)
        return {"doc_id": ids, "score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    scored = map_texts(docs, rows, "doc_id bigint, score double, predicted int")
    return scored.select("doc_id", held_out(scored["doc_id"]).alias("held_out"), "score", "predicted")


def keep_good_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose text scores below ``threshold``.

    Null and empty texts are scored like others; repeated rows stay or go together.
    """
    scorer = _scorer(docs, labels)
    return filter_by_text(docs, lambda texts: scorer().scores(texts) >= threshold)


def _scorer(docs: DataFrame, labels: DataFrame):
    model = docs.sparkSession.sparkContext.broadcast(train_quality(*training_texts(docs, labels, "quality")))
    made: list[QualityScorer] = []

    def scorer() -> QualityScorer:
        if not made:
            made.append(QualityScorer(model.value))
        return made[0]

    return scorer
