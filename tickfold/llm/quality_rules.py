"""Quality rules: counts with fixed limits, then a calibrated logistic regression.

The regression weighs hashed words, pairs of neighbouring words and character
n-grams.  It is trained on labelled documents and scored in Arrow batches.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tickfold.llm.labelled import calibrate, training_texts
from tickfold.llm.subwords import WordTable, slices, subword_buckets, sums_by_text
from tickfold.llm.texts import filter_by_text, map_texts
from tickfold.llm.training import Adam, bag_of_subwords, pair_buckets, sigmoid, word_codes

BUCKETS = 1 << 17
STEPS = 60
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
KEEP_FROM = 0.5
#: Labelled documents of each class that the regression learns from at most.
SAMPLE_PER_CLASS = 1000
_SYMBOLS = b"#*$%&|<>"


class RulesModel(NamedTuple):
    weights: np.ndarray
    constant: float
    slope: float
    shift: float


def train_rules(texts: list[bytes], labels: np.ndarray, buckets: int = BUCKETS) -> RulesModel:
    """Fit the regression to texts labelled 0 and 1, and its calibration on a fifth of them.

    Without any text of one class, every text is taken for the class there is, or
    for good without texts.
    """
    share = labels.mean() if len(labels) else 1.0
    if share in (0.0, 1.0):
        return RulesModel(np.zeros(buckets, np.float32), 30.0 if share else -30.0, 1.0, 0.0)
    kept = np.random.default_rng(5).random(len(labels)) < 0.2
    bags = bag_of_subwords(texts, buckets, pairs=True)
    weights, constant = np.zeros((buckets, 1), np.float32), np.zeros((1, 1), np.float32)
    scale = (np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) * ~kept)[:, None] / len(labels)
    adam = Adam([weights, constant], 0.5)
    for _ in range(STEPS):
        error = ((sigmoid(bags.times(weights) + constant) - labels[:, None]) * scale).astype(np.float32)
        adam.update([bags.turned_times(error) + 1e-8 * weights, error.sum(0, keepdims=True)])
    logits = (bags.times(weights) + constant)[:, 0].astype(float)
    slope, shift = calibrate(logits[kept], labels[kept])
    return RulesModel(weights[:, 0], float(constant[0, 0]), slope, shift)


class RulesScorer:
    def __init__(self, model: RulesModel):
        self._model = model
        self._words = WordTable(self._features)

    def _features(self, words: list[bytes]) -> np.ndarray:
        """Characters, symbols, weight sum, number of subwords and code of each word."""
        number, bucket = subword_buckets(words, len(self._model.weights))
        chars = [len(word.decode()) for word in words]
        symbols = [len(word) - len(word.translate(None, _SYMBOLS)) for word in words]
        weights = np.bincount(number, self._model.weights[bucket], len(words))
        return np.stack([chars, symbols, weights, np.bincount(number, minlength=len(words)), word_codes(words)], 1)

    def measure(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        """The counts, ``base_failed``, ``score`` and ``kept`` of each whole text."""
        parts = [self._measure(run) for run in slices(texts)] or [self._measure([])]
        return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}

    def _measure(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        splits = [text.split() for text in texts]
        counts = np.array([len(s) for s in splits], np.int64)
        rows = self._words.numbers(splits)
        table = self._words.table[rows]
        sums = sums_by_text(table[:, :4], counts)
        model = self._model
        text = np.repeat(np.arange(len(texts)), counts)
        if len(rows) > 1:
            code = table[:, 4].astype(np.uint64)
            pairs = model.weights[pair_buckets(code[:-1], code[1:], len(model.weights))]
            sums[:, 2] += np.bincount(text[1:], pairs * (text[1:] == text[:-1]), len(texts))
            sums[:, 3] += np.maximum(counts - 1, 0)
        repeated = repeated_words(rows, text, len(texts))
        score = sigmoid(model.slope * (sums[:, 2] / np.maximum(sums[:, 3], 1) + model.constant) + model.shift)
        failed = (counts < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * counts)
        return {
            "n_words": counts, "word_chars": sums[:, 0].astype(np.int64), "n_symbols": sums[:, 1].astype(np.int64),
            "n_dup_lines": np.array([repeated_lines(t) for t in texts], np.int64), "n_repeat_words": repeated,
            "base_failed": failed, "score": score, "kept": ~failed & (score >= KEEP_FROM),
        }


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def repeated_words(rows: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Words of each text that stand in a run of eight words found twice or more in it.

    ``rows`` numbers the words of all texts, ``text`` is non-decreasing.  Runs are
    compared by 64-bit hashes that take in the text's number.
    """
    size = len(rows) - WINDOW_WORDS + 1
    if size < 1:
        return np.zeros(texts, np.int64)
    runs = _mix(rows.astype(np.uint64) + np.uint64(1))
    for half in (1, 2, 4):
        runs = _mix(runs[:-half] * np.uint64(0xD6E8FEB86659FD93) + runs[half:])
    runs = _mix(runs ^ _mix(text[:size].astype(np.uint64)))
    whole = np.flatnonzero(text[:size] == text[WINDOW_WORDS - 1 :])
    runs = runs[whole]
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    twice = np.zeros(len(runs), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    change = np.zeros(len(rows) + 1, np.int64)
    change[whole[twice]] += 1
    change[whole[twice] + WINDOW_WORDS] -= 1
    return np.bincount(text[change.cumsum()[:-1] > 0], minlength=texts)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ x >> np.uint64(29)


def apply_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The counts, base_failed, score and kept of every row of ``docs``.

    Learns from ``labels.quality``.  A null text counts as one without words, which fails.
    """
    scorer = _scorer(docs, labels)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def rows(ids: list, texts: list[bytes]) -> dict[str, list]:
        return {"doc_id": ids, **scorer().measure(texts)}

    counts = ", ".join(f"{name} bigint" for name in names)
    return map_texts(docs, rows, f"doc_id bigint, {counts}, base_failed boolean, score double, kept boolean")


def keep_by_rules(docs: DataFrame, labels: DataFrame, labelled_docs: DataFrame | None = None) -> DataFrame:
    """``docs`` without the rows that the rules reject.

    Learns from the texts of ``labelled_docs``, by default ``docs``.  Give the unfiltered
    documents where an earlier filter may have removed most texts of one label.  Null and
    empty texts go, as they have too few words; repeated rows stay or go together.
    """
    scorer = _scorer(docs if labelled_docs is None else labelled_docs, labels)
    return filter_by_text(docs, lambda texts: scorer().measure(texts)["kept"])


def _scorer(docs: DataFrame, labels: DataFrame):
    model = docs.sparkSession.sparkContext.broadcast(train_rules(*training_texts(docs, labels, "quality", SAMPLE_PER_CLASS)))
    made: list[RulesScorer] = []

    def scorer() -> RulesScorer:
        if not made:
            made.append(RulesScorer(model.value))
        return made[0]

    return scorer
