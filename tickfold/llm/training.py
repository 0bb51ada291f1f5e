"""Small numpy tools that the classifiers are trained with."""

from __future__ import annotations

from itertools import chain

import numpy as np

from tickfold.llm.subwords import subword_buckets


class SparseRows:
    """A matrix given by its entries in order of rows, multiplied with small dense ones from either side."""

    def __init__(self, rows: np.ndarray, cols: np.ndarray, values: np.ndarray, shape: tuple[int, int]):
        self.shape = shape
        self._by_row = self._grouped(rows, cols, values)
        order = np.argsort(cols, kind="stable").astype(np.int32)
        self._by_col = self._grouped(cols[order], rows[order], values[order])

    @staticmethod
    def _grouped(keys: np.ndarray, others: np.ndarray, values: np.ndarray) -> tuple:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.array([], int)
        return keys[starts], starts, others, values

    def entries_by_column(self) -> np.ndarray:
        keys, starts, others, _ = self._by_col
        out = np.zeros(self.shape[1], np.int64)
        out[keys] = np.diff(np.r_[starts, len(others)])
        return out

    def times(self, dense: np.ndarray) -> np.ndarray:
        """This matrix times ``dense``."""
        return self._sums(self._by_row, self.shape[0], dense)

    def turned_times(self, dense: np.ndarray) -> np.ndarray:
        """This matrix, turned, times ``dense``."""
        return self._sums(self._by_col, self.shape[1], dense)

    @staticmethod
    def _sums(entries: tuple, size: int, dense: np.ndarray) -> np.ndarray:
        keys, starts, others, values = entries
        out = np.zeros((size, dense.shape[1]), np.float32)
        if len(keys):
            for column in range(dense.shape[1]):
                part = np.ascontiguousarray(dense[:, column], np.float32)
                out[keys, column] = np.add.reduceat(part[others] * values, starts)
        return out


class Adam:
    """Gradient steps that adapt to the size of each parameter's gradients."""

    def __init__(self, parameters: list[np.ndarray], rate: float):
        self._parameters, self._rate, self._step = parameters, rate, 0
        self._mean = [np.zeros_like(p) for p in parameters]
        self._square = [np.zeros_like(p) for p in parameters]

    def update(self, gradients: list[np.ndarray]) -> None:
        self._step += 1
        for p, g, mean, square in zip(self._parameters, gradients, self._mean, self._square, strict=True):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            size = np.sqrt(square / (1 - 0.99**self._step)) + 1e-9
            p -= self._rate * mean / (1 - 0.9**self._step) / size


def bag_of_subwords(texts: list[bytes], buckets: int, pairs: bool = False, padding: int = 0) -> SparseRows:
    """Share of each bucket among a text's words and their character n-grams.

    With ``pairs``, pairs of neighbouring words count too.  ``padding`` adds that many
    entries of no bucket to each text.
    """
    splits = [text.split() for text in texts]
    vocabulary = sorted(set().union(*splits)) if splits else []
    number = {word: i for i, word in enumerate(vocabulary)}
    word, bucket = subword_buckets(vocabulary, buckets)
    order = np.argsort(word, kind="stable")
    bucket, sizes = bucket[order], np.bincount(word, minlength=len(vocabulary))
    starts = sizes.cumsum() - sizes
    codes = word_codes(vocabulary)
    rows, cols, values = [], [], []
    for i, split in enumerate(splits):
        if not split:
            continue
        words, times = np.unique(np.fromiter(map(number.__getitem__, split), np.int64, len(split)), return_counts=True)
        own = sizes[words]
        at = np.arange(own.sum()) - np.repeat(own.cumsum() - own, own) + np.repeat(starts[words], own)
        found, weights = bucket[at], np.repeat(times, own)
        if pairs and len(split) > 1:
            line = codes[np.fromiter(map(number.__getitem__, split), np.int64, len(split))]
            found = np.r_[found, pair_buckets(line[:-1], line[1:], buckets)]
            weights = np.r_[weights, np.ones(len(split) - 1, int)]
        distinct, where = np.unique(found, return_inverse=True)
        share = np.bincount(where, weights) / (weights.sum() + padding)
        rows.append(np.full(len(distinct), i, np.int32))
        cols.append(distinct.astype(np.int32))
        values.append(share.astype(np.float32))

    def join(parts: list[np.ndarray], kind: type) -> np.ndarray:
        whole = np.concatenate(parts) if parts else np.array([], kind)
        parts.clear()  # frees the parts before the next ones are joined
        return whole

    return SparseRows(join(rows, np.int32), join(cols, np.int32), join(values, np.float32), (len(texts), buckets))


def word_codes(words: list[bytes]) -> np.ndarray:
    from zlib import crc32

    return np.fromiter(map(crc32, words), np.uint64, len(words))


def pair_buckets(first: np.ndarray, second: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each pair of neighbouring words, given by their codes."""
    mixed = (first * np.uint64(0x9E3779B97F4A7C15) ^ second) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed >> np.uint64(64 - buckets.bit_length() + 1)).astype(np.int64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def text_numbers(splits: list[list[bytes]], number: dict[bytes, int]) -> np.ndarray:
    return np.fromiter(map(number.__getitem__, chain.from_iterable(splits)), np.int64)
