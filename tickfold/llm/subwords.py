"""Words of texts as rows of a table of features, computed once per distinct word."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np

#: Bytes of text handled together, and distinct words kept by a worker.
SLICE_BYTES = 4 << 20
KNOWN_WORDS = 400_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def subword_buckets(words: list[bytes], buckets: int, sizes: tuple[int, ...] = (3, 4, 5)) -> tuple[np.ndarray, np.ndarray]:
    """(word number, bucket) of each word itself and of its lower-cased character n-grams.

    Begin and end of a word count as characters.  ``buckets`` is a power of two.
    """
    shift = np.uint64(64 - buckets.bit_length() + 1)
    codes = np.frombuffer(f"\n{b'\n'.join(words).decode().lower()}\n".encode("utf-32-le"), np.uint32)
    border = (codes == 10).cumsum()
    codes = codes.astype(np.uint64)
    numbers = [np.arange(len(words))]
    whole = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    found = [(whole * _ODD >> shift).astype(np.int64)]
    mixed = codes
    for size in range(2, max(sizes) + 1):
        mixed = mixed[:-1] * _ODD + codes[size - 1 :]
        if size in sizes:
            inside = border[: len(mixed)] == border[size - 2 : size - 2 + len(mixed)]
            numbers.append(border[: len(mixed)][inside] - 1)
            found.append((mixed[inside] * _ODD >> shift).astype(np.int64))
    numbers, found = np.concatenate(numbers), np.concatenate(found)
    real = numbers < len(words)
    return numbers[real], found[real]


class WordTable:
    """Feature rows of distinct words, filled as words turn up and started afresh when full."""

    def __init__(self, features: Callable[[list[bytes]], np.ndarray], known_words: int = KNOWN_WORDS):
        self._features, self._limit = features, known_words
        self._rows: dict[bytes, int] = {}
        self.table = features([b"a"])[:0]

    def numbers(self, splits: list[list[bytes]]) -> np.ndarray:
        """Row numbers in ``table`` of all words of ``splits``, one text after the other."""
        rows = self._rows
        if len(rows) > self._limit:
            rows.clear()
            self.table = self.table[:0]
        new = [word for word in set().union(*splits) if word not in rows]
        if new:
            rows.update(zip(new, range(len(rows), len(rows) + len(new)), strict=True))
            self.table = np.concatenate([self.table, self._features(new)])
        return np.fromiter(map(rows.__getitem__, chain.from_iterable(splits)), np.int32, sum(map(len, splits)))


def slices(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Whole texts in runs of about ``SLICE_BYTES`` (one longer text stands alone)."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > SLICE_BYTES:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def sums_by_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive ``values``, ``counts[i]`` of them for text i; 0 for none."""
    out = np.zeros((len(counts), *values.shape[1:]), np.float64)
    full = counts > 0
    if full.any():
        starts = (counts.cumsum() - counts)[full]
        out[full] = np.add.reduceat(values, starts, axis=0, dtype=np.float64)
    return out
