"""Adaptive range coder for token ids, many independent blocks side by side.

Each block predicts its next id from the last two ids (order 2), the last one
(order 1) and how often ids occurred (order 0).  How far each order is trusted
adapts to its hits.  The mixed prediction gives every id an interval, and a
carry-less range coder narrows its range to that of the real id.

A block starts from nothing and ends with nothing left over, so blocks can be
read alone.  Numpy steps all blocks at once, one id of each per step.
"""

from __future__ import annotations

import zlib
from struct import pack, unpack_from

import numpy as np

BLOCK_IDS = 4096
#: Blocks stepped together; bounds memory to about 40 MB.
LANES = 2048
MAX_ID = (1 << 16) - 1
_SLOTS = 1024
_REFRESH = 64
_LEAST_RANGE = np.uint64(1 << 48)
_WORD = np.uint64(16)


class _Predictions:
    """What each block expects next.  Blocks are sorted by length; the first ``n`` are active."""

    def __init__(self, lanes: int):
        self._base = np.arange(lanes) * _SLOTS
        self._seen = [np.zeros(lanes * _SLOTS, np.int32) for _ in range(2)]  # trust << 16 | id
        self._trust = [np.tile(np.array([1, 16, 28, 38, 46, 52, 56, 58], np.int32) << 9, (lanes, 1)).ravel() for _ in range(2)]
        self._lane8 = np.arange(lanes) * 8
        self._counts = np.ones((lanes, 256), np.int32)
        self._last = np.zeros((2, lanes), np.int64)
        self._steps = 0
        self.ends = np.zeros((lanes, 257), np.int64)

    def next(self, n: int) -> tuple[np.ndarray, ...]:
        """Ids expected by order 2 and order 1, and the 65,536ths of the range they get."""
        if self._steps % _REFRESH == 0:
            self._share_out(n)
        one, two = self._last[0, :n], self._last[1, :n]
        base = self._base[:n]
        self._slots = [base + ((one * 40503 + two * 30011 >> 5) & _SLOTS - 1), base + ((one * 40503 >> 5) & _SLOTS - 1)]
        found = [seen[slots] for seen, slots in zip(self._seen, self._slots, strict=True)]
        self._ids = [f & MAX_ID for f in found]
        self._levels = [f >> 16 for f in found]
        self._cells = [self._lane8[:n] + level for level in self._levels]
        second, first = (trust[cells] for trust, cells in zip(self._trust, self._cells, strict=True))
        first = (65536 - second) * first.astype(np.int64) >> 16
        agree = self._ids[0] == self._ids[1]
        return self._ids[0], self._ids[1], np.where(agree, second + first, second), np.where(agree, 0, first)

    def learn(self, ids: np.ndarray) -> None:
        n = len(ids)
        for order in range(2):
            hit = ids == self._ids[order]
            cells, level = self._cells[order], self._levels[order]
            trust = self._trust[order][cells]
            self._trust[order][cells] = trust + ((hit * 64000 + 256 - trust) >> 5)
            keep = hit | (level > 1)
            level = np.where(hit, np.minimum(level + 1, 7), np.where(level > 1, level >> 1, 1))
            self._seen[order][self._slots[order]] = level << 16 | np.where(keep, self._ids[order], ids)
        self._counts.ravel()[np.arange(n) * 256 + (ids >> 8)] += 24
        self._last[1, :n] = self._last[0, :n]
        self._last[0, :n] = ids
        self._steps += 1

    def _share_out(self, n: int) -> None:
        """Order 0: each high byte gets a share of 65,536 by its count, low bytes share alike."""
        sums = self._counts[:n].cumsum(1, dtype=np.int64)
        self.ends[:n, 1:] = sums * (65536 - 256) // sums[:, -1:] + np.arange(1, 257)


def _interval(guess: tuple, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and width of each id's interval in 65,536ths, and which ids no order expected."""
    second, first, wide, narrow = guess
    is_second = ids == second
    is_first = ~is_second & (ids == first) & (narrow > 0)
    rare = ~(is_second | is_first)
    start = np.where(is_second, 0, np.where(is_first, wide, wide + narrow))
    width = np.where(is_second, wide, np.where(is_first, narrow, 65536 - wide - narrow))
    return start, width, rare


def _settle(low: np.ndarray, span: np.ndarray, each_word) -> None:
    """Shift out 16 bits of the blocks whose range has become small.

    If such a range reaches over a change of the top bits, it is cut there.
    """
    at = np.flatnonzero(span < _LEAST_RANGE)
    while len(at):
        some, width = low[at], span[at]
        room = _LEAST_RANGE - (some & _LEAST_RANGE - np.uint64(1))
        each_word(at, some >> np.uint64(48))
        low[at], span[at] = some << _WORD, np.minimum(width, room) << _WORD
        at = at[span[at] < _LEAST_RANGE]


def encode_blocks(blocks: list[np.ndarray]) -> list[bytes]:
    """Each block (1 to 4,096 ids below 65,536) as bytes: id count, crc32 of the ids, code."""
    out: list[bytes] = [b""] * len(blocks)
    order = sorted(range(len(blocks)), key=lambda i: -len(blocks[i]))
    for at in range(0, len(order), LANES):
        some = order[at : at + LANES]
        for i, code in zip(some, _encode([blocks[i] for i in some]), strict=True):
            out[i] = pack("<II", len(blocks[i]), zlib.crc32(blocks[i].astype("<u4").tobytes())) + code
    return out


def _encode(blocks: list[np.ndarray]) -> list[bytes]:
    sizes = np.array([len(b) for b in blocks])
    lanes, steps = len(blocks), int(sizes[0])
    ids = np.zeros((steps, lanes), np.int32)
    for lane, block in enumerate(blocks):
        ids[: len(block), lane] = block
    model = _Predictions(lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
    words, used = np.zeros((lanes, 3 * steps + 8), np.uint16), np.zeros(lanes, np.int64)

    def put(at: np.ndarray, word: np.ndarray) -> None:
        words[at, used[at]] = word
        used[at] += 1

    active = lanes - np.searchsorted(sizes[::-1], np.arange(steps), side="right")
    for step, n in enumerate(active.tolist()):
        now = ids[step, :n]
        start, width, rare = _interval(model.next(n), now)
        unit = span[:n] >> _WORD
        low[:n] += unit * start.astype(np.uint64)
        span[:n] = unit * width.astype(np.uint64)
        at = np.flatnonzero(rare)
        high, last = now[at] >> 8, now[at] & 255
        begin = model.ends[at, high]
        share = model.ends[at, high + 1] - begin
        unit = span[at] >> np.uint64(24)
        low[at] += unit * ((begin << 8) + last * share).astype(np.uint64)
        span[at] = unit * share.astype(np.uint64)
        _settle(low[:n], span[:n], put)
        model.learn(now)
    for _ in range(4):
        put(np.arange(lanes), low >> np.uint64(48))
        low <<= _WORD
    return [words[lane, : used[lane]].astype("<u2").tobytes() for lane in range(lanes)]


def decode_blocks(codes: list[bytes]) -> list[np.ndarray]:
    """The ids of each block; ValueError if a checksum does not match."""
    heads = [unpack_from("<II", code) for code in codes]
    order = sorted(range(len(codes)), key=lambda i: -heads[i][0])
    out: list[np.ndarray] = [np.array([], np.uint32)] * len(codes)
    for at in range(0, len(order), LANES):
        some = order[at : at + LANES]
        found = _decode([codes[i][8:] for i in some], np.array([heads[i][0] for i in some]))
        for lane, i in enumerate(some):
            out[i] = found[: heads[i][0], lane].astype("<u4")
            if zlib.crc32(out[i].tobytes()) != heads[i][1]:
                raise ValueError("damaged block of token ids: its checksum does not match")
    return out


def _decode(codes: list[bytes], sizes: np.ndarray) -> np.ndarray:
    lanes, steps = len(codes), int(sizes[0])
    words = np.zeros((lanes, max(map(len, codes)) // 2 + 4), np.uint64)
    for lane, code in enumerate(codes):
        words[lane, : len(code) // 2] = np.frombuffer(code, "<u2", len(code) // 2)
    value, used = np.zeros(lanes, np.uint64), np.full(lanes, 4)
    for i in range(4):
        value = value << _WORD | words[:, i]
    model = _Predictions(lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
    ids = np.zeros((steps, lanes), np.int32)
    most = words.shape[1] - 1

    def take(at: np.ndarray, _: np.ndarray) -> None:
        value[at] = value[at] << _WORD | words[at, np.minimum(used[at], most)]
        used[at] += 1

    active = lanes - np.searchsorted(sizes[::-1], np.arange(steps), side="right")
    for step, n in enumerate(active.tolist()):
        second, first, wide, narrow = model.next(n)
        unit = span[:n] >> _WORD
        place = np.minimum((value[:n] - low[:n]) // unit, np.uint64(65535)).astype(np.int64)
        is_second, is_first = place < wide, (place >= wide) & (place < wide + narrow)
        start = np.where(is_second, 0, np.where(is_first, wide, wide + narrow))
        width = np.where(is_second, wide, np.where(is_first, narrow, 65536 - wide - narrow))
        low[:n] += unit * start.astype(np.uint64)
        span[:n] = unit * width.astype(np.uint64)
        now = np.where(is_second, second, first)
        at = np.flatnonzero(~(is_second | is_first))
        unit = span[at] >> np.uint64(24)
        place = np.minimum((value[at] - low[at]) // unit, np.uint64((1 << 24) - 1)).astype(np.int64)
        high = np.zeros(len(at), np.int64)
        for half in (128, 64, 32, 16, 8, 4, 2, 1):
            high += half * (model.ends[at, high + half] << 8 <= place)
        begin = model.ends[at, high]
        share = model.ends[at, high + 1] - begin
        last = np.minimum((place - (begin << 8)) // share, 255)
        low[at] += unit * ((begin << 8) + last * share).astype(np.uint64)
        span[at] = unit * share.astype(np.uint64)
        _settle(low[:n], span[:n], take)
        now[at] = high << 8 | last
        ids[step, :n] = now
        model.learn(now.astype(np.int32))
    return ids
