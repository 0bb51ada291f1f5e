"""SentencePiece encoding of merge type, by backtracking instead of merging.

Merging gives the one split of a text in which each pair of neighbours is
compatible: merging the two pieces' characters anew gives the same two pieces.
So the encoder walks from left to right, takes the longest piece that fits its
neighbour, and steps back from positions that cannot be completed, which a
bitfield remembers.  Texts are first cut where no piece of the vocabulary
reaches across, and each worker keeps the ids of the parts it has met.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from functools import lru_cache
from itertools import pairwise
from math import inf
from struct import pack

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tickfold.llm.texts import map_texts

BLANK = "▁"
KNOWN_PARTS = 1_500_000


class PieceBpe:
    """``encode`` equals the sentencepiece library's for models that merge and fall back to bytes."""

    def __init__(self, model: bytes, known_parts: int = KNOWN_PARTS):
        self.library = library = SentencePieceProcessor(model_proto=model)
        special = lambda i: library.is_control(i) or library.is_unknown(i) or library.is_byte(i)
        self._ids = {library.id_to_piece(i): i for i in range(library.vocab_size()) if not special(i)}
        self._scores = {piece: library.get_score(i) for piece, i in self._ids.items()}
        self._bytes = [library.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        self._joined = {a + b for piece in self._ids for a, b in pairwise(piece)}
        self._matches = ahocorasick.Automaton()
        for piece in self._ids:
            self._matches.add_word(piece, piece)
        self._matches.make_automaton()
        self._compatible: dict[tuple[str, str], bool] = {}
        self._parts_at_edges: dict[str, tuple[list, list]] = {}
        self._halves: dict[str, tuple[str, str]] = {}
        self._known: dict[str, bytes] = {}
        self._runs: dict[str, bytes] = {}
        self._limit = known_parts

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` without begin and end, as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        parts = text.replace(BLANK, " ").split(" ")
        if "" in parts:  # runs of blanks, or blanks at an end, stay with the word after them
            parts = [part[1:] for part in re.findall(" +[^ ]*", " " + " ".join(parts))]
        known = self._known
        try:
            return b"".join(map(known.__getitem__, parts))
        except KeyError:
            if len(known) > self._limit:
                known.clear()
                self._runs.clear()
                self._compatible.clear()
            for part in parts:
                if part not in known:
                    known[part] = self._part(BLANK + part.replace(" ", BLANK))
            return b"".join(map(known.__getitem__, parts))

    def _part(self, part: str) -> bytes:
        """Cut where no piece reaches across; ``part`` starts with a blank."""
        joined = self._joined
        cuts = [i for i in range(1, len(part)) if part[i - 1 : i + 1] not in joined]
        if not cuts:
            return self._run(part)
        ids = b""
        for start, end in pairwise([0, *cuts, len(part)]):
            run = part[start:end]
            known = self._runs.get(run)
            if known is None:
                known = self._runs[run] = self._run(run)
            ids += known
        return ids

    def _run(self, run: str) -> bytes:
        if len(run) == 1 and run not in self._ids:
            ids = [self._bytes[value] for value in run.encode()]
        elif BLANK * 2 in run:  # pieces of blanks alone have equal scores, so only merging decides
            ids = [self._ids[piece] for piece in self._merge(run)]
        else:
            ids = [self._ids[piece] for piece in self._backtrack(run)]
        return pack(f"<{len(ids)}I", *ids)

    def _backtrack(self, run: str) -> list[str]:
        at: list[list[str]] = [[] for _ in run]
        for end, piece in self._matches.iter(run):
            at[end + 1 - len(piece)].append(piece)  # the longest comes last
        failed = 0  # bit n: no valid split of the rest starts at n
        pieces: list[str] = []
        start, size = 0, len(run)
        options = at[0][:]
        waiting = []
        while start < size:
            before = pieces[-1] if pieces else ""
            while options:
                piece = options.pop()
                end = start + len(piece)
                if not failed >> end & 1 and self._fits(before, piece):
                    pieces.append(piece)
                    waiting.append(options)
                    start = end
                    options = at[start][:] if start < size else []
                    break
            else:
                failed |= 1 << start
                start -= len(pieces.pop())
                options = waiting.pop()
        return pieces

    def _fits(self, before: str, piece: str) -> bool:
        pair = before, piece
        found = self._compatible.get(pair)
        if found is None:
            found = self._compatible[pair] = self._replay(before, piece)
        return found

    def _replay(self, before: str, piece: str) -> bool:
        """Merge both anew, watching the border: False if a merge crosses it before both are whole."""
        lefts, rights = self._edges(before)[1], self._edges(piece)[0]
        if not rights or before and not lefts:
            return False  # merging never yields this piece
        i = j = 0
        while before:
            (left, left_from, left_until), (right, right_from, right_until) = lefts[i], rights[j]
            score = self._scores.get(left + right)
            if score is not None:
                time = max(-score, left_from, right_from)
                if time < left_until and time <= right_until:
                    return False
            if left_until == right_until == inf:
                return True
            if left_until <= right_until:
                i += 1
            else:
                j += 1
        return True

    def _edges(self, piece: str) -> tuple[list, list]:
        """The parts that a piece starts and ends with while it is merged, smallest first.

        Merges run in order of score, so that is their time.  A part exists from its
        own merge until that of the larger part around it.
        """
        found = self._parts_at_edges.get(piece)
        if found is None:
            if len(piece) == 1:
                found = [(piece, -inf, inf)], [(piece, -inf, inf)]
            elif self._merge(piece) != [piece]:
                found = [], []
            else:
                left, right = map(self._edges, self._halves[piece])
                time = max(-self._scores[piece], left[0][-1][1], right[1][-1][1])
                grown = lambda parts: [*parts[:-1], (*parts[-1][:2], time), (piece, time, inf)]
                found = grown(left[0]), grown(right[1])
            self._parts_at_edges[piece] = found
        return found

    def _merge(self, text: str) -> list[str]:
        """Join the neighbours whose joint piece scores best, the leftmost of equals, until none is left."""
        parts: list[str] = list(text)
        after = list(range(1, len(parts) + 1))
        prior = list(range(-1, len(parts) - 1))
        heap: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(parts):
                score = self._scores.get(joined := parts[left] + parts[right])
                if score is not None:
                    heapq.heappush(heap, (-score, left, right, joined))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while heap:
            _, left, right, joined = heapq.heappop(heap)
            if not parts[left] or not parts[right] or len(parts[left]) + len(parts[right]) != len(joined):
                continue
            self._halves[joined] = parts[left], parts[right]
            parts[left], parts[right] = joined, ""
            after[left] = after[right]
            if after[left] < len(parts):
                prior[after[left]] = left
            offer(prior[left], left)
            offer(left, after[left])
        return [part for part in parts if part]


@lru_cache(maxsize=1)
def piece_bpe(model: bytes) -> PieceBpe:
    """One encoder per Python worker."""
    return PieceBpe(model)


def encoded_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids binary, decoded string) of every whole text, with begin and end ids.

    ``ids`` holds little-endian unsigned 32-bit integers.  A null or empty text has
    the two ids alone; repeated rows are encoded each.
    """
    return _with_model(docs, model, lambda ids, decoded: (ids, decoded), "ids binary, decoded string")


def piece_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): what ``encoded_pieces`` gives, as digests."""

    def digests(ids: bytes, decoded: str) -> tuple:
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()

    return _with_model(docs, model, digests, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def _with_model(docs: DataFrame, model: bytes, result, schema: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["doc_id", *(column.split()[0] for column in schema.split(", "))]

    def rows(doc_ids: list, texts: list[bytes]) -> dict[str, list]:
        coder = piece_bpe(shared.value)
        begin, end = pack("<I", coder.library.bos_id()), pack("<I", coder.library.eos_id())
        out = []
        for doc_id, text in zip(doc_ids, texts, strict=True):
            ids = begin + coder.encode(text.decode()) + end
            out.append((doc_id, *result(ids, coder.library.decode(np.frombuffer(ids, "<u4").tolist()))))
        return dict(zip(names, zip(*out, strict=True), strict=True)) if out else dict.fromkeys(names, [])

    return map_texts(docs, rows, f"doc_id bigint, {schema}")
