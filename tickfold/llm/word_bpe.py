"""Token ids of whole texts, from the ids of their blank-separated parts.

The vocabulary drops white space and no token spans it, so a text's ids are the
ids of its parts one after another.  Parts repeat a lot, so each worker keeps
the ids of the parts it has met and asks the tokenizers library for new ones only.
"""

from __future__ import annotations

from functools import lru_cache
from struct import pack

from tokenizers import Tokenizer

#: Parts a worker remembers before it starts afresh, about 160 bytes each.
KNOWN_PARTS = 600_000
#: The model spells each byte of a word as one letter.  Bytes without a printable one take those from 256 on, in order.
_HIDDEN = [*range(33), *range(127, 161), 173]
_LETTERS = {byte: 256 + n for n, byte in enumerate(_HIDDEN)}
#: Letters below this one (Latin, Greek, Cyrillic) are letters to the library too.
_KNOWN_LETTERS = "\u0530"


class WordBpe:
    """``encode`` equals the library's encoding of the whole text without special tokens added."""

    def __init__(self, tokenizer_json: str, known_parts: int = KNOWN_PARTS):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = self._tokenizer.model
        self._known: dict[bytes, bytes] = {}
        self._limit = known_parts

    def encode(self, text: bytes) -> bytes:
        """Ids of a UTF-8 text as little-endian unsigned 32-bit integers."""
        parts = text.split()
        known = self._known
        try:
            return b"".join(map(known.__getitem__, parts))
        except KeyError:
            if len(known) > self._limit:
                known.clear()
            for part in parts:
                if part not in known:
                    known[part] = self._ids(part)
            return b"".join(map(known.__getitem__, parts))

    def _ids(self, part: bytes) -> bytes:
        """A letter and a comma or full stop after it never share a token."""
        if part[-1:] in b",." and part[:-1].decode().lower()[-1:].isalpha():
            return self._word(part[:-1]) + self._word(part[-1:])
        return self._word(part)

    def _word(self, part: bytes) -> bytes:
        if part.isalpha():  # ASCII letters alone: one lower-cased word of the model
            part = part.lower()
        found = self._known.get(part)
        if found is None:
            text = part.decode()
            if not part.isascii():
                text = self._tokenizer.normalizer.normalize_str(text)
            if text.isalpha() and max(text) < _KNOWN_LETTERS:
                spelt = text.encode().decode("latin-1").translate(_LETTERS)
                ids = [token.id for token in self._model.tokenize(spelt)]
            else:
                ids = self._tokenizer.encode(part.decode(), add_special_tokens=False).ids
            found = self._known[part] = pack(f"<{len(ids)}I", *ids)
        return found


@lru_cache(maxsize=1)
def word_bpe(tokenizer_json: str) -> WordBpe:
    """One encoder per Python worker."""
    return WordBpe(tokenizer_json)
