"""Token ids of whole texts, with a cache of the pieces between blanks.

Byte-pair tokenizers first split a text into words and never merge across
them, so a text's ids are the ids of its blank-separated pieces in order.  A
blank followed by white space is not a cut, because such runs may be one token.
Marks after a letter are no part of the word either, so a new piece that ends in
some is looked up without them.
New pieces of a block of texts are encoded by the tokenizers library in one call;
recently used pieces are kept in two generations of bounded size.
"""

from __future__ import annotations

import os
import re
import struct

from tokenizers import Tokenizer

CACHED_PIECES = 600_000
#: Marks that often follow a word.
MARKS = ".,;:!?"
#: Longer pieces are forgotten after their block.
CACHED_CHARS = 40
_CUT = re.compile(r" (?=\S)")
_BLANK_RUN = re.compile(r" (?:\s|$)")
_loaded: dict[str, TextEncoder] = {}


class TextEncoder:
    """Encodes texts to ids held as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}

    def _ids(self, pieces: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in (x.ids for x in found)]

    def _marks(self, marks: str) -> bytes:
        if marks not in self.marks:
            ids = self._ids([marks])[0]
            if len(marks) >= CACHED_CHARS // 10:
                return ids
            self.marks[marks] = ids
        return self.marks[marks]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        cut = [_CUT.split(text) if _BLANK_RUN.search(text) else text.split(" ") for text in (x or "" for x in texts)]
        starts = self._ids([pieces.pop(0) for pieces in cut])
        known = self.recent
        new = set().union(*cut).difference(known)
        for piece in new & self.older.keys():
            known[piece] = self.older[piece]
        unmet = {piece: piece.rstrip(MARKS) for piece in new if piece not in known}
        unmet = {piece: word if word[-1:].isalpha() else piece for piece, word in unmet.items()}
        words = [word for word in set(unmet.values()) if word not in known]
        known.update(zip(words, self._ids([" " + word for word in words]), strict=True))
        for piece, word in unmet.items():
            if piece != word:
                known[piece] = known[word] + self._marks(piece[len(word) :])
        out = [b"".join([start, *map(known.__getitem__, pieces)]) for start, pieces in zip(starts, cut, strict=True)]
        for piece in [*words, *unmet]:
            if len(piece) >= CACHED_CHARS:
                known.pop(piece, None)
        if len(known) > CACHED_PIECES:
            self.recent, self.older = {}, known
        return out


def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once per worker process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker for each core
    if path not in _loaded:
        _loaded[path] = TextEncoder(path)
    return _loaded[path]
