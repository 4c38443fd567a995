"""Exact token ids of whole texts at a fraction of the tokenizer's own cost.

Byte-pair merges never cross the pieces that a tokenizer's pre-tokenizer cuts, and those
pieces never cross the boundary between a word and the white space around it. A text can
therefore be cut there, each distinct chunk be encoded once by the ``tokenizers`` library,
and the ids be joined. Chunks that a worker has met before cost one dictionary lookup.
Texts holding one of the tokenizer's added tokens go to the library whole.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache
from unicodedata import is_normalized

#: Unicode White_Space, which is what ``\s`` means in tokenizer files.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACED_CHUNKS = re.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")

#: Chunks remembered by one worker, about 150 bytes each.
MAX_CHUNKS = 900_000
#: Marks that are never part of a word.
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^`{|}~"


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: printable bytes stand for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class _SpaceMeetsSpace(Exception):
    """White space beside a space: the two may form one piece, so the text can't be cut there."""


class _Chunks(dict):
    """Ids of chunks as little-endian unsigned 32-bit integers, encoded when first asked for.

    With ``plain`` given, each chunk stands for itself after a space. When the memory is full, chunks
    that were not asked for since it was last half full are forgotten.
    """

    def __init__(self, tokenizer, folds_case: bool, plain: _Chunks | None = None, lexicon=None):
        super().__init__()
        self._older: dict[str, bytes] = {}
        self._lexicon = lexicon
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._letters = _byte_letters()
        self._folds_case = folds_case
        self._lead, self._plain = (" ", plain) if plain is not None else ("", self)
        self._lead_letter = self._lead.translate(self._letters)

    def _encode(self, chunk: str) -> bytes:
        if chunk.isalpha():
            if self._folds_case:
                if "Σ" in chunk or "İ" in chunk or not is_normalized("NFC", chunk):
                    return self._encode_pieces(chunk)
                if (lowered := chunk.lower()) != chunk:
                    return self[lowered]
                if self._lexicon is not None and (ids := self._lexicon.get(chunk)) is not None:
                    return ids
            # One piece: straight to the merges, without the library's search for pieces.
            piece = chunk if chunk.isascii() else chunk.encode().decode("latin-1").translate(self._letters)
            return array("I", [t.id for t in self._merge(self._lead_letter + piece)]).tobytes()
        if self._lead and (chunk[:1].isspace() or chunk[-1:].isspace() or not chunk):
            raise _SpaceMeetsSpace
        word = chunk.rstrip(_MARKS)
        if word != chunk and word.isalpha() and (not self._folds_case or word.lower().isalpha()):
            # A run of letters and the marks after it are separate pieces, so "word," shares the entry of "word".
            return self[word] + self._plain[chunk[len(word):]]
        return self._encode_pieces(chunk)

    def _encode_pieces(self, chunk: str) -> bytes:
        return array("I", self._tokenizer.encode(self._lead + chunk, add_special_tokens=False).ids).tobytes()

    def __missing__(self, chunk: str) -> bytes:
        if "\n" in chunk:
            before, line_end, after = chunk.partition("\n")
            if before and after and not (chunk[0].isspace() or before[-1].isspace() or after[0].isspace() or after[-1].isspace()):
                # A single line end between words is a piece, too. The same two words rarely meet there again.
                return self[before] + self._plain[line_end] + self._plain[after]
        ids = self._older.pop(chunk, None) if self._older else None
        if ids is None:
            ids = self._encode(chunk)
        if len(self) >= MAX_CHUNKS // 2:
            self._older = dict(self)
            self.clear()
        self[chunk] = ids
        return ids


class TextEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does, without truncation or padding.

    ``lexicon`` may know the ids of words; it needs ``get(word)``, which returns None for others.
    """

    def __init__(self, path: str, lexicon=None):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self._tokens = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        self._added = [t["content"] for t in spec["added_tokens"]]
        # The byte-level tokenizer has no normalizer and keeps white space; the word tokenizer lower-cases and drops it.
        self._drops_space = spec["normalizer"] is not None
        self.chunks = _Chunks(self.tokenizer, self._drops_space, lexicon=lexicon if self._drops_space else None)
        self._spaced = _Chunks(self.tokenizer, self._drops_space, self.chunks)

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` (null: empty) as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if any(token in text for token in self._added):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if self._drops_space:
            return b"".join(map(self.chunks.__getitem__, text.replace("\n", " ").split(" ")))
        first, *rest = text.split(" ")
        if not first[-1:].isspace():
            try:
                return self.chunks[first] + b"".join(map(self._spaced.__getitem__, rest))
            except _SpaceMeetsSpace:
                pass
        return b"".join(map(self.chunks.__getitem__, _SPACED_CHUNKS.findall(text)))

    def decode(self, ids: bytes) -> str:
        """What ``Tokenizer.decode(ids, skip_special_tokens=False)`` returns for ids from ``encode``."""
        if self.tokenizer.decoder is not None:
            return self.tokenizer.decode(memoryview(ids).cast("I").tolist(), skip_special_tokens=False)
        # Without a decoder the library joins the tokens with spaces.
        return " ".join(map(self._tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file; its chunk memory lasts as long as the worker."""
    return TextEncoder(path)
