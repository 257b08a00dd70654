"""Exact tokenisation with a bounded cache of word pieces.

Byte-pair encoding never merges across the boundaries that a tokenizer's
splitting rule draws, so a text can be cut at those boundaries and each distinct
piece encoded once. Natural text repeats its words, which makes this several
times cheaper than encoding whole texts. Tokenizers whose splitting rule is not
one of the two known here are given whole texts.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np

# White space as Unicode defines it; Python's \s also takes U+001C to U+001F.
_SPACE = "\t-\r \x85\xa0  -     　"
# Latin letters in composed form, but for the one whose lower case is two characters.
_LETTERS = "[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u024f]+"
# A run of them ends for certain before ASCII punctuation or white space.
_LATIN = f"{_LETTERS}(?=[!-/:-@\\[-`{{-~{_SPACE}]|\\Z)"
# A word takes one space before it; of a longer run of white space the last
# character stands apart, as in the byte-level splitting rule.
_SPACED_WORDS = re.compile(f" ?{_LATIN}| ?[^{_SPACE}]+|[{_SPACE}]+(?=[{_SPACE}][^{_SPACE}])|[{_SPACE}]+")
_WORDS = re.compile(f"{_LATIN}|[^{_SPACE}]+")
_ONE_WORD = re.compile(f" ?{_LETTERS}")
# Text without spaces comes in long pieces, which seldom repeat. Only shorter ones are
# kept, so a full cache takes about 200 MB whatever the texts.
CACHED_PIECES = 1_000_000
CACHED_PIECE_CHARS = 40


def _splitter(description: dict):
    """The function that cuts a text where this tokenizer never merges, or None."""
    pre, normalizer = description.get("pre_tokenizer") or {}, description.get("normalizer")
    if pre.get("type") == "ByteLevel" and pre.get("use_regex") and not pre.get("add_prefix_space") and not normalizer:
        return _SPACED_WORDS.findall
    steps = pre.get("pretokenizers") or [{}]
    drops_space = steps[0].get("type") == "Split" and steps[0].get("behavior") == "Removed" and steps[0].get("invert")
    if drops_space and steps[0]["pattern"].get("Regex", "").endswith(r"[^\s\p{L}\p{N}]+"):
        return _WORDS.findall
    return None


def _byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte:
    printable Latin-1 stands for itself, the other bytes take U+0100 onwards in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(0x100 + k) for k, b in enumerate(others)}


class TokenEncoder:
    """Encodes texts to the ids the tokenizer gives for them, without adding special tokens.

    A special token's own string inside a text, such as ``<|endoftext|>``, becomes its id, as
    the tokenizer has it. Ids come as little-endian unsigned integers of ``dtype`` (16 bits
    where the vocabulary allows it).
    """

    def __init__(self, path: str, cached_pieces: int = CACHED_PIECES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            description = json.load(file)
        added = description.get("added_tokens") or []
        # A text is first cut at these strings, unless a token also takes characters beside it.
        plain = not any(token[flag] for token in added for flag in ("single_word", "lstrip", "rstrip", "normalized"))
        self.split = _splitter(description) if plain else None
        self.vocabulary = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.dtype = np.dtype("<u2" if self.vocabulary <= 1 << 16 else "<u4")
        self.added = {token["content"]: token["id"].to_bytes(self.dtype.itemsize, "little") for token in added}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")").split
        self.cached_pieces = cached_pieces
        self.cache: dict[str, bytes] = {}

        self.lower = self.split == _WORDS.findall
        self.characters = _byte_characters()

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in found]

    def _encode_word(self, word: str) -> bytes:
        """One word of letters, which needs no further splitting, straight through the model."""
        text = word.lower() if self.lower else word
        if text.isascii():
            text = text.replace(" ", self.characters[0x20])
        else:
            text = "".join(map(self.characters.__getitem__, text.encode()))
        size = self.dtype.itemsize
        return b"".join([t.id.to_bytes(size, "little") for t in self.tokenizer.model.tokenize(text)])

    def _learn(self, pieces: list[str]) -> dict[str, bytes]:
        """Encode the pieces that the cache lacks and return the long ones, which it doesn't keep."""
        if len(self.cache) > self.cached_pieces:
            self.cache.clear()
        rest = []
        for piece in set(pieces).difference(self.cache):
            if len(piece) <= CACHED_PIECE_CHARS and _ONE_WORD.fullmatch(piece):
                self.cache[piece] = self._encode_word(piece)
            else:
                rest.append(piece)
        encoded = dict(zip(rest, self._encode(rest)))
        self.cache.update((piece, ids) for piece, ids in encoded.items() if len(piece) <= CACHED_PIECE_CHARS)
        return encoded

    def _encode_part(self, text: str) -> bytes:
        """The ids of a text without strings of special tokens."""
        pieces = self.split(text)
        try:
            return b"".join([self.cache[p] for p in pieces])
        except KeyError:
            long = self._learn(pieces)
            return b"".join([self.cache[p] if p in self.cache else long[p] for p in pieces])

    def encode(self, text: str | None) -> bytes:
        """The ids of one text; None counts as empty."""
        if not text:
            return b""
        if self.split is None:
            return self._encode([text])[0]
        if not any(content in text for content in self.added):
            return self._encode_part(text)
        return b"".join([self.added[part] if part in self.added else self._encode_part(part) for part in self.cut(text)])


_ENCODERS: dict[str, TokenEncoder] = {}


def encoder(path: str) -> TokenEncoder:
    """The encoder of a tokenizer file, made once in each process."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TokenEncoder(path)
    return _ENCODERS[path]
