"""Token ids of a byte-level BPE tokenizer file, from a faster library.

The file's vocabulary lists its tokens in the order of their merges, which is all
that tiktoken needs; the ids are the same as those of the file's own library.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken

#: How byte-level BPE splits a text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: White space of this length is a piece that the pattern cannot match within its memory.
LONG_SPACE = 100_000
_LONG_SPACE = re.compile(rf"\s{{{LONG_SPACE},}}")


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteBpe:
    """Encodes texts as the tokenizer file does, without adding special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        of = _byte_characters()
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        ranks = {bytes(map(of.__getitem__, t)): i for t, i in described["model"]["vocab"].items() if t not in self.special}
        self._encoding = tiktoken.Encoding(path, pat_str=PIECES, mergeable_ranks=ranks, special_tokens=self.special)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; the strings of special tokens in it become these tokens."""
        if len(text) > LONG_SPACE and (found := _LONG_SPACE.search(text)):
            # All of it is one piece, but the last character before a word starts the next one.
            end = found.end() - (found.end() < len(text))
            space = self._encoding._encode_single_piece(text[found.start():end])
            parts = [self.encode(text[:found.start()]), space, self.encode(text[end:])]
            return np.concatenate([np.asarray(part, np.uint32) for part in parts])
        allowed = {s for s in self.special if s in text}
        return self._encoding.encode_to_numpy(text, allowed_special=allowed, disallowed_special=())


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """The encoder of a tokenizer file, built once per worker."""
    return ByteBpe(path)
