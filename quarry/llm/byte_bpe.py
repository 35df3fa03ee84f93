"""Byte-level BPE tokens of a tokenizer.json file, encoded fast.

The vocabulary is read from the file and handed to an encoder that only keeps merge ranks;
for vocabularies whose ids follow the merge order this gives the same tokens as the
library the file is written for, several times faster. That library takes over for texts with
very long runs of white space, on which the fast encoder's pattern runs out of stack.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Split pattern of byte-level vocabularies of this family.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White-space characters in a row that the fast encoder still takes.
LONGEST_BLANK = 50_000
_BLANK = re.compile(r"\s+")


def _byte_letters() -> dict[str, int]:
    """Letters that stand for bytes in the file: printable ones for themselves, the rest from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder for one tokenizer.json; its added tokens are recognised inside texts."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        kind = spec["pre_tokenizer"]
        if spec["model"]["type"] != "BPE" or kind["type"] != "ByteLevel" or kind["add_prefix_space"] or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        letters, self.added = _byte_letters(), {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self.added}
        self._encoder = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.added)
        sizes = {i: len(t) for t, i in ranks.items()} | {i: len(t.encode()) for t, i in self.added.items()}
        self.sizes = np.zeros(max(sizes) + 1, np.int64)
        self.sizes[list(sizes)] = list(sizes.values())
        self.end = max(self.added.values(), default=0)
        self._path, self._library = path, None

    def encode(self, text: str) -> list[int]:
        if len(text) > LONGEST_BLANK and any(m.end() - m.start() > LONGEST_BLANK for m in _BLANK.finditer(text)):
            self._library = self._library or Tokenizer.from_file(self._path)
            return self._library.encode(text, add_special_tokens=False).ids
        if any(token in text for token in self.added):
            return self._encoder.encode(text, allowed_special="all")
        return self._encoder.encode_ordinary(text)


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """The encoder for a file, read once per process."""
    return ByteBpe(path)
