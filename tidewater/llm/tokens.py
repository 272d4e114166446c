"""Token ids of texts by a byte-level BPE vocabulary file.

The file is one of the ``tokenizers`` library.  Its vocabulary is handed to ``tiktoken``,
which gives the same ids in about a third of the time.
"""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import tiktoken
import tokenizers

# Longer texts go to ``tokenizers``: a run of over a million blanks overflows the stack of ``tiktoken``.
LONGEST_TEXT = 500_000

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_symbols() -> dict[str, int]:
    """The characters that stand for bytes in the vocabulary file: printable ones for themselves, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a vocabulary file, loaded once per process."""
    with open(path, encoding="utf-8") as f:
        model = json.load(f)
    symbols = _byte_symbols()
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {
        bytes(symbols[c] for c in word): rank for word, rank in model["model"]["vocab"].items() if word not in special
    }
    return tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@cache
def _tokenizer(path: str, plain: bool) -> tokenizers.Tokenizer:
    """The same vocabulary in the ``tokenizers`` library; ``plain`` reads special tokens in texts as ordinary text."""
    out = tokenizers.Tokenizer.from_file(path)
    out.encode_special_tokens = plain
    return out


def token_ids(path: str, text: str, plain: bool = False) -> list[int]:
    """The ids of ``text``, without added tokens.  ``plain`` takes strings of special tokens as ordinary text."""
    if len(text) > LONGEST_TEXT:
        return _tokenizer(path, plain).encode(text, add_special_tokens=False).ids
    return encoding(path).encode_ordinary(text) if plain else encoding(path).encode(text, allowed_special="all")


def token_bytes(path: str, text: str | None) -> bytes:
    """All ids of ``text`` as little-endian unsigned 32-bit numbers; none for a null text."""
    return np.array(token_ids(path, text or ""), "<u4").tobytes()
