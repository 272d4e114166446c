"""64-bit hashes of the words of many texts at once, on numpy arrays.

A word is a run of characters other than space and the control characters 9 to 13,
with A-Z lower-cased.  All texts of a batch are hashed as one byte array: a prefix
sum of byte codes times powers of an odd number gives every word's hash without a
loop over words.  Two different words share a hash with a probability of about
2^-64, so sets of hashes stand for sets of words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

CHUNK_BYTES = 2_000_000
BASE = 0x9E3779B97F4A7C15 | 1

_codes = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
_codes[65:91] = _codes[97:123]  # A-Z hash as a-z
_separator = np.zeros(256, bool)
_separator[[32, 9, 10, 11, 12, 13]] = True
_any_separator = re.compile(rb"[ \t-\r]")


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_up = _powers(BASE, CHUNK_BYTES)
_down = _powers(pow(BASE, -1, 2**64), CHUNK_BYTES)


def _hash_chunk(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start offsets of the words in ``data``, of at most CHUNK_BYTES."""
    raw = np.frombuffer(data, np.uint8)
    edge = np.diff(_separator[raw].view(np.int8), prepend=1, append=1)
    start, end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_codes[raw] * _up[: len(raw)], out=total[1:])
    hashes = (total[end] - total[start]) * _down[start]
    return mixed(hashes + (end - start).astype(np.uint64)), start


def _hash_word(word: memoryview) -> np.ndarray:
    """The hash of a single word of any length, by sums over its chunks."""
    total, power = 0, 1
    for at in range(0, len(word), CHUNK_BYTES):
        codes = _codes[np.frombuffer(word[at : at + CHUNK_BYTES], np.uint8)]
        total += int((codes * _up[: len(codes)]).sum()) * power
        power = power * pow(BASE, CHUNK_BYTES, 2**64) % 2**64
    return mixed(np.array([(total + len(word)) % 2**64], np.uint64))


def _hash_long(data: bytes) -> np.ndarray:
    """Word hashes of a text longer than a chunk, cut where a word ends."""
    out, at = [], 0
    while at < len(data):
        stop = min(len(data), at + CHUNK_BYTES)
        if stop < len(data):
            stop = max(data.rfind(c, at, stop) for c in (b" ", b"\n", b"\t", b"\r", b"\v", b"\f"))
            if stop <= at:  # a single word fills the chunk
                end = _any_separator.search(data, at + 1)
                stop = end.start() if end else len(data)
                start = at + int(_separator[data[at]])
                out.append(_hash_word(memoryview(data)[start:stop]))
                at = stop
                continue
        out.append(_hash_chunk(data[at:stop])[0])
        at = max(stop, at + 1)
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def word_hashes(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """The word hashes of each text in order; none for a null text."""
    held: list[bytes] = []
    size = 0

    def flush() -> Iterator[np.ndarray]:
        hashes, start = _hash_chunk(b"\n".join(held))
        ends = np.cumsum([len(x) + 1 for x in held])
        yield from np.split(hashes, np.searchsorted(start, ends[:-1]))

    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if size + len(data) + 1 > CHUNK_BYTES and held:
            yield from flush()
            held, size = [], 0
        if len(data) >= CHUNK_BYTES:
            yield _hash_long(data)
            continue
        held.append(data)
        size += len(data) + 1
    if held:
        yield from flush()


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in order; fewer words count as one run, no words as none."""
    if not len(words):
        return words
    n = max(1, len(words) - size + 1)
    out = np.full(n, len(words) if len(words) < size else size, np.uint64)
    for k in range(min(size, len(words))):
        out = mixed(out * np.uint64(BASE) + words[k : k + n])
    return out
