"""Words of many texts at once, as arrays of positions and 64-bit hashes.

Splitting and hashing run over the texts' bytes with numpy, so no Python
object is made for a word. A word is a run of bytes outside a set of
separators; bytes of non-ASCII characters are never separators.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Space and the control characters from tab to carriage return.
WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII character but digits and letters.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

_CHUNK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int) -> np.ndarray:
    out = np.full(_CHUNK + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE), _powers(_INVERSE)
_CODES = np.random.default_rng(20240301).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@dataclass
class Words:
    """``first[d]`` to ``first[d + 1]`` are the words of text ``d``; ``start``
    and ``end`` are byte positions in ``data``, where text ``d`` begins at
    ``offsets[d]``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def split_words(texts: pa.Array, separators: bytes = WHITESPACE, fold: bool = False, hashed: bool = True) -> Words:
    """Words of ``texts`` (from ``whole_texts``); ``fold``: A-Z count as a-z."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: offsets[-1]]
    gap = np.zeros(256, bool)
    gap[list(separators)] = True
    space = gap[data]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, offsets, none, none, np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint64))
    before, after = np.empty_like(space), np.empty_like(space)
    before[1:], after[:-1] = space[:-1], space[1:]
    filled = offsets[:-1][np.diff(offsets) > 0]
    before[filled] = True
    after[np.append(filled[1:], len(data)) - 1] = True
    start, end = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
    first = np.searchsorted(start, offsets)
    hashes = _hash(data, start, end, _CODES[_LOWER] if fold else _CODES) if hashed else np.zeros(0, np.uint64)
    return Words(data, offsets, start, end, first, hashes)


def _hash(data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Polynomial hashes from differences of prefix sums, a stretch at a time."""
    out = np.empty(len(start), np.uint64)
    low = 0
    while low < len(start):
        base = start[low]
        high = int(np.searchsorted(end, base + _CHUNK, "right"))
        if high <= low:  # one word longer than a stretch
            word = codes[data[base : end[low]]].tobytes()
            out[low] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            low += 1
            continue
        piece = codes[data[base : end[high - 1]]] * _UP[: end[high - 1] - base]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece, out=sums[1:])
        s, e = start[low:high] - base, end[low:high] - base
        out[low:high] = (sums[e] - sums[s]) * _DOWN[s]
        low = high
    return mix(out)


def window_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of all runs of ``length`` words within one text."""
    n = len(words.hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = words.hashes[:n].copy()
    for i in range(1, length):
        total *= np.uint64(_BASE)
        total += words.hashes[i : n + i]
    last = np.repeat(words.first[1:], words.counts)[:n]
    at = np.flatnonzero(np.arange(n) + length <= last)
    return at, mix(total[at])


def shingle_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every shingle of ``length`` words; a text of
    fewer words, but not none, is one shingle."""
    at, hashes = window_hashes(words, length)
    texts = words.text_of_word()[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < length))
    if not len(short):
        return texts, hashes
    own = [int(mix(np.array([len(w)], np.uint64) + np.bitwise_xor.reduce(w * _UP[1 : len(w) + 1]))[0]) for w in (words.hashes[words.first[d] : words.first[d + 1]] for d in short)]
    texts, hashes = np.concatenate([texts, short]), np.concatenate([hashes, np.array(own, np.uint64)])
    order = np.argsort(texts, kind="stable")
    return texts[order], hashes[order]
