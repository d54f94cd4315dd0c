"""Vectorised 64-bit hashes of the words and byte strings of one text.

All hashes are the same in every process and on every machine, so they can
meet in a shuffle.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
#: One odd random number for each byte value.
BYTES = _RANDOM.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 2**64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes of words that only blanks (space, tab to carriage return) separate.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[32, *range(9, 14)]] = False
#: Bytes of words made of ASCII digits, ASCII letters and all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _powers_of(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, base, dtype=np.uint64))


@lru_cache(maxsize=4)
def _powers(n: int) -> np.ndarray:
    return _powers_of(BASE, n)


#: Powers that serve most texts; longer texts get their own.
_KEPT = {base: _powers_of(base, 2**16) for base in (BASE, _INVERSE)}


def _weights(base: int, n: int) -> np.ndarray:
    return _KEPT[base][:n] if n <= len(_KEPT[base]) else _powers_of(base, n)


def mixed(x: np.ndarray) -> np.ndarray:
    """``x`` with every input bit spread over all 64 output bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: bytes, word_bytes: np.ndarray = NOT_BLANK) -> np.ndarray:
    """A hash for each word of ``text`` in order, with A-Z lower-cased.
    Words are the longest runs of bytes marked in ``word_bytes``."""
    data = _LOWER[np.frombuffer(text, dtype=np.uint8)]
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = word_bytes[data]
    edges = np.flatnonzero(np.diff(inside))
    lengths = edges[1::2] - edges[::2]
    if not len(lengths):
        return np.zeros(0, dtype=np.uint64)
    starts = np.cumsum(lengths) - lengths
    data = data[inside[1:-1].astype(bool)]
    at = np.arange(len(data)) - np.repeat(starts, lengths)
    longest = 1 << int(lengths.max() - 1).bit_length()
    return mixed(np.add.reduceat(BYTES[data] * _powers(longest)[at], starts))


def runs_of(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(BASE) + words[k : k + n]
    return mixed(out)


def running_sums(data: np.ndarray) -> np.ndarray:
    """What ``substrings`` needs of the bytes ``data``: the sum of their
    numbers before each position, each weighted by its own position."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTES[data] * _weights(_INVERSE, len(data)), out=sums[1:])
    return sums


def substrings(sums: np.ndarray, length: int, at: np.ndarray | None = None) -> np.ndarray:
    """A hash for the ``length`` bytes that start at each position of a text
    with these ``running_sums``, or only at the positions ``at``. It is the
    difference of two sums, with the string's own position taken out."""
    if len(sums) <= length:
        return np.zeros(0, dtype=np.uint64)
    scale = _weights(BASE, len(sums) - 1)
    if at is None:
        return mixed((sums[length:] - sums[:-length]) * scale[length - 1 :])
    return mixed((sums[at + length] - sums[at]) * scale[at + length - 1])


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's ``bigint``."""
    return x.view(np.int64)


def texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null counts as empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]
