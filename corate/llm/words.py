"""Words of a text as arrays: byte classes, spans and stable 64-bit hashes.

Texts are handled as UTF-8 bytes.  A byte table says how each byte reads:
0 separates words, any other value is the byte as it counts (A-Z lower-cased).
Both word rules used here treat all non-ASCII bytes as word bytes, so a
character never falls apart.  Hashes depend on the bytes alone and are the same
in every process.
"""

from __future__ import annotations

import numpy as np


def _table(is_word) -> np.ndarray:
    table = np.array([b if is_word(b) else 0 for b in range(256)], dtype=np.uint8)
    table[65:91] = np.where(table[65:91] > 0, table[65:91] + 32, 0)
    return table


#: Words are runs of ASCII letters, digits and non-ASCII characters.
ALNUM = _table(lambda b: 48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123 or b >= 128)
#: Words are runs of anything but blank, tab, newline, vertical tab, form feed and carriage return.
NON_SPACE = _table(lambda b: b != 32 and not 9 <= b <= 13)
# A NUL byte is a word byte to NON_SPACE; 0 means separator in the table, so it reads as 32.
NON_SPACE[0] = 32

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_pow = _powers(int(_BASE), 1 << 14)
_inv = _powers(pow(int(_BASE), -1, 1 << 64), 1 << 14)


def _grow(n: int) -> None:
    global _pow, _inv
    if len(_pow) < n:
        size = 1 << (n - 1).bit_length()
        _pow = _powers(int(_BASE), size)
        _inv = _powers(pow(int(_BASE), -1, 1 << 64), size)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of each hash over the whole word."""
    h = h ^ (h >> np.uint64(32))
    h = h * _STEP
    return h ^ (h >> np.uint64(29))


def spans(data: bytes, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes as they count, word starts, word ends) of one text."""
    codes = table[np.frombuffer(data, dtype=np.uint8)]
    inside = np.zeros(len(codes) + 2, dtype=np.int8)
    inside[1:-1] = codes != 0
    edge = np.flatnonzero(inside[1:] != inside[:-1])
    return codes, edge[0::2], edge[1::2]


def hashes(data: bytes, table: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of one text, in order."""
    codes, start, end = spans(data, table)
    return span_hashes(codes, start, end)


def span_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    if not len(start):
        return np.empty(0, dtype=np.uint64)
    _grow(len(codes) + 1)
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[codes] * _pow[:len(codes)], out=total[1:])
    return mixed((total[end] - total[start]) * _inv[start])


def grams(words: np.ndarray, k: int) -> np.ndarray:
    """A hash of every run of ``k`` consecutive words; none if there are fewer."""
    n = len(words) - k + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = words[:n].copy()
    for i in range(1, k):
        out *= _BASE
        out += words[i:i + n]
    return mixed(out)
