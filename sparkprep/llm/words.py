"""Text columns as bytes, and 64-bit fingerprints of words and word n-grams, in numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return.  Fingerprints depend on the bytes alone, so they agree between tasks and runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK = 1 << 20
_ODD = 0x9E3779B97F4A7C15
_ODD_INVERSE = pow(_ODD, -1, 1 << 64)

IN_WORD = np.ones(256, bool)
IN_WORD[[0x20, *range(0x09, 0x0E)]] = False


# For matching that ignores punctuation: letters, digits and all bytes beyond ASCII.
IN_PLAIN_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


CODES = mix(np.arange(1, 257, dtype=np.uint64))
FOLDED_CODES = CODES.copy()
FOLDED_CODES[ord("A"):ord("Z") + 1] = CODES[ord("a"):ord("z") + 1]


def _powers(base: int) -> np.ndarray:
    out = np.full(_BLOCK, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int) -> np.ndarray:
    if base not in _POWERS:
        _POWERS[base] = _powers(base)
    return _POWERS[base]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and the offset where each row starts; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                in_word: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each row's first word (one more at the end)."""
    inside = in_word[data]
    before, here = np.append(False, inside), np.append(inside, False)
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(here & (cut | ~before))
    ends = np.flatnonzero(before & (cut | ~here))
    return starts, ends, np.searchsorted(starts, offsets)


def _prefix_sums(data: np.ndarray, at: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Sum of code(byte i) * ODD^i over all bytes before each of the ascending positions ``at``."""
    out, carry = np.zeros(len(at), np.uint64), np.uint64(0)
    for lo in range(0, len(data), _BLOCK):
        block = codes[data[lo:lo + _BLOCK]]
        block *= powers(_ODD)[:len(block)]
        block *= np.uint64(pow(_ODD, lo, 1 << 64))
        np.cumsum(block, out=block)
        a, b = np.searchsorted(at, [lo + 1, lo + len(block) + 1])
        out[a:b] = block[at[a:b] - lo - 1] + carry
        carry = carry + block[-1]
    return out


def range_fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                       codes: np.ndarray = CODES) -> np.ndarray:
    """Fingerprint of each byte range; both bounds ascend."""
    with np.errstate(over="ignore"):
        h = _prefix_sums(data, ends, codes) - _prefix_sums(data, starts, codes)
        for lo in range(0, len(data), _BLOCK):
            a, b = np.searchsorted(starts, [lo, lo + _BLOCK])
            h[a:b] *= powers(_ODD_INVERSE)[starts[a:b] - lo]
            h[a:b] *= np.uint64(pow(_ODD_INVERSE, lo, 1 << 64))
        return mix(h + (ends - starts).astype(np.uint64))


def slices(offsets: np.ndarray, size: int):
    """Row ranges of about ``size`` bytes each; a longer row is a range of its own."""
    lo = 0
    while lo < len(offsets) - 1:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        yield lo, hi
        lo = hi


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Fingerprint of every run of n consecutive words."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    last = len(words) - n + 1
    with np.errstate(over="ignore"):
        h = words[:last].copy()
        for k in range(1, n):
            h *= np.uint64(_ODD)
            h += words[k:k + last]
        return mix(h)


def shingle_set(words: np.ndarray, n: int, grams: np.ndarray | None = None) -> np.ndarray:
    """Ascending distinct n-grams of one text; a shorter text is one shingle, an empty one none."""
    if len(words) == 0:
        return np.zeros(0, np.uint64)
    if len(words) < n:
        return ngrams(words, len(words)) ^ np.uint64(len(words))
    s = np.sort(ngrams(words, n) if grams is None else grams[:len(words) - n + 1])
    return s[np.append(True, s[1:] != s[:-1])]
