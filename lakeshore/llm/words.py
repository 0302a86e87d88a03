"""Words, lines and shingles of whole texts as 64-bit hashes, in numpy.

These helpers run inside Spark tasks on Arrow string columns. A word is a
maximal run of characters other than space and the control white space 9 to
13. Hashes of two different spans agree with a chance of about 2**-64.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes hashed in one go; the work arrays of a stretch stay in the CPU's cache.
_STRETCH = 1 << 17


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (MurmurHash3's finaliser)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def laid_out(column) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, each text followed by a line break,
    and where each text starts (one more entry than texts). Null is empty."""
    import pyarrow as pa

    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.empty(0, np.uint8)
    at = offsets - offsets[0]
    return np.insert(data, at[1:], 10), at + np.arange(len(at))


def spaces(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after its last."""
    edge = np.diff(np.concatenate(([True], spaces(data), [True])).view(np.int8))
    return np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A hash of each span's bytes; spans are ascending and don't overlap.

    The hash is a polynomial of scrambled bytes modulo 2**64, read off a
    running sum. ``fold_case`` treats A-Z as a-z.
    """
    table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        table[65:91] = table[97:123]
    out = np.empty(len(starts), np.uint64)
    power = back = np.empty(0, np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + _STRETCH, "right")))
        high = ends[j - 1]
        if high - low + 1 > len(power):
            power, back = _powers(high - low + 1, _BASE), _powers(high - low + 1, _INVERSE)
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(table[data[low:high]] * power[:high - low], out=total[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (total[b] - total[a]) * back[a] + (b - a).astype(np.uint64)
        i = j
    return mix(out)


def _powers(count: int, base: int) -> np.ndarray:
    power = np.full(max(count, _STRETCH + 1), np.uint64(base))
    power[0] = 1
    return np.multiply.accumulate(power)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive word hashes."""
    runs = np.full(max(0, len(words) - width + 1), np.uint64(width))
    for k in range(width):
        runs = runs * np.uint64(_BASE) + words[k:len(runs) + k]
    return mix(runs)


def text_words(column, fold_case: bool = True) -> list[np.ndarray]:
    """Word hashes of each text of an Arrow string array, in text order."""
    data, at = laid_out(column)
    starts, ends = word_spans(data)
    hashes = span_hashes(data, starts, ends, fold_case)
    bounds = np.searchsorted(starts, at)
    return [hashes[a:b] for a, b in zip(bounds, bounds[1:])]


def shingle_set(words: np.ndarray, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words.

    A text with fewer words has one shingle, the whole sequence; a text
    without words has none.
    """
    return np.unique(window_hashes(words, min(width, len(words)))) if len(words) else words


def run_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run ``words[start:end]`` of word hashes; runs may overlap."""
    power, back = _powers(len(words) + 1, _BASE), _powers(len(words) + 1, _INVERSE)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * power[:len(words)])))
    return mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))
