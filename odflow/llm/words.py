"""Words of many texts at once, as numpy arrays.

A column of texts arrives as one UTF-8 buffer with row bounds. Words are
maximal runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, which is the same as splitting the decoded text at
those characters. Each word gets a 64-bit hash, and so does each run of
consecutive words; equal words have equal hashes everywhere. Two different
words share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BLOCK_BYTES = 1 << 18

_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C13
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base modulo 2**64, and of its inverse."""
    if len(_powers.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def _rolling(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[start:end] for each pair, from one prefix sum."""
    up, down = _power_table(len(values) + 1)
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=prefix[1:])
    return (prefix[ends] - prefix[starts]) * down[starts]


def text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, row bounds) of about ``size`` bytes each.

    A row longer than that is a block of its own. Null texts count as empty.
    """
    texts = texts.fill_null("")
    offset_type = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, offset_type)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield first, last, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def spans(solid: np.ndarray, cuts: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and count per row of the runs of solid bytes.

    cuts[i] says that a run may not continue from byte i - 1 to byte i; runs
    never continue over a row's bound.
    """
    if not len(solid):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(bounds) - 1, np.int64)
    apart = cuts.copy()
    apart[bounds[:-1][bounds[:-1] < len(solid)]] = True
    begins = solid.copy()
    begins[1:] &= ~solid[:-1] | apart[1:]
    finishes = solid.copy()
    finishes[:-1] &= ~solid[1:] | apart[1:]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.diff(np.searchsorted(starts, bounds))


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and count per row of the words of a block."""
    return spans(~IS_SPACE[data], np.zeros(len(data), bool), bounds)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span's bytes."""
    return mix(_rolling(_BYTE_CODES[data], starts, ends) + (ends - starts).astype(np.uint64))


def hash_windows(words: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hash of every run of ``length`` words inside one row.

    Returns the hashes and the index of each run's first word.
    """
    rows = np.repeat(np.arange(len(counts)), counts)
    last = len(words) - length
    if last < 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    starts = np.flatnonzero(rows[: last + 1] == rows[length - 1 :])
    return mix(_rolling(words, starts, starts + length)), starts
