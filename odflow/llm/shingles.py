"""Sets of word shingles and their min-max signatures.

Min-max hashing keeps both the smallest and the largest value of a set under
each permutation. Each of the two agrees for two sets with a probability equal to
their Jaccard similarity, so half as many permutations give a signature of the
same length, and as the two vary against each other its estimate is steadier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from odflow.llm.words import LOWER, hash_spans, hash_windows, mix, text_blocks, word_spans

SHINGLE_WORDS = 5
BANDS = 40
ROWS_PER_BAND = 4
BIT_WORDS = -(-BANDS * ROWS_PER_BAND // 64)

_PERMUTATIONS = np.random.default_rng(11).integers(0, 2**63, BANDS * ROWS_PER_BAND // 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_hashes(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, hashes, row bounds in them) for blocks of texts.

    Shingles are runs of five words, with A-Z lower-cased, and repeat as often as
    in the text. A text of one to four words has one shingle, all of it; a null
    text or one without words has none.
    """
    for first, last, data, bounds in text_blocks(texts):
        data = LOWER[data]
        starts, ends, counts = word_spans(data, bounds)
        words = hash_spans(data, starts, ends)
        hashes, at = hash_windows(words, counts, SHINGLE_WORDS)
        before = np.cumsum(counts) - counts
        short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
        if len(short):
            whole = np.array([mix(words[a : a + n] * np.arange(2, 2 + n, dtype=np.uint64)).sum() + np.uint64(n) for a, n in zip(before[short], counts[short])], np.uint64)
            place = np.searchsorted(at, before[short])
            hashes = np.insert(hashes, place, mix(whole))
        sizes = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
        yield first, last, hashes, np.append(0, np.cumsum(sizes))


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    hashes = np.sort(hashes)
    return hashes[np.append(True, hashes[1:] != hashes[:-1])] if len(hashes) else hashes


def band_keys(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row, one key for each band, and the last bits of the signature, 64 in each integer.

    No row may be empty. Two sets of similarity s share a given key with probability
    s**4; at 0.75 they share none of the 40 with a probability of 3e-7.
    """
    low, high = [], []
    for factor in _PERMUTATIONS:
        permuted = hashes * factor
        low.append(np.minimum.reduceat(permuted, bounds[:-1]))
        high.append(np.maximum.reduceat(permuted, bounds[:-1]))
    values = mix(np.array(low + high))
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(bounds) - 1, axis=1)
    for row in range(ROWS_PER_BAND):
        keys = mix(keys + values[row::ROWS_PER_BAND])
    bits = np.zeros((64 * BIT_WORDS, len(bounds) - 1), np.uint8)
    bits[: len(values)] = values & np.uint64(1)
    return keys.T.copy(), np.packbits(bits.T.copy(), axis=1).view(np.uint64)
