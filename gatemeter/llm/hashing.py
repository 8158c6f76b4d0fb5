"""64-bit hashes of words and sliding windows, as NumPy arrays."""

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def splitmix64(seeds: np.ndarray, step: int = 1) -> np.ndarray:
    """Return the ``step``-th output of the SplitMix64 generator for each seed."""
    state = seeds + np.uint64(step * GOLDEN_GAMMA % 2**64)
    state = (state ^ (state >> 30)) * np.uint64(_FIRST_MULTIPLIER)
    state = (state ^ (state >> 27)) * np.uint64(_SECOND_MULTIPLIER)
    return state ^ (state >> 31)


def hash_words(text: bytes) -> np.ndarray:
    """Split the text on ASCII whitespace and hash each word."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` values by repeatedly doubling the span."""
    if len(values) < window_size:
        return np.empty(0, np.uint64)
    hashes, span = values.astype(np.uint64), 1
    while span < window_size:
        step = min(span, window_size - span)
        combined = hashes[:-step] * np.uint64(pow(GOLDEN_GAMMA, span, 2**64))
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes, span = combined, span + step
    return hashes * np.uint64(_FIRST_MULTIPLIER)


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
