"""Enhanced suffix arrays and longest common prefix (LCP) intervals (Abouelhoda et al., 2004)."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np

from gatemeter.llm.hashing import concat_ranges, rolling_hashes

# Sentinel for the preceding byte when there is none, or it differs among an interval's suffixes.
LEFT_DIVERSE = -1

# A run of adjacent suffixes: (LCP with the previous suffix, start rank, exclusive end rank,
# preceding byte).
SuffixRun = tuple[int, int, int, int]
SENTINEL_RUN = (0, 0, 0, LEFT_DIVERSE)


def common_prefix_length(first: bytes, second: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    size = min(len(first), len(second))
    difference = int.from_bytes(first[:size]) ^ int.from_bytes(second[:size])
    return size - (difference.bit_length() + 7) // 8


def find_maximal_intervals(
    suffixes: Iterable[tuple[bytes, int]], min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Find the maximal repeats in sorted ``(suffix, preceding byte)`` pairs.

    Yields ``(length, low, high)``, where the suffixes ranked in ``[low, high)`` are all occurrences
    of one repeat. Child intervals in the LCP interval tree are yielded before their parents.
    """

    def iter_leaf_runs() -> Iterator[SuffixRun]:
        prev_suffix = b""
        for rank, (suffix, prev_byte) in enumerate(suffixes):
            yield common_prefix_length(prev_suffix, suffix), rank, rank + 1, prev_byte
            prev_suffix = suffix

    return merge_runs(chain(iter_leaf_runs(), [SENTINEL_RUN]), min_length, [])


def merge_runs(
    runs: Iterable[SuffixRun], min_length: int, stack: list[SuffixRun]
) -> Iterator[tuple[int, int, int]]:
    """Merge runs of suffixes into LCP intervals, and yield those that are maximal repeats.

    Two runs merge when their LCP is at least the LCP of each with its other neighbour. If it is
    strictly greater, they form a complete interval, which is right-maximal. The interval is yielded
    if it is also left-maximal, that is, if its suffixes are not all preceded by the same byte.

    Runs that cannot be merged yet stay on ``stack``. Slices of an array can therefore be scanned
    independently, with a final pass over their stacks followed by ``SENTINEL_RUN``.
    """
    for run in runs:
        while len(stack) > 1 and stack[-1][0] >= (
            neighbour_lcp := max(run[0], stack[-2][0])
        ):
            (length, _, high, prev_byte), (left_lcp, low, _, left_prev_byte) = (
                stack.pop(),
                stack.pop(),
            )
            prev_byte = prev_byte if prev_byte == left_prev_byte else LEFT_DIVERSE
            stack.append((left_lcp, low, high, prev_byte))
            if (
                length > neighbour_lcp
                and length >= min_length
                and prev_byte == LEFT_DIVERSE
            ):
                yield length, low, high
        stack.append(run)


def find_longest_repeats(
    texts: Sequence[bytes], copies: Sequence[int], min_length: int
) -> list[tuple[int, int, int]]:
    """Return ``(text index, offset, length)`` for each position where a maximal repeat starts.

    Text ``i`` represents ``copies[i]`` identical texts. The result is sorted and contains only the
    longest repeat starting at each position.
    """
    suffix_array = sorted(
        (texts[index][offset:], prev_byte, index, offset)
        for index, offset, prev_byte in _iter_candidate_suffixes(
            texts, copies, min_length
        )
        for _ in range(min(copies[index], 2))
    )
    max_lengths = np.zeros(len(suffix_array), np.int64)
    intervals = list(
        find_maximal_intervals((entry[:2] for entry in suffix_array), min_length)
    )
    for length, low, high in reversed(intervals):
        max_lengths[low:high] = length
    return sorted(
        {
            (*entry[2:], size)
            for entry, size in zip(suffix_array, max_lengths.tolist())
            if size
        }
    )


def _iter_candidate_suffixes(
    texts: Sequence[bytes], copies: Sequence[int], min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Return ``(text index, offset, preceding byte)`` for suffixes that may start a maximal repeat.

    A subtree is pruned if its first ``min_length`` bytes occur only once or are always preceded by
    the same byte. Hash collisions can only add candidates, never remove them.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(text) for text in texts])
    text_starts = np.cumsum(sizes) - sizes
    window_counts = np.maximum(sizes - min_length + 1, 0)
    positions = concat_ranges(text_starts, window_counts)
    if not len(positions):
        return iter(())
    hashes = rolling_hashes(data, min_length)[positions]
    order = np.argsort(hashes)
    hashes = hashes[order]
    positions = positions[order]
    text_indices = np.repeat(np.arange(len(texts)), window_counts)[order]
    offsets = positions - text_starts[text_indices]
    prev_bytes = np.where(
        offsets > 0, data[positions - 1].astype(np.int16), LEFT_DIVERSE
    )

    group_starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    min_prev = np.minimum.reduceat(prev_bytes, group_starts)
    max_prev = np.maximum.reduceat(prev_bytes, group_starts)
    is_repeated = np.add.reduceat(np.array(copies)[text_indices], group_starts) > 1
    is_candidate = is_repeated & ((min_prev != max_prev) | (min_prev == LEFT_DIVERSE))
    mask = np.repeat(is_candidate, np.diff(group_starts, append=len(positions)))
    return zip(
        text_indices[mask].tolist(), offsets[mask].tolist(), prev_bytes[mask].tolist()
    )
