"""Shingling, SuperMinHash signatures (Ertl, 2017) and exact Jaccard comparison of small groups."""

from collections.abc import Iterator, Sequence

import numpy as np

from gatemeter.llm.hashing import splitmix64, rolling_hashes, hash_words

_FRACTION_BITS = 40
_EMPTY_SLOT = np.uint64(2**64 - 1)
_COLUMN_BATCH_SIZE = 2048


def hash_shingles(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted hashes of a text's distinct word shingles, after ASCII lowercasing.

    A text shorter than ``shingle_size`` words is one shingle, and a text without words has none.
    """
    word_hashes = hash_words(text.lower())
    shingles = np.sort(
        rolling_hashes(word_hashes, max(1, min(shingle_size, len(word_hashes))))
    )
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def compute_signatures(sets: Sequence[np.ndarray], num_slots: int) -> np.ndarray:
    """Return one SuperMinHash signature of ``num_slots`` values for each set.

    Each element generates its own permutation of the slots, and its candidate value for the slot
    at rank j is j plus a random fraction. An element that is the minimum of one slot is thus less
    likely to be the minimum of another, which lowers the variance. Ranks are processed in order,
    and a set exits early once all its slots are filled, because later ranks only give larger values.
    """
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    signatures = np.full((len(sets), num_slots), _EMPTY_SLOT)
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1)), len(elements)
    )
    offsets = np.arange(len(elements)) * num_slots
    for rank in range(num_slots):
        if not len(elements):
            break
        hashes = splitmix64(elements, rank + 1)
        swap_distances = (hashes >> _FRACTION_BITS) * (num_slots - rank) >> (
            64 - _FRACTION_BITS
        )
        swap_indices = offsets + rank + swap_distances.astype(np.int64)
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[offsets + rank]
        candidates = (hashes & (2**_FRACTION_BITS - 1)) | (rank << _FRACTION_BITS)
        np.minimum.at(signatures.reshape(-1), set_ids * num_slots + slots, candidates)
        is_active = (signatures.max(axis=1) == _EMPTY_SLOT)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        offsets = offsets[is_active]
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key per signature and band, hashed from the band's index and values."""
    bands = signatures.reshape(len(signatures), num_bands, -1)
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(signatures), 1))
    for row in range(bands.shape[2]):
        keys = splitmix64(keys) ^ bands[:, :, row]
    return keys.view(np.int64)


def find_spanning_edges(
    sets: Sequence[np.ndarray], threshold_pct: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(member, root)`` index pairs, where the root is a connected component's lowest index.

    Two sets are adjacent if their Jaccard similarity is at least ``threshold_pct`` percent.
    """
    sizes = np.array([len(members) for members in sets])
    min_overlap = -(-threshold_pct * (sizes[:, None] + sizes) // (100 + threshold_pct))
    adjacency = _intersection_sizes(sets, sizes) >= min_overlap
    np.fill_diagonal(adjacency, False)
    unvisited = adjacency.any(axis=0)
    while unvisited.any():
        root = int(unvisited.argmax())
        unvisited[root], frontier = False, [root]
        while frontier := np.flatnonzero(
            adjacency[frontier].any(axis=0) & unvisited
        ).tolist():
            unvisited[frontier] = False
            yield from ((member, root) for member in frontier)


def _intersection_sizes(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Return the pairwise intersection sizes.

    Only elements that occur in several sets are counted, so the diagonal is not the set size.
    """
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    elements = elements[order]
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    is_first = np.append(True, elements[1:] != elements[:-1])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    num_columns = int(columns.max(initial=-1)) + 1
    overlaps = np.zeros((len(sets), len(sets)), np.int32)
    for start in range(0, num_columns, _COLUMN_BATCH_SIZE):
        low, high = np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE])
        incidence = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, num_columns - start)), np.float32
        )
        incidence[set_ids[low:high], columns[low:high] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps
