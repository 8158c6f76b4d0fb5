"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, shingle_size):
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(1, len(words) - shingle_size + 1)) if words else ()
    return {tuple(words[start : start + shingle_size]) for start in starts}


def connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels


def duplicate_groups(texts, shingle_size, min_jaccard_percent):
    """Map each document ID to its shingle count and the smallest ID in its near-duplicate group."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= min_jaccard_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    labels = connected_components(shingle_sets, edges)
    return {
        doc_id: (len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in shingle_sets
    }


def without_repeats(texts, min_length):
    """Remove repeated substrings and return the removed spans and remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    sliding_windows = lambda data: (
        data[i : i + min_length] for i in range(len(data) - min_length + 1)
    )
    counts = Counter(window for data in encoded for window in sliding_windows(data))
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for start, window in enumerate(sliding_windows(data)):
            if counts[window] > 1:
                mask[start : start + min_length] = b"x" * min_length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (
                spans,
                bytes(byte for byte, is_removed in zip(data, mask) if not is_removed),
            )
        )
    return results


def maximal_repeats(rows, min_length):
    """Return each maximal repeat as its length and its sorted (doc_id, start) occurrences."""
    occurrences_by_substring = defaultdict(list)
    for doc_id, text in rows:
        data = (text or "").encode()
        for start in range(len(data)):
            for end in range(start + min_length, len(data) + 1):
                prev_byte = data[start - 1] if start else object()
                next_byte = data[end] if end < len(data) else object()
                occurrences_by_substring[data[start:end]].append(
                    (doc_id, start, prev_byte, next_byte)
                )
    return sorted(
        (len(substring), sorted(occ[:2] for occ in occurrences))
        for substring, occurrences in occurrences_by_substring.items()
        if len({occ[2] for occ in occurrences}) > 1
        and len({occ[3] for occ in occurrences}) > 1
    )
