"""Find passages within an edit distance budget, using the q-gram lemma (Rasmussen et al., 2006).

An edit changes at most q of a passage's q-grams, and k edits keep an alignment within k + 1 adjacent
diagonals. So a passage of length n can only match in a band of diagonals that contains at least
n + 1 - (k + 1) q shared q-grams. Only those bands are aligned, with no false negatives.

Overlapping passages share their q-grams: each is indexed once, and a band's hits are counted in a
sliding window over every offset of the indexed text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gatemeter.llm.hashing import concat_ranges, rolling_hashes

_MOST_HITS = 2**20
_BANDS_PER_BATCH = 4096


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@dataclass(frozen=True)
class PassageIndex:
    """Concatenated texts, their passages, and a hash table of q-gram positions.

    ``text_starts``, ``lengths`` and ``budgets`` have one entry per text; the length and budget apply
    to all its passages. ``starts``, ``owners`` (the text index) and ``fingerprints`` have one entry
    per passage.
    """

    q: int
    characters: np.ndarray
    text_starts: np.ndarray
    lengths: np.ndarray
    budgets: np.ndarray
    starts: np.ndarray
    owners: np.ndarray
    fingerprints: np.ndarray
    shift: int
    slot_starts: np.ndarray
    grams: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: list[str],
        budgets: list[int],
        q: int,
        window_size: int | None = None,
    ) -> PassageIndex:
        """Index each text's distinct windows of ``window_size``, or the whole text if it has none.

        Passages are numbered in order, and each needs at least ``q * (budget + 1)`` characters.
        """
        sizes = np.array([len(text) for text in texts])
        lengths = np.minimum(sizes, window_size or sizes)
        text_starts = np.cumsum(sizes) - sizes
        characters = to_code_points("".join(texts))
        starts, fingerprints = [], []
        for start, size, length in zip(text_starts, sizes, lengths.tolist()):
            window_hashes = rolling_hashes(characters[start : start + size], length)
            first_occurrences = np.sort(np.unique(window_hashes, return_index=True)[1])
            starts.append(start + first_occurrences)
            fingerprints.append(window_hashes[first_occurrences])
        positions = concat_ranges(text_starts, sizes - q + 1)
        grams = rolling_hashes(characters, q)[positions]
        order = np.argsort(grams)
        slot_bits = len(grams).bit_length() + 1
        slot_sizes = np.bincount(
            (grams >> (64 - slot_bits)).astype(np.int64), minlength=2**slot_bits
        )
        return cls(
            q=q,
            characters=characters,
            text_starts=text_starts,
            lengths=lengths,
            budgets=np.array(budgets),
            starts=np.concatenate(starts),
            owners=np.repeat(
                np.arange(len(texts), dtype=np.int32), list(map(len, starts))
            ),
            fingerprints=np.concatenate(fingerprints).view(np.int64),
            shift=64 - slot_bits,
            slot_starts=np.append(0, np.cumsum(slot_sizes)).astype(np.int32),
            grams=grams[order],
            offsets=positions[order].astype(np.int32),
        )

    @property
    def stride(self) -> int:
        """The distance between band starts. Bands are twice as wide, so any alignment fits in one."""
        return int(self.budgets.max()) + 1

    @property
    def reach(self) -> int:
        """The maximum number of text characters that one band covers."""
        return int(self.lengths.max()) + 2 * self.stride

    def search(self, text: np.ndarray) -> list[tuple[int, int, int]]:
        """Return (passage index, match end, edit distance) for each band that contains a match.

        A text with too many hits to count at once is searched recursively in overlapping halves.
        """
        grams = rolling_hashes(text, self.q)
        slots = (grams >> self.shift).view(np.int64)
        entry_starts = self.slot_starts[slots]
        counts = self.slot_starts[1:][slots] - entry_starts
        if counts.sum() > _MOST_HITS and len(text) > 3 * self.reach:
            split = (len(text) - self.reach) // 2
            right_matches = [
                (passage, split + end, distance)
                for passage, end, distance in self.search(text[split:])
            ]
            return self.search(text[: split + self.reach]) + right_matches

        positions = np.flatnonzero(counts)
        entries = concat_ranges(entry_starts[positions], counts[positions])
        positions = np.repeat(positions, counts[positions])
        is_hit = self.grams[entries] == grams[positions]
        passages, diagonals = self._promising_bands(entries[is_hit], positions[is_hit])
        return [
            match
            for start in range(0, len(passages), _BANDS_PER_BATCH)
            for batch in [slice(start, start + _BANDS_PER_BATCH)]
            for match in self._align(text, passages[batch], diagonals[batch])
        ]

    def _promising_bands(
        self, entries: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage and lowest diagonal of each band that meets the lemma's hit threshold."""
        offsets, margin = self.offsets[entries], len(self.characters) + self.stride
        upper_band_keys = (positions - offsets + margin) // self.stride << 32 | offsets
        keys = np.sort(np.append(upper_band_keys, upper_band_keys - 2**32))
        keys = keys[np.diff(keys, prepend=-1) > 0]
        bands, offsets = keys >> 32, keys & (2**32 - 1)
        text_ids = self.text_starts.searchsorted(offsets, "right") - 1
        span = self.lengths[text_ids] - self.q
        min_hits = span + 1 - self.budgets[text_ids] * self.q
        last_required_keys = np.append(keys, 2**62).take(
            np.arange(len(keys)) + min_hits - 1, mode="clip"
        )
        # Each hit is the first one in the windows that start after the previous hit. Of those, the
        # windows that start at most ``slack`` before it also contain the last required hit.
        slack = np.minimum(
            span - (last_required_keys - keys), np.diff(keys, prepend=-1) - 1
        )
        slack = np.minimum(slack, offsets - self.text_starts[text_ids])
        bands, offsets, slack = (
            values[slack >= 0] for values in (bands, offsets, slack)
        )
        first_passages = self.starts.searchsorted(offsets - slack)
        counts = self.starts.searchsorted(offsets, "right") - first_passages
        passages = concat_ranges(first_passages, counts)
        return (
            passages,
            np.repeat(bands, counts) * self.stride - margin + self.starts[passages],
        )

    def _align(
        self, text: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> list[tuple[int, int, int]]:
        """Run a banded semi-global alignment of each passage and return the matches within budget."""
        text_ids = self.owners[passages]
        starts = self.starts[passages]
        band_width = 2 * self.stride
        lengths = self.lengths[text_ids]
        positions = np.arange(self.reach)[:, None] + diagonals
        regions = np.where(
            (positions >= 0) & (positions < len(text)),
            text.take(positions, mode="clip"),
            0,
        )
        distances = np.zeros(
            (band_width, len(passages)), np.min_scalar_type(self.reach)
        )
        insertion_counts = [2**power for power in range((band_width - 1).bit_length())]
        for row in range(lengths.max()):
            characters = self.characters.take(starts + row, mode="clip")
            next_row = distances + (regions[row : row + band_width] != characters)
            np.minimum(next_row[:-1], distances[1:] + 1, out=next_row[:-1])
            for count in insertion_counts:
                np.minimum(
                    next_row[count:], next_row[:-count] + count, out=next_row[count:]
                )
            np.copyto(distances, next_row, where=row < lengths)
        min_distances = distances.min(axis=0)
        ends = diagonals + lengths + distances.argmin(axis=0)
        within_budget = min_distances <= self.budgets[text_ids]
        return list(
            zip(
                passages[within_budget].tolist(),
                ends[within_budget].tolist(),
                min_distances[within_budget].tolist(),
            )
        )
