"""Approximate string matching for many short patterns, using a q-gram filter and banded alignment.

A pattern of ``n`` characters that occurs with at most ``k`` edits keeps at least
``n + 1 - q * (k + 1)`` of its q-grams, and they lie on ``k + 1`` adjacent diagonals. Counting
hits in overlapping bands of diagonals therefore has no false negatives (Rasmussen et al., 2006).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from leadflow.llm.arrays import (
    lengths_to_offsets,
    group_indices,
    chunk_slices,
    concat_ranges,
)

# Batch sizes for hit counting and band alignment.
HITS_AT_ONCE = 2**20
BANDS_AT_ONCE = 2**11
_MULTIPLIER = np.uint32(0x9E3779B1)
_DIAGONAL_BITS = 36
_NO_CHARACTER = np.uint32(0xFFFFFFFF)


class Occurrences(NamedTuple):
    """Parallel arrays holding the text index, pattern index, span and edit distance of each match."""

    text: np.ndarray
    pattern: np.ndarray
    start: np.ndarray
    end: np.ndarray
    edits: np.ndarray


class PatternIndex:
    """A q-gram index over patterns given as slices of ``characters``, each with an edit budget.

    Each budget must leave at least one q-gram intact: ``q * (budget + 1) <= length``.
    """

    def __init__(
        self,
        characters: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        budgets: np.ndarray,
        q: int,
    ):
        self.characters = characters
        self.starts = starts
        self.lengths = lengths
        self.budgets = budgets
        self.q = q
        self._needed_hits = lengths + 1 - q * (budgets + 1)
        self._fewest_hits = int(self._needed_hits.min(initial=HITS_AT_ONCE))
        self._half_band = 2 ** int(budgets.max(initial=0)).bit_length()
        self._reach = int(lengths.max(initial=0)) + self._half_band

        n_qgrams = lengths - q + 1
        self._bits = min(len(characters).bit_length() + 5, 22)
        slots = self._slots(characters)[concat_ranges(starts, n_qgrams)]
        # Adding a text position to a key gives the pattern index and diagonal packed into one integer.
        self._gram_keys = (
            (group_indices(n_qgrams) << _DIAGONAL_BITS) - concat_ranges(0, n_qgrams)
        )[np.argsort(slots)]
        self._slot_offsets = lengths_to_offsets(
            np.bincount(slots, minlength=2**self._bits)
        ).astype(np.int32)
        self._slot_used = np.diff(self._slot_offsets) > 0

    def search(
        self, characters: np.ndarray, offsets: np.ndarray
    ) -> Iterator[Occurrences]:
        """Yield each band's best match within the edit budget, if any. Positions are relative to ``characters[0]``."""
        for bands in self._promising_bands(characters, offsets):
            for start in range(0, bands.shape[1], BANDS_AT_ONCE):
                yield self._align(
                    characters, offsets, *bands[:, start : start + BANDS_AT_ONCE]
                )

    def _slots(self, characters: np.ndarray) -> np.ndarray:
        """Hash each q-gram to a table slot. Collisions only add hits, so they cannot cause false negatives."""
        n_qgrams = max(len(characters) - self.q + 1, 0)
        hashes = np.zeros(n_qgrams, np.uint32)
        for shift in range(self.q):
            hashes += characters[shift : shift + n_qgrams]
            hashes *= _MULTIPLIER
        return hashes >> np.uint32(32 - self._bits)

    def _promising_bands(
        self, characters: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield candidate bands that meet the hit threshold, as stacked text, pattern and lowest-diagonal arrays."""
        slots = self._slots(characters)
        positions = np.flatnonzero(self._slot_used.take(slots))
        slot_starts = self._slot_offsets[slots[positions]]
        counts = self._slot_offsets[slots[positions] + 1] - slot_starts

        # Pad between texts along the diagonal axis so that no band counts hits from two texts.
        padding = self._reach + 2 * self._half_band
        padded_offsets = offsets + padding * np.arange(len(offsets))
        padded_positions = positions + padding * (
            1 + group_indices(np.diff(np.searchsorted(positions, offsets)))
        )

        for chunk in chunk_slices(counts, HITS_AT_ONCE):
            window = slice(chunk.start, chunk.stop + self._reach)
            hits = self._gram_keys.take(
                concat_ranges(slot_starts[window], counts[window])
            )
            hits += np.repeat(padded_positions[window], counts[window])
            hits &= -self._half_band
            pattern_ids, lowest = np.divmod(self._full_bands(hits), 2**_DIAGONAL_BITS)
            text_ids = np.searchsorted(padded_offsets, lowest, "right") - 1
            yield np.stack([text_ids, pattern_ids, lowest - padding * (text_ids + 1)])

    def _full_bands(self, hits: np.ndarray) -> np.ndarray:
        """Return the half bands that meet the hit threshold when combined with the next half band.

        ``hits`` must already be rounded down to half-band boundaries.
        """
        hits.sort()
        shifted = hits[self._fewest_hits - 1 :]
        bands = np.unique(
            hits[: len(shifted)][shifted - hits[: len(shifted)] <= self._half_band]
        )
        counts = np.searchsorted(
            hits, bands + self._half_band, "right"
        ) - np.searchsorted(hits, bands)
        return bands[counts >= self._needed_hits[bands >> _DIAGONAL_BITS]]

    def _align(
        self,
        characters: np.ndarray,
        offsets: np.ndarray,
        text_ids: np.ndarray,
        pattern_ids: np.ndarray,
        lowest: np.ndarray,
    ) -> Occurrences:
        """Align each pattern to the substring with the lowest edit distance in its band, vectorised across bands.

        Each dynamic programming cell stores ``edits * width`` plus the diagonal where its path started.
        """
        width = 3 * self._half_band
        lowest = lowest - self._half_band
        lengths = self.lengths[pattern_ids]
        positions = lowest + np.arange(lengths.max() + width)[:, None]
        in_bounds = (positions >= offsets[text_ids]) & (
            positions < offsets[text_ids + 1]
        )
        text_chars = np.where(
            in_bounds, characters.take(positions, mode="clip"), _NO_CHARACTER
        )

        diagonal = np.arange(width, dtype=np.int32)[:, None]
        edit_cost = np.int32(width)
        cells = np.repeat(diagonal, len(pattern_ids), axis=1)
        final_cells = np.empty_like(cells)
        for row in range(lengths.max()):
            pattern_chars = self.characters.take(
                self.starts[pattern_ids] + row, mode="clip"
            )
            deletion_costs = cells[1:] + edit_cost
            cells += (text_chars[row : row + width] != pattern_chars) * edit_cost
            np.minimum(cells[:-1], deletion_costs, out=cells[:-1])
            cells = (
                np.minimum.accumulate(cells - diagonal * edit_cost, axis=0)
                + diagonal * edit_cost
            )
            final_cells[:, lengths == row + 1] = cells[:, lengths == row + 1]

        edits, start_diagonals = np.divmod(final_cells.min(axis=0), width)
        starts = np.maximum(lowest + start_diagonals, offsets[text_ids])
        ends = np.minimum(
            lowest + final_cells.argmin(axis=0) + lengths, offsets[text_ids + 1]
        )
        within_budget = edits <= self.budgets[pattern_ids]
        return Occurrences(
            *(
                values[within_budget]
                for values in (text_ids, pattern_ids, starts, ends, edits)
            )
        )
