"""Relative Lempel-Ziv parsing of passages against an indexed block of reference text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leadflow.llm.arrays import lengths_to_offsets, group_indices, concat_ranges


class ReferenceBlock:
    """A suffix array over distinct passages of space-separated words.

    Words are compared by value, not by hash. Each passage ends with a unique separator, so matches
    never cross passage boundaries.

    Args:
        is_repeated: Mask of passages that occur more than once in the corpus. These can match themselves.
    """

    def __init__(self, passages: pa.Array, is_repeated: np.ndarray):
        words = pc.split_pattern(passages, " ")
        encoded = words.flatten().dictionary_encode()
        lengths = pc.list_value_length(words).to_numpy()
        self.starts = lengths_to_offsets(lengths + 1)[:-1]
        self.ends = self.starts + lengths
        self.passage_at = group_indices(lengths + 1)
        self._repeated = is_repeated

        separators = len(encoded.dictionary) + np.arange(len(passages))
        self._ranks = [
            np.insert(encoded.indices.to_numpy(), np.cumsum(lengths), separators)
        ]
        while 2 ** (len(self._ranks) - 1) <= lengths.max():
            suffix_array = self._double_ranks()
        self._neighbours = np.empty((2, len(suffix_array)), np.int64)
        self._neighbours[:, suffix_array] = np.roll(suffix_array, 1), np.roll(
            suffix_array, -1
        )

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length of the longest word sequence starting at each position that also occurs elsewhere."""
        passage_ids = self.passage_at[positions]
        max_lengths = (self.ends[passage_ids] - positions) * self._repeated[passage_ids]
        for neighbours in self._neighbours[:, positions]:
            prefix_lengths = np.zeros(len(positions), np.int64)
            for level in reversed(range(len(self._ranks) - 1)):
                ranks = self._ranks[level]
                prefix_lengths += (
                    ranks[positions + prefix_lengths]
                    == ranks[neighbours + prefix_lengths]
                ) * 2**level
            max_lengths = np.maximum(max_lengths, prefix_lengths)
        return max_lengths

    def _double_ranks(self) -> np.ndarray:
        """Run one prefix-doubling step and return the suffix positions sorted by their new ranks."""
        ranks = self._ranks[-1]
        prefix_length = 2 ** (len(self._ranks) - 1)
        keys = ranks.astype(np.int64) << 32
        keys[:-prefix_length] += ranks[prefix_length:] + 1
        order = np.argsort(keys)
        keys = keys[order]
        new_ranks = np.zeros(len(ranks), np.int32)
        new_ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1])
        self._ranks.append(new_ranks)
        return order


def find_long_factors(
    block: ReferenceBlock, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged intervals of the block covered by duplicate sequences of at least ``min_words`` words.

    Parsing is vectorised across passages, taking the longest factor at each cursor. A greedy parse
    can split a long match in two, so this also checks every position inside a factor from which a
    window of ``min_words`` words extends past the factor's end.
    """
    cursors = block.starts
    last_starts = block.ends - min_words
    intervals = []
    while len(cursors):
        lengths = block.longest_match(cursors)
        ends = cursors + np.maximum(lengths, 1)
        first_crossing = np.maximum(cursors, ends - min_words) + 1
        crossing = concat_ranges(
            first_crossing,
            np.maximum(np.minimum(ends, last_starts + 1) - first_crossing, 0),
        )
        for positions, match_lengths in (
            (cursors, lengths),
            (crossing, block.longest_match(crossing)),
        ):
            intervals.append(
                np.stack([positions, positions + match_lengths])[
                    :, match_lengths >= min_words
                ]
            )
        cursors = ends[ends <= last_starts]
        last_starts = last_starts[ends <= last_starts]
    return merge_intervals(*np.hstack(intervals))


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in ascending order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_interval], max_ends[np.roll(is_new_interval, -1)]
