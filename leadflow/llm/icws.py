"""Improved consistent weighted sampling (ICWS; Ioffe, 2010) and exact weighted Jaccard similarity.

Two weighted sets produce the same sample with probability equal to their weighted Jaccard
similarity: the sum of the element-wise minimum weights divided by the sum of the maximum weights.
"""

import numpy as np

from leadflow.llm.arrays import (
    GOLDEN_RATIO_64,
    group_sums,
    mix_hash,
    group_indices,
    chunk_slices,
)

_ELEMENTS_PER_CHUNK = 2**14


def weighted_samples(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return a row of ``n_samples`` hashes per non-empty set of 64-bit ``elements`` with positive ``weights``."""
    samples = np.empty((len(offsets) - 1, n_samples), np.uint64)
    seeds = np.arange(1, n_samples + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    for chunk in chunk_slices(np.diff(offsets), _ELEMENTS_PER_CHUNK):
        bounds = offsets[chunk.start : chunk.stop + 1]
        element_slice = slice(bounds[0], bounds[-1])
        starts = bounds[:-1] - bounds[0]
        set_ids = group_indices(np.diff(bounds))
        log_weights = np.log(weights[element_slice], dtype=np.float32)
        for sample_index, seed in enumerate(seeds):
            hashes = mix_hash(elements[element_slice] + seed)
            r, c, beta = _variates(hashes)
            t = np.floor(log_weights / r + beta)
            log_a = np.log(c) - r * (t - beta + 1)
            min_indices = np.flatnonzero(
                log_a == np.minimum.reduceat(log_a, starts)[set_ids]
            )
            min_indices = min_indices[np.searchsorted(min_indices, starts)]
            samples[chunk, sample_index] = hashes[min_indices] + t[min_indices].astype(
                np.int64
            ).view(np.uint64)
    return samples


def band_keys(samples: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each LSH band of ``band_size`` consecutive samples to a 64-bit key."""
    return (
        mix_hash(samples)
        .reshape(len(samples), samples.shape[1] // band_size, band_size)
        .sum(axis=2, dtype=np.uint64)
    )


class WeightedSets:
    """A batch of weighted sets that supports one-to-many Jaccard comparisons.

    Args:
        totals: Total weight of each set, which may include elements omitted because they are unique to it.
    """

    def __init__(
        self,
        elements: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        totals: np.ndarray,
    ):
        unique_elements, self._codes = np.unique(elements, return_inverse=True)
        self._weights = weights.astype(np.float64)
        self._offsets = offsets
        self._totals = totals
        self._scratch = np.zeros(len(unique_elements))

    def similarities(self, query_index: int, first_candidate: int) -> np.ndarray:
        """Return the weighted Jaccard similarity of set ``query_index`` to each set from ``first_candidate`` on."""
        query_slice = slice(self._offsets[query_index], self._offsets[query_index + 1])
        start = self._offsets[first_candidate]
        self._scratch[self._codes[query_slice]] = self._weights[query_slice]
        min_weights = np.minimum(
            self._scratch.take(self._codes[start:]), self._weights[start:]
        )
        self._scratch[self._codes[query_slice]] = 0
        intersection = group_sums(min_weights, self._offsets[first_candidate:] - start)
        return intersection / (
            self._totals[query_index] + self._totals[first_candidate:] - intersection
        )


def _variates(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Derive two Gamma(2, 1) variates and one uniform variate deterministically from each hash."""

    def to_uniform(bits: np.ndarray, shift: int, width: int) -> np.ndarray:
        bit_field = (bits >> np.uint64(shift)).astype(np.int32) & np.int32(2**width - 1)
        return (bit_field.astype(np.float32) + np.float32(0.5)) * np.float32(
            2.0**-width
        )

    rehashed = mix_hash(hashes)
    r = -np.log(to_uniform(hashes, 0, 21) * to_uniform(hashes, 21, 21))
    c = -np.log(to_uniform(rehashed, 0, 22) * to_uniform(rehashed, 32, 22))
    return r, c, to_uniform(hashes, 42, 21)
