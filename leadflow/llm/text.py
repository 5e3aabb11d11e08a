"""Vectorized word and character operations on batches of text, using NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leadflow.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    group_sums,
    mix_hash,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
)

# Process text in chunks of this size to keep each task's arrays small and cache-friendly.
CHUNK_BYTES = 2**19


def text_chunk_slices(
    texts: pa.Array, target_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return slices of about ``target_bytes`` each. Texts are never split; an oversized text gets its own slice."""
    return chunk_slices(pc.binary_length(texts).to_numpy() + 1, target_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split the input into non-empty batches with about ``target_bytes`` of ``text`` each."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in text_chunk_slices(batch["text"], target_bytes)
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are ASCII letters."""
    return (data | np.uint8(32)) - np.uint8(ord("a")) < 26


def is_digit(data: np.ndarray) -> np.ndarray:
    return data - np.uint8(ord("0")) < 10


def is_not_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII bytes that are neither letters nor digits."""
    return ~(is_letter(data) | is_digit(data) | (data > 127))


class Words:
    """Word boundaries for an array of non-null texts, split on separator bytes.

    Attributes:
        data, text_offsets: The concatenated UTF-8 bytes and the byte offset of each text.
        starts, ends: The start and end offsets of each word in ``data``.
        offsets, counts: The index of the first word and the word count for each text.
    """

    def __init__(
        self,
        texts: pa.Array,
        is_separator: Callable[[np.ndarray], np.ndarray] = is_space,
    ):
        self.data, self.text_offsets = from_binary(texts, np.uint8)
        in_word = ~is_separator(self.data)
        mid_word = np.zeros(len(in_word) + 1, bool)
        mid_word[1:-1] = in_word[1:] & in_word[:-1]
        mid_word[self.text_offsets] = False
        self.starts = np.flatnonzero(in_word & ~mid_word[:-1])
        self.ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_slices(self.data, self.starts, self.ends)

    def spaced(
        self, selection: np.ndarray | slice = slice(None)
    ) -> tuple[bytes, np.ndarray]:
        """Concatenate the selected words with a space after each, and return the bytes and word offsets."""
        starts = self.starts[selection]
        lengths = (self.ends - self.starts)[selection] + 1
        data = self.data.take(concat_ranges(starts, lengths), mode="clip")
        offsets = lengths_to_offsets(lengths)
        data[offsets[1:] - 1] = ord(" ")
        return data.tobytes(), offsets


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte slice, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_blocks(block_starts: np.ndarray, slice_ends: np.ndarray) -> np.ndarray:
        remaining = (slice_ends - block_starts).view(np.uint64)
        excess_bits = (np.uint64(8) - np.minimum(remaining, np.uint64(8))) << np.uint64(
            3
        )
        return mix_hash(
            (uint64_view[block_starts] << excess_bits) + remaining * GOLDEN_RATIO_64
        )

    hashes = hash_blocks(starts, ends)
    long_idx = np.flatnonzero(ends - starts > 8)
    n_extra = (ends[long_idx] - starts[long_idx] - 1) // 8
    extra_hashes = hash_blocks(
        np.repeat(starts[long_idx], n_extra) + 8 * concat_ranges(1, n_extra),
        np.repeat(ends[long_idx], n_extra),
    )
    hashes[long_idx] += group_sums(extra_hashes, lengths_to_offsets(n_extra))
    return hashes


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of every ``width``-item window within a group, and the window count per group."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), counts


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of every full sliding window of ``width`` items."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.zeros(count, np.uint64)
    for step in range(width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[step : step + count]
    return mix_hash(combined)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of non-null texts and the offset of each text."""
    data, _ = from_binary(texts, np.uint8)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())
