"""NumPy kernels that run on partitioned data inside Spark tasks.

The module is pickled by value with the tasks that use it, so executors need only NumPy and PyArrow.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITMAP_WORDS = 4

# The 64-bit golden ratio constant and its multiplicative inverse modulo 2**64.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 2**64))


def label_components(
    batches: Iterator[pa.RecordBatch], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    """Given edges ``a``-``b``, label each ``node`` with the minimum node of its connected ``component``.

    Buffered edges are labelled as an independent chunk once they exceed ``chunk_edges``, so a node
    in a larger input may get several labels.
    """
    chunk = []
    for batch in (batch for batch in batches if batch.num_rows):
        chunk.append(batch)
        if sum(map(len, chunk)) > chunk_edges:
            yield _label_chunk_components(chunk)
            chunk = []
    if chunk:
        yield _label_chunk_components(chunk)


def _label_chunk_components(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        [batch[side] for side in ("a", "b") for batch in batches]
    )
    codes, nodes = _dictionary_encode(endpoints)
    a, b = np.split(codes, 2)
    parent = np.arange(len(nodes))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[a] != parent[b]
        a, b = parent[a[unmerged]], parent[b[unmerged]]
    return pa.record_batch({"node": nodes, "component": nodes.take(parent)})


def spread_from_sources(memberships: pa.Table) -> pa.Table:
    """Run multi-source BFS over shared groups; return each reachable ``node`` with its ``hops`` and ``source``."""
    node_codes, nodes = _dictionary_encode(memberships["node"].combine_chunks())
    group_codes, groups = _dictionary_encode(memberships["group"].combine_chunks())
    node_to_groups = _Adjacency(node_codes, group_codes)
    group_to_nodes = _Adjacency(group_codes, node_codes)
    is_source = memberships["source"].is_valid().to_numpy()

    hops = np.full(len(nodes), -1, np.int32)
    source = np.zeros(len(nodes), np.int64)
    node_visited = np.zeros(len(nodes), bool)
    group_visited = np.zeros(len(groups), bool)
    frontier, labels = _visit(
        node_codes[is_source],
        memberships["source"].drop_null().to_numpy(),
        node_visited,
    )
    distance = 0
    while len(frontier):
        hops[frontier], source[frontier] = distance, labels
        reached_groups = _visit(*node_to_groups.follow(frontier, labels), group_visited)
        frontier, labels = _visit(*group_to_nodes.follow(*reached_groups), node_visited)
        distance += 1
    return pa.table({"node": nodes, "hops": hops, "source": source}).filter(
        node_visited
    )


def sketch_trigrams(
    texts: list[str], n_bands: int, hashes_per_band: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute MinHash LSH band keys and a trigram bitmap per text. Texts must have at least three characters."""
    chars, lengths = _code_points(texts)
    starts = _concat_ranges(np.cumsum(lengths) - lengths, lengths - 2)
    hashes = _mix_hash(
        _mix_hash(
            chars[starts] << np.uint64(42)
            | chars[starts + 1] << np.uint64(21)
            | chars[starts + 2]
        )
    )
    trigram_offsets = np.cumsum(lengths - 2) - (lengths - 2)

    hashes32 = (hashes >> np.uint64(32)).astype(np.uint32)
    multipliers = (
        np.random.default_rng(0).integers(
            0, 2**32, (n_bands, hashes_per_band), np.uint32
        )
        | 1
    )
    keys = np.empty((len(texts), n_bands), np.uint64)
    for band in range(n_bands):
        key = np.full(len(texts), band << 32, np.uint64)
        for multiplier in multipliers[band]:
            key = _mix_hash(
                key ^ np.minimum.reduceat(hashes32 * multiplier, trigram_offsets)
            )
        keys[:, band] = key

    bit_mask = np.uint64(1) << (hashes & np.uint64(63))
    word_index = (hashes >> np.uint64(6)) % BITMAP_WORDS
    bitmap = [
        np.bitwise_or.reduceat(bit_mask * (word_index == i), trigram_offsets)
        for i in range(BITMAP_WORDS)
    ]
    return keys.view(np.int64), np.column_stack(bitmap).view(np.int64)


def hash_deletions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each ``text`` and its single-character deletion variants, pairing each hash with the row's ``key``.

    The first ``head`` and the last ``tail`` characters are never deleted.
    A polynomial hash allows all variants to be computed from prefix sums in linear time.
    Only the first character in a run of repeats is deleted, since the others produce the same variant.
    """
    for batch in batches:
        chars, lengths = _code_points(batch["text"].to_pylist())
        row = np.repeat(np.arange(len(lengths)), lengths)
        position = _concat_ranges(np.ones_like(lengths), lengths)
        powers = np.cumprod(np.full(lengths.max(initial=0), _HASH_MULTIPLIER))
        sums = np.insert(
            np.cumsum(_mix_hash(chars + np.uint64(1)) * powers[position - 1]), 0, 0
        )
        start_sums = sums[np.cumsum(lengths) - lengths]
        end_sums = sums[np.cumsum(lengths)]
        deletion_hashes = (sums[:-1] - start_sums[row]) + (
            end_sums[row] - sums[1:]
        ) * _HASH_MULTIPLIER_INVERSE
        first = (batch["head"].to_numpy() + 1)[row]
        last = (lengths - batch["tail"].to_numpy())[row]
        is_deletable = (
            (first <= position)
            & (position <= last)
            & ((position == first) | (chars != np.roll(chars, 1)))
        )
        yield pa.record_batch(
            {
                "variant": np.concatenate(
                    [end_sums - start_sums, deletion_hashes[is_deletable]]
                ).view(np.int64),
                "key": pa.concat_arrays(
                    [batch["key"], batch["key"].take(row[is_deletable])]
                ),
            }
        )


def _code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of all texts and the length of each text."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    return code_points, np.fromiter(map(len, texts), np.int64, len(texts))


class _Adjacency:
    """CSR-style adjacency list mapping zero-based source nodes to their targets."""

    def __init__(self, sources: np.ndarray, targets: np.ndarray):
        self._targets = targets[np.argsort(sources)]
        self._counts = np.bincount(sources)
        self._starts = np.cumsum(self._counts) - self._counts

    def follow(
        self, sources: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = self._counts[sources]
        return self._targets[_concat_ranges(self._starts[sources], counts)], np.repeat(
            labels, counts
        )


def _visit(
    items: np.ndarray, labels: np.ndarray, visited: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct unvisited items, each with its minimum label, and mark them as visited."""
    unvisited = np.flatnonzero(~visited[items])
    unvisited = unvisited[np.argsort(labels[unvisited])]
    unique_items, first_indices = np.unique(items[unvisited], return_index=True)
    visited[unique_items] = True
    return unique_items, labels[unvisited[first_indices]]


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def _dictionary_encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return integer codes and the sorted dictionary of distinct values; structs sort field by field."""
    fields = values.flatten() if pa.types.is_struct(values.type) else [values]
    table = pa.table({str(i): field for i, field in enumerate(fields)})
    order = pc.sort_indices(
        table, [(name, "ascending") for name in table.column_names]
    ).to_numpy()
    is_new = np.arange(len(values)) == 0
    for field in table.take(order).columns:
        is_new[1:] |= pc.not_equal(field[1:], field[:-1]).to_numpy()
    codes = np.empty(len(values), np.int64)
    codes[order] = np.cumsum(is_new) - 1
    return codes, values.take(order[is_new])


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))
