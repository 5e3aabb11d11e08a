"""TF-IDF weights for word shingles, using corpus-wide document frequencies.

Distinct texts are hash-partitioned into *shards*, and shingles across the same number of reducers
(*counters*). Each shard sends each reducer one packed row of distinct shingles and their counts, and
receives the global counts in the same order. A shingle is thus shuffled as a five-byte fingerprint
and sent to its reducer only once per shard, even if it occurs in every text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    group_indices,
    concat_ranges,
    runs,
    to_binary,
)
from leadflow.llm.text import Words, split_batches, window_hashes
from leadflow.session import get_shuffle_partitions

SHARD_BYTES = 2**23
# Number of low-order hash bytes that identify a shingle within a reducer; the high bytes select the reducer.
_FINGERPRINT_BYTES = 5
_DIGEST_CACHE_SIZE = 500_000


@dataclass(frozen=True)
class Weighting:
    """TF-IDF settings. A shingle's weight is its term frequency times its inverse document frequency.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text becomes a single shingle.
        idf_floor: The standard ``log(N / df) / log(N)`` is rescaled to ``[idf_floor, 1]``. A large cluster
            of near-duplicates inflates the frequency of its own shingles, so with a floor of 0 the few
            words that differ between its members would outweigh all their shared content.
    """

    shingle_words: int = 5
    idf_floor: float = 0.5

    def idf(self, doc_freqs: np.ndarray, n_texts: int) -> np.ndarray:
        normalized_idf = np.maximum(1 - np.log(doc_freqs) / math.log(n_texts + 1), 1e-6)
        return self.idf_floor + (1 - self.idf_floor) * normalized_idf


def shared_shingle_vectors(
    texts: DataFrame,
    n_texts: int,
    n_bytes: int,
    weighting: Weighting,
    min_shared_ratio: float,
) -> DataFrame:
    """Build TF-IDF vectors for distinct texts that share at least ``min_shared_ratio`` of their weight with others.

    ``texts`` has ``digest`` and ``text`` columns; ``n_texts`` and ``n_bytes`` are the count and size of the
    distinct texts. Returns ``digest``, the ``total`` weight, ``rarity`` (mean IDF), and the packed
    ``shingles`` (uint64) and ``weights`` (float32) for shingles that also occur in another text.
    """
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    n_shards = n_partitions * math.ceil((n_bytes or 1) / SHARD_BYTES / n_partitions)
    sharded = (
        texts.mapInArrow(_word_hashes, "digest binary, words binary")
        .withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(n_shards)).cast("int"))
        .repartitionById(n_partitions, "shard")
        .dropDuplicates(["shard", "digest"])
        .groupBy("shard")
    )

    def count_shingles(shard: pa.Table) -> pa.Table:
        return _count_in_shard(shard, weighting.shingle_words, counters=n_shards)

    def compute_weights(shard: pa.Table, cells: pa.Table) -> pa.Table:
        return _compute_shard_weights(
            shard, cells, weighting, n_texts, min_shared_ratio
        )

    doc_freqs = (
        sharded.applyInArrow(
            count_shingles,
            "sender int, counter int, fingerprints binary, counts binary",
        )
        .repartitionById(n_partitions, "counter")
        .groupBy("counter")
        .applyInArrow(_sum_shard_counts, "sender int, counter int, counts binary")
        .repartitionById(n_partitions, "sender")
    )
    schema = (
        "digest binary, total double, rarity double, shingles binary, weights binary"
    )
    return sharded.cogroup(doc_freqs.groupBy("sender")).applyInArrow(
        compute_weights, schema
    )


def _word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert each text to 32-bit hashes of its lowercased words, skipping duplicates recently seen by the task."""
    seen = set()
    for batch in split_batches(batches):
        if len(seen) > _DIGEST_CACHE_SIZE:
            seen.clear()
        index_by_digest = {
            digest: i
            for i, digest in enumerate(batch["digest"].to_pylist())
            if digest not in seen
        }
        seen.update(index_by_digest)
        batch = batch.take(pa.array(index_by_digest.values(), pa.int64()))
        words = Words(pc.utf8_lower(batch["text"]))
        hashes = to_binary(words.hashes().astype(np.uint32), words.offsets)
        yield pa.record_batch({"digest": batch["digest"], "words": hashes})


class _ShardShingles:
    """A shard's sparse ``count`` per (``text``, ``code``), where ``code`` indexes the sorted ``distinct`` shingles."""

    def __init__(self, shard: pa.Table, width: int):
        hashes, offsets = from_binary(shard["words"], np.uint32)
        n_words = np.diff(offsets)
        padded_lengths = np.maximum(n_words, width)
        padded_offsets = lengths_to_offsets(padded_lengths)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], n_words)] = hashes
        shingles = window_hashes(padded, width)[
            concat_ranges(padded_offsets[:-1], padded_lengths - width + 1)
        ]

        self.distinct, codes = np.unique(shingles, return_inverse=True)
        keys = np.sort(group_indices(padded_lengths - width + 1) << 32 | codes)
        starts, self.count = runs(keys)
        self.text = keys[starts] >> 32
        self.code = keys[starts] & 0xFFFFFFFF


def _count_in_shard(shard: pa.Table, width: int, counters: int) -> pa.Table:
    shingles = _ShardShingles(shard, width)
    reducer_ids = (shingles.distinct >> np.uint64(32)) * np.uint64(
        counters
    ) >> np.uint64(32)
    starts, sizes = runs(reducer_ids)
    fingerprints = (
        shingles.distinct.astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)[:, :_FINGERPRINT_BYTES]
    )
    return pa.table(
        {
            "sender": pa.repeat(shard["shard"][0], len(starts)),
            "counter": reducer_ids[starts].astype(np.int32),
            "fingerprints": to_binary(fingerprints, lengths_to_offsets(sizes)),
            "counts": to_binary(
                np.bincount(shingles.code).astype(np.float32), lengths_to_offsets(sizes)
            ),
        }
    )


def _sum_shard_counts(cells: pa.Table) -> pa.Table:
    counts, offsets = from_binary(cells["counts"], np.float32)
    fingerprints = np.zeros((len(counts), 8), np.uint8)
    fingerprints[:, :_FINGERPRINT_BYTES] = from_binary(cells["fingerprints"], np.uint8)[
        0
    ].reshape(len(counts), -1)
    _, codes = np.unique(fingerprints.view("<u8").ravel(), return_inverse=True)
    totals = np.bincount(codes, counts).astype(np.float32)[codes]
    return cells.select(["sender", "counter"]).append_column(
        "counts", to_binary(totals, offsets)
    )


def _compute_shard_weights(
    shard: pa.Table,
    cells: pa.Table,
    weighting: Weighting,
    n_texts: int,
    min_shared_ratio: float,
) -> pa.Table:
    shingles = _ShardShingles(shard, weighting.shingle_words)
    doc_freqs = from_binary(cells.sort_by("counter")["counts"], np.float32)[0][
        shingles.code
    ]
    weights = (shingles.count * weighting.idf(doc_freqs, n_texts)).astype(np.float32)
    totals = np.bincount(shingles.text, weights)

    is_candidate = (
        np.bincount(shingles.text, weights * (doc_freqs > 1))
        >= min_shared_ratio * totals
    )
    shared_idx = np.flatnonzero((doc_freqs > 1) & is_candidate[shingles.text])
    offsets = lengths_to_offsets(
        np.bincount(shingles.text[shared_idx], minlength=shard.num_rows)[is_candidate]
    )
    return pa.table(
        {
            "digest": shard["digest"].filter(is_candidate),
            "total": totals[is_candidate],
            "rarity": (totals / np.bincount(shingles.text, shingles.count))[
                is_candidate
            ],
            "shingles": to_binary(
                shingles.distinct[shingles.code[shared_idx]], offsets
            ),
            "weights": to_binary(weights[shared_idx], offsets),
        }
    )
