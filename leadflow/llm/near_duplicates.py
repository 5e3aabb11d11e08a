"""Cluster near-duplicate documents using weighted MinHash LSH over TF-IDF shingles.

Texts whose signatures match in a band share a bucket, and two texts in a bucket are linked if their
exact weighted Jaccard similarity meets the threshold. Each connected component of those links is a
duplicate cluster (class). Candidate pairs are never materialized: bucket members are first compared
with a representative pivot. Only those left outside the bucket's largest component are compared with
the other members, in tiles of bounded size, and only if their weights make a match possible.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.arrays import (
    from_binary,
    group_sums,
    list_array,
    runs,
    align_batches_by_key,
)
from leadflow.llm.corpus import (
    digest,
    filter_by_row_keys,
    row_key,
    stored,
    sanitize_text,
)
from leadflow.llm.icws import WeightedSets, band_keys, weighted_samples
from leadflow.llm.tfidf import Weighting, shared_shingle_vectors
from leadflow.operators.graph import connected_components
from leadflow.operators.joins import lookup_join, tile
from leadflow.session import get_shuffle_partitions
from leadflow.workspace import checkpoint

# Floating-point tolerance, so that a similarity equal to the threshold still matches.
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class SimilarityRules:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Attributes:
        threshold: Minimum weighted Jaccard similarity required to link two texts.
        bands, rows: A pair with similarity ``s`` shares no bucket with probability ``(1 - s**rows) ** bands``.
            With the defaults, this false negative rate is 7 in 100,000 at the threshold.
        tile_shingles: Approximate number of shingles on each side of a tile. Does not affect the result.
    """

    threshold: float = 0.8
    weighting: Weighting = Weighting()
    bands: int = 24
    rows: int = 5
    tile_shingles: int = 250_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.bands, self.rows, self.tile_shingles) < 1
        ):
            raise ValueError(
                "Expected a threshold above 0 and up to 1, and positive sizes"
            )


def near_duplicate_classes(
    docs: DataFrame, rules: SimilarityRules = SimilarityRules()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the lowest id in its duplicate cluster.

    Texts are split on ASCII whitespace and lowercased. Null texts are treated as empty, and all texts
    without words form one cluster. Exact duplicates count once toward document frequencies. Ids may be
    null or duplicated; ``class_id`` is null only if every id in the cluster is null. Other columns are ignored.
    """
    return _assign_classes(docs, rules).selectExpr(
        "row.doc_id", "keeper.doc_id AS class_id"
    )


def drop_near_duplicates(
    docs: DataFrame, rules: SimilarityRules = SimilarityRules()
) -> DataFrame:
    """Keep the row with the lowest id in each duplicate cluster, leaving all columns unchanged.

    Ties on id are broken by text hash; if both are equal, one of the tied rows is kept arbitrarily.
    """
    row_counts = (
        _assign_classes(docs, rules)
        .groupBy("row", "keeper")
        .agg(F.count("*").alias("copies"))
    )
    duplicates = stored(row_counts.filter("row != keeper OR copies > 1"))
    unique_docs = filter_by_row_keys(docs, duplicates, "anti")
    tied_keys = duplicates.filter("row = keeper")
    if tied_keys.isEmpty():
        return unique_docs
    any_row = F.any_value(F.struct("*")).alias("whole")
    return unique_docs.union(
        filter_by_row_keys(docs, tied_keys, "semi")
        .groupBy(row_key())
        .agg(any_row)
        .select("whole.*")
    )


def _assign_classes(docs: DataFrame, rules: SimilarityRules) -> DataFrame:
    """Map each ``row`` key to ``keeper``, the key of its cluster's canonical row."""
    texts = docs.select(
        row_key().alias("row"), sanitize_text().alias("text")
    ).withColumn("digest", digest(F.col("text")))
    rows = stored(texts.select("row", "digest", F.octet_length("text").alias("bytes")))
    unique_digests = rows.select("digest", "bytes").distinct()
    n_texts, n_bytes = unique_digests.selectExpr(
        "count(*)", "zeroifnull(sum(bytes))"
    ).first()

    # A text cannot match if the fraction of its weight shared with the rest of the corpus is below the threshold.
    min_shared_ratio = rules.threshold - _TOLERANCE
    vectors = stored(
        shared_shingle_vectors(
            texts.drop("row"), n_texts, n_bytes, rules.weighting, min_shared_ratio
        )
    )
    clustered = _with_components(rows, _linked_components(vectors, rules))
    canonical_rows = clustered.groupBy("component").agg(
        F.expr("min_by(row, struct(row.doc_id IS NULL, row)) AS keeper")
    )
    return lookup_join(clustered, canonical_rows, "component", "inner").select(
        "row", "keeper"
    )


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(rows, components.withColumnRenamed("node", "digest"), "digest")
    return joined.withColumn("component", F.coalesce("component", "digest"))


def _linked_components(vectors: DataFrame, rules: SimilarityRules) -> DataFrame:
    """Return the connected ``component`` of each digest (``node``) that has a near duplicate."""
    schema = "digest binary, rarity double, size bigint, total double, reach double, buckets array<bigint>"
    sketches = stored(vectors.mapInArrow(partial(_sketch_vectors, rules=rules), schema))
    members = sketches.select(
        "digest",
        "rarity",
        "size",
        "total",
        "reach",
        F.explode("buckets").alias("bucket"),
    )

    # Use the text with the most common shingles as the pivot, since it is closest to the bucket's centroid.
    pivots = members.groupBy("bucket").agg(
        F.expr("min(struct(rarity, digest, size)) AS pivot")
    )
    non_pivots = stored(
        lookup_join(members, pivots, "bucket", "inner")
        .filter("digest != pivot.digest")
        .drop("rarity")
    )
    candidates = non_pivots.selectExpr(
        "pivot.digest AS group", "digest", "size", "digest AS component"
    ).distinct()
    pivot_rows = non_pivots.selectExpr(
        "pivot.digest AS group",
        "pivot.digest",
        "pivot.size",
        "pivot.digest AS component",
    )
    pivot_components = checkpoint(
        connected_components(
            _verified_links(pivot_rows.distinct(), candidates, vectors, rules)
        )
    )

    clustered = _with_components(
        non_pivots.selectExpr("bucket AS group", "digest", "size", "total", "reach"),
        pivot_components,
    )
    clustered = stored(
        lookup_join(clustered, _unresolved_buckets(clustered), "group", "inner")
    )
    unresolved = clustered.filter("component != main AND reach >= lightest")
    extra_edges = _verified_links(unresolved, clustered, vectors, rules)
    return checkpoint(
        connected_components(
            pivot_components.selectExpr("node AS a", "component AS b").union(
                extra_edges
            )
        )
    )


def _unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return each multi-component ``group`` with its largest component (``main``) and minimum total (``lightest``)."""
    component_stats = members.groupBy("group", "component").agg(
        F.expr("count(*) AS members"),
        F.expr("min(total) AS lightest"),
        F.expr("bit_xor(xxhash64(digest)) AS fingerprint"),
    )
    bucket_stats = component_stats.groupBy("group").agg(
        F.expr("count(*) AS parts"),
        F.expr("max(struct(members, component)).component AS main"),
        F.expr("min(lightest) AS lightest"),
        F.expr("bit_xor(fingerprint) AS fingerprint"),
    )
    # Deduplicate buckets, since different bands often produce the same set of texts.
    identical_buckets = bucket_stats.filter("parts > 1").groupBy(
        "main", "lightest", "fingerprint"
    )
    return identical_buckets.agg(F.expr("min(group) AS group")).drop("fingerprint")


def _verified_links(
    left: DataFrame, right: DataFrame, vectors: DataFrame, rules: SimilarityRules
) -> DataFrame:
    """Return edges ``a``-``b`` that form the same components as all left-right matches within each ``group``."""
    left, right = (
        side.select("group", "digest", "size", "component") for side in (left, right)
    )
    left, right = tile(left, right, "group", rules.tile_shingles, F.col("size"))
    both_sides = left.withColumn("right", F.lit(False)).unionByName(
        right.withColumn("right", F.lit(True))
    )
    tiles = both_sides.join(vectors.drop("rarity"), "digest").withColumn(
        "tile", F.xxhash64("group", "_tile")
    )
    sorted_tiles = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), "tile"
    ).sortWithinPartitions("tile", "right")
    find_edges = partial(_link_tiles, threshold=rules.threshold - _TOLERANCE)
    # Without a checkpoint, connected components would run in the same task and need a second Python worker per core.
    return checkpoint(
        sorted_tiles.drop("digest", "group", "_tile", "size").mapInArrow(
            find_edges, "a binary, b binary"
        )
    )


def _sketch_vectors(
    batches: Iterator[pa.RecordBatch], rules: SimilarityRules
) -> Iterator[pa.RecordBatch]:
    """Compute each vector's LSH buckets. Unshared shingles are merged into one element, which preserves similarity.

    ``reach`` is the maximum total weight at which a text containing all of the vector's shared shingles can match it.
    """
    for batch in batches:
        shingles, offsets = from_binary(batch["shingles"], np.uint64)
        weights, _ = from_binary(batch["weights"], np.float32)
        unshared_element = from_binary(batch["digest"], np.uint64)[0][::2]
        total_weight = batch["total"].to_numpy()
        shared_weight = group_sums(weights.astype(np.float64), offsets)
        signatures = weighted_samples(
            np.insert(shingles, offsets[1:], unshared_element),
            np.insert(
                weights, offsets[1:], np.maximum(total_weight - shared_weight, 1e-12)
            ),
            offsets + np.arange(len(offsets)),
            rules.bands * rules.rows,
        )
        buckets = band_keys(signatures, rules.rows).view(np.int64).ravel()
        yield pa.record_batch(
            {
                "digest": batch["digest"],
                "rarity": batch["rarity"],
                "size": np.diff(offsets),
                "total": total_weight,
                "reach": shared_weight
                + shared_weight / (rules.threshold - _TOLERANCE)
                - total_weight,
                "buckets": list_array(buckets, np.arange(len(offsets)) * rules.bands),
            }
        )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_by_key(batches, "tile"):
        shingles, offsets = from_binary(batch["shingles"], np.uint64)
        weights = from_binary(batch["weights"], np.float32)[0]
        totals = batch["total"].to_numpy()
        components = pc.dictionary_encode(batch["component"])
        is_right = batch["right"].to_numpy(False)
        labels, edges = components.indices.to_numpy(), []
        for start, size in zip(*runs(batch["tile"].to_numpy())):
            row_slice = slice(start, start + size)
            bounds = offsets[start : start + size + 1]
            shingle_slice = slice(bounds[0], bounds[-1])
            sets = WeightedSets(
                shingles[shingle_slice],
                weights[shingle_slice],
                bounds - bounds[0],
                totals[row_slice],
            )
            edges += _spanning_links(
                sets,
                labels[row_slice].copy(),
                size - is_right[row_slice].sum(),
                threshold,
            )
        a, b = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch(
            {"a": components.dictionary.take(a), "b": components.dictionary.take(b)}
        )


def _spanning_links(
    sets: WeightedSets, labels: np.ndarray, n_left: int, threshold: float
) -> Iterator[tuple[int, int]]:
    """Compare the first ``n_left`` sets with the rest, yielding a label pair whenever a match merges two components."""
    right_labels = labels[n_left:]
    for i in range(n_left):
        if (is_disconnected := right_labels != labels[i]).any():
            matched_labels = np.unique(
                right_labels[
                    is_disconnected & (sets.similarities(i, n_left) >= threshold)
                ]
            )
            yield from ((labels[i], label) for label in matched_labels)
            labels[np.isin(labels, matched_labels)] = labels[i]
