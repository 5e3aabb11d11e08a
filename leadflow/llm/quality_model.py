"""A quality classifier: kernel ridge regression over document statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training solves a
linear system whose size is independent of the data. All labelled documents are used: each partition
computes partial sums of the normal equations, which Spark then aggregates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.arrays import group_sums, list_array, list_values, group_indices, runs
from leadflow.llm.corpus import get_document_labels, apply_text_udf, stored
from leadflow.llm.text import (
    Words,
    is_digit,
    is_not_alphanumeric,
    is_space,
    window_hashes,
    window_starts,
)

STATISTICS = (
    "log_words",
    "log_word_length",
    "capital_share",
    "digit_share",
    "symbol_share",
    "sentence_mark_share",
    "short_word_share",
    "repeated_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "repeated_line_share",
)
# Bin width for ridge scores during calibration. Binning bounds the rows collected to the driver.
SCORE_STEP = 0.005
# Clip standardised statistics at this z-score so that outliers score like the nearest training examples.
_MAX_DEVIATIONS = 5
_BLOCK_ROWS = 2048
_TEXT_BITS = np.uint64(20)


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel, plus a constant for the intercept."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray

    @property
    def width(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = np.clip(
            (statistics - self.mean) / self.deviation, -_MAX_DEVIATIONS, _MAX_DEVIATIONS
        )
        angles = z_scores @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            self.frequencies.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression ``weights`` with an isotonic calibration curve defined by ``knots`` and ``levels``."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        blocks = np.split(
            text_statistics(texts), range(_BLOCK_ROWS, len(texts), _BLOCK_ROWS)
        )
        raw_scores = np.concatenate(
            [self.features(block) @ self.weights for block in blocks]
        )
        return pa.array(np.interp(raw_scores, self.knots, self.levels))


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    n_frequencies: int = 256,
    bandwidth: float = 4.0,
    l2_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train a quality model on every document whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Calibration uses leave-one-out scores, so no holdout set is needed. Null text is treated as empty,
    and rows are not deduplicated. If there are no labels, every text scores 1.

    Args:
        bandwidth: The kernel bandwidth, in standard deviations of the statistics.
    """
    doc_stats = docs.select(
        "doc_id", apply_text_udf(_statistics_lists, "array<double>").alias("statistics")
    )
    examples = stored(
        doc_stats.join(get_document_labels(labels, "quality"), "doc_id").drop("doc_id")
    )

    columns = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    moments = (
        F.array(*(F.zeroifnull(moment(column)) for column in columns))
        for moment in (F.avg, F.stddev_pop)
    )
    mean, stddev = map(np.array, examples.agg(*moments).first())
    frequencies = np.random.default_rng(seed).normal(
        0, 1 / bandwidth, (len(STATISTICS), n_frequencies)
    )
    features = FourierFeatures(mean, np.maximum(stddev, 0.05), frequencies)

    system = _normal_equations(examples, features)
    # Avoid np.linalg.inv: OpenBLAS's threaded LU can deadlock after a fork, and the Spark process has forked.
    eigenvalues, eigenvectors = np.linalg.eigh(system[:, :-1])
    inverse = eigenvectors / (eigenvalues + l2_penalty) @ eigenvectors.T
    weights = inverse @ system[:, -1]

    score_leave_one_out = partial(
        _leave_one_out, features=features, inverse=inverse, weights=weights
    )
    score_bins = (
        examples.mapInArrow(score_leave_one_out, "score double, label int")
        .groupBy(F.round(F.col("score") / SCORE_STEP))
        .agg(F.avg("score"), F.avg("label"), F.count("*"))
    )
    points = sorted(tuple(row[1:]) for row in score_bins.collect())
    return QualityModel(
        features, weights, *fit_isotonic_curve(points or [(0.0, 1.0, 1)])
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the ``score`` column with the probability that each document is high quality.

    The score depends only on the text. Null text is treated as empty.
    """
    return docs.withColumn("score", apply_text_udf(model.scores, "double"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows that score at least ``min_score``, leaving the schema unchanged."""
    return docs.filter(apply_text_udf(model.scores, "double") >= min_score)


def fit_isotonic_curve(
    points: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool adjacent violators algorithm and return its knots and levels.

    ``points`` must be (score, mean label, count) tuples sorted by score.
    """
    pools: list[tuple[float, int, int]] = []
    for _, level, count in points:
        size = 1
        while pools and pools[-1][0] >= level:
            prev_level, prev_count, prev_size = pools.pop()
            level = (level * count + prev_level * prev_count) / (count + prev_count)
            count, size = count + prev_count, size + prev_size
        pools.append((level, count, size))
    levels, _, sizes = zip(*pools)
    return np.array([score for score, _, _ in points]), np.repeat(levels, sizes)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. Ratios are square-root transformed to spread out small values."""
    words = Words(texts)
    lines = Words(texts, lambda data: data == ord("\n"))
    data = words.data
    lengths = words.ends - words.starts
    hashes = words.hashes()
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.maximum(group_sums(lengths, words.offsets), 1)

    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_symbol = is_not_alphanumeric(data) & ~is_space(data) & ~is_punctuation
    byte_masks = (
        data - np.uint8(ord("A")) < 26,
        is_digit(data),
        is_symbol,
        is_punctuation,
    )

    pair_starts, n_pairs = window_starts(words.offsets, 2)
    n_adjacent_dups = np.bincount(
        group_indices(n_pairs)[hashes[pair_starts] == hashes[pair_starts + 1]],
        minlength=len(texts),
    )
    trigram_starts, n_trigrams = window_starts(words.offsets, 3)
    ratios = [
        *(group_sums(mask, words.text_offsets) / n_bytes for mask in byte_masks),
        group_sums(lengths <= 3, words.offsets) / n_words,
        _duplicate_ratio(hashes, words.counts),
        n_adjacent_dups / n_words,
        _duplicate_ratio(window_hashes(hashes, 3)[trigram_starts], n_trigrams),
        _duplicate_ratio(lines.hashes(), lines.counts),
    ]
    return np.column_stack(
        [np.log(n_words), np.log(n_bytes / n_words), *np.sqrt(ratios)]
    )


def _duplicate_ratio(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's items that duplicate an earlier item."""
    keys = np.sort(hashes << _TEXT_BITS | group_indices(counts).view(np.uint64))
    text_ids = keys[runs(keys)[0]] % (np.uint64(1) << _TEXT_BITS)
    return (
        counts - np.bincount(text_ids.view(np.int64), minlength=len(counts))
    ) / np.maximum(counts, 1)


def _statistics_lists(texts: pa.Array) -> pa.Array:
    return list_array(
        text_statistics(texts).ravel(), np.arange(len(texts) + 1) * len(STATISTICS)
    )


def _feature_blocks(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK_ROWS):
            block = batch.slice(start, _BLOCK_ROWS)
            statistics = list_values(block["statistics"])[0].reshape(
                -1, len(STATISTICS)
            )
            yield features(statistics), block["label"].to_numpy()


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute the Gram matrix ``X.T @ X`` of the features, with ``X.T @ y`` appended as the last column."""
    shape = (features.width, features.width + 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for block, labels in _feature_blocks(batches, features):
            total += block.T @ np.column_stack([block, labels])
        if total.any():
            rows = list_array(total.ravel(), np.arange(shape[0] + 1) * shape[1])
            yield pa.record_batch({"place": np.arange(shape[0]), "sums": rows})

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            np.add.at(
                total,
                batch["place"].to_numpy(),
                list_values(batch["sums"])[0].reshape(-1, shape[1]),
            )
        row_indices = np.flatnonzero(total.any(axis=1))
        rows = list_array(
            total[row_indices].ravel(), np.arange(len(row_indices) + 1) * shape[1]
        )
        yield pa.record_batch({"place": row_indices, "sums": rows})

    schema = "place bigint, sums array<double>"
    system = np.zeros(shape)
    for row in (
        examples.mapInArrow(compute_partial_sums, schema)
        .repartition("place")
        .mapInArrow(merge_sums, schema)
        .collect()
    ):
        system[row.place] = row.sums
    return system


def _leave_one_out(
    batches: Iterator[pa.RecordBatch],
    features: FourierFeatures,
    inverse: np.ndarray,
    weights: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Compute each example's leave-one-out score in closed form."""
    for block, labels in _feature_blocks(batches, features):
        leverage = (block @ inverse * block).sum(axis=1)
        scores = (block @ weights - leverage * labels) / (1 - leverage)
        yield pa.record_batch({"score": np.clip(scores, -1, 2), "label": labels})
