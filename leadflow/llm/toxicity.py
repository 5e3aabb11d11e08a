"""Toxicity classification using positive-unlabelled (PU) learning, which needs no clean examples.

The unlabelled data mixes toxic and clean documents in a known proportion, the class prior. The loss
on clean documents can therefore be estimated as the loss on all documents minus the prior times the
loss on confirmed toxic ones. A flexible model can overfit and drive this estimate below zero, which
the non-negative risk estimator of Kiryo et al. (2017) prevents.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.arrays import (
    find_sorted,
    list_array,
    list_values,
    group_indices,
    runs,
)
from leadflow.llm.corpus import get_document_labels, apply_text_udf, sanitize_text
from leadflow.llm.descent import minimise, sigmoid
from leadflow.llm.text import Words, hash_slices, is_not_alphanumeric, split_batches
from leadflow.operators.joins import broadcast_if_small
from leadflow.workspace import checkpoint

# A word's prefix of this length is also counted as a term, so that inflected forms share a weight.
STEM_BYTES = 5
# Log-likelihood ratio threshold for selecting a term; one term in 100,000 reaches it by chance.
MIN_EVIDENCE = 9
# Packed keys store the term hash in the high bits and the text's index within its chunk in the low bits.
_TEXT_BITS = np.uint64(20)
_ID_BYTES = 32


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model whose features are the sorted term hashes in ``terms``."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        text_idx, term_idx, values = _term_features(texts, self.terms)
        return pa.array(
            sigmoid(
                np.bincount(text_idx, self.weights[term_idx] * values, len(texts))
                + self.bias
            )
        )


def estimate_prior(labels: DataFrame, label_name: str = "toxic") -> float:
    """Return the fraction of toxic documents in a random audit sample, or 0 if it has no labels."""
    return get_document_labels(labels, label_name).agg(F.avg("label")).first()[0] or 0.0


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 10_000,
    max_unlabelled: int = 60_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Train a model with the ``doc_id`` values in ``confirmed`` as positives and all ``docs`` as unlabelled data.

    Terms are counted across all documents, and the ``max_terms`` most strongly associated with the
    positives become features. Their weights are fitted on hash-based samples of up to about
    ``max_confirmed`` and ``max_unlabelled`` documents.

    Null text is treated as empty and every row counts as a document. Null, duplicate or unknown
    confirmed ids have no effect. With no positives, the model predicts the prior for every text.
    """
    ids = checkpoint(
        confirmed.select("doc_id")
        .dropna()
        .distinct()
        .withColumn("confirmed", F.lit(True))
    )
    df = docs.select("doc_id", sanitize_text().alias("text"))
    df = df.join(broadcast_if_small(ids, ids.count() * _ID_BYTES), "doc_id", "left")
    df = df.select(
        "text",
        F.isnotnull("confirmed").alias("confirmed"),
        F.xxhash64("doc_id", "text").alias("lot"),
    )
    n_rows, n_confirmed = df.agg(F.count("*"), F.count_if("confirmed")).first()

    prior = min(max(prior, 1e-6), 1 - 1e-6)
    log_odds = math.log(prior / (1 - prior))
    terms = (
        _select_toxic_terms(df, n_confirmed / n_rows, prior, max_terms)
        if 0 < n_confirmed < n_rows
        else []
    )
    if not len(terms):
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), log_odds)

    positives = Examples.sampled(
        df.filter("confirmed"), n_confirmed, max_confirmed, terms
    )
    unlabelled = Examples.sampled(df, n_rows, max_unlabelled, terms)
    gradient = partial(
        risk_gradient, positives=positives, unlabelled=unlabelled, prior=prior
    )
    initial = np.append(np.zeros(len(terms)), log_odds)
    lower_bounds = np.append(np.zeros(len(terms)), -np.inf)
    fitted = minimise(gradient, initial, steps=300, rate=0.2, lowest=lower_bounds)
    return ToxicityModel(terms, fitted[:-1], float(fitted[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a ``score`` column with a toxicity score from 0 to 1, based only on the row's text.

    Null or empty text gets the model's minimum score.
    """
    return docs.withColumn("score", apply_text_udf(model.scores, "double"))


@dataclass(frozen=True)
class Examples:
    """A sparse matrix of distinct feature vectors, weighted by their document counts in ``copies``."""

    copies: np.ndarray
    text: np.ndarray
    term: np.ndarray
    value: np.ndarray

    @classmethod
    def sampled(
        cls, df: DataFrame, n_rows: int, limit: int, terms: np.ndarray
    ) -> "Examples":
        """Sample about ``limit`` of ``n_rows`` rows by the ``lot`` hash, keeping at most ``limit`` distinct vectors."""
        df = df.filter(F.pmod("lot", F.lit(n_rows)) < limit)
        vector = apply_text_udf(
            partial(_to_sparse_vectors, terms=terms),
            "struct<terms: array<int>, values: array<float>>",
        )
        vector_counts = (
            df.select(vector.alias("vector"))
            .groupBy("vector.terms", "vector.values")
            .count()
        )
        table = (
            vector_counts.orderBy(F.xxhash64("terms", "values")).limit(limit).toArrow()
        )
        (term_idx, offsets), (values, _) = (
            list_values(column.combine_chunks()) for column in table.columns[:2]
        )
        return cls(
            table["count"].to_numpy(),
            group_indices(np.diff(offsets)),
            term_idx.astype(np.int64),
            values,
        )

    def margins(self, parameters: np.ndarray) -> np.ndarray:
        return (
            np.bincount(self.text, parameters[self.term] * self.value, len(self.copies))
            + parameters[-1]
        )

    def loss_if_clean(self, margins: np.ndarray) -> float:
        return np.average(np.logaddexp(0, margins), weights=self.copies)

    def mean_gradient(self, margin_grads: np.ndarray, n_terms: int) -> np.ndarray:
        margin_grads = margin_grads * self.copies / self.copies.sum()
        return np.append(
            np.bincount(self.term, margin_grads[self.text] * self.value, n_terms),
            margin_grads.sum(),
        )


def risk_gradient(
    parameters: np.ndarray,
    positives: Examples,
    unlabelled: Examples,
    prior: float,
    penalty: float = 0.05,
) -> np.ndarray:
    """Compute the gradient for the non-negative PU risk under logistic loss. The last parameter is the bias.

    If the estimated risk on clean documents is negative, return its negated gradient so the step increases it.
    """
    pos_margins = positives.margins(parameters)
    unl_margins = unlabelled.margins(parameters)
    n_terms = len(parameters) - 1
    clean_risk = unlabelled.loss_if_clean(
        unl_margins
    ) - prior * positives.loss_if_clean(pos_margins)
    clean_grad = unlabelled.mean_gradient(
        sigmoid(unl_margins), n_terms
    ) - prior * positives.mean_gradient(sigmoid(pos_margins), n_terms)
    if clean_risk < 0:
        return -clean_grad
    l1_grad = np.append(np.full(n_terms, penalty * prior / positives.copies.sum()), 0)
    return (
        prior * positives.mean_gradient(sigmoid(pos_margins) - 1, n_terms)
        + clean_grad
        + l1_grad
    )


def _select_toxic_terms(
    df: DataFrame, base_rate: float, prior: float, max_terms: int
) -> np.ndarray:
    """Select terms whose documents are confirmed toxic at well above ``base_rate``, using a likelihood-ratio test."""
    counts = df.select("text", "confirmed").mapInArrow(
        _document_frequencies, "term bigint, holders bigint, toxic bigint"
    )
    counts = counts.groupBy("term").agg(
        F.sum("holders").alias("holders"), F.sum("toxic").alias("toxic")
    )
    n_confirmed = F.col("toxic")
    n_unconfirmed = F.col("holders") - F.col("toxic")
    rate = n_confirmed / F.col("holders")
    llr = n_confirmed * F.log(rate / base_rate) + F.zeroifnull(
        n_unconfirmed * F.log((1 - rate) / (1 - base_rate))
    )
    estimated_toxic_rate = prior * rate / base_rate
    candidates = counts.filter(
        (estimated_toxic_rate > prior + (1 - prior) / 3) & (llr > MIN_EVIDENCE)
    )
    top_terms = candidates.orderBy(llr.desc(), "term").limit(max_terms).collect()
    return np.sort(np.array([row.term for row in top_terms], np.int64))


def _term_counts(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (term hash, text index) pairs, their counts, and the word count per text."""
    words = Words(pc.utf8_lower(texts), is_not_alphanumeric)
    text_idx = group_indices(words.counts).view(np.uint64)
    long_idx = np.flatnonzero(words.ends - words.starts > STEM_BYTES)
    stems = ~hash_slices(
        words.data, words.starts[long_idx], words.starts[long_idx] + STEM_BYTES
    )
    keys = np.sort(
        np.concatenate(
            [
                words.hashes() << _TEXT_BITS | text_idx,
                stems << _TEXT_BITS | text_idx[long_idx],
            ]
        )
    )
    starts, counts = runs(keys)
    term_hashes, text_idx = np.divmod(keys[starts], np.uint64(1) << _TEXT_BITS)
    return term_hashes.view(np.int64), text_idx.view(np.int64), counts, words.counts


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each term's per-batch document frequency, overall (``holders``) and among positives (``toxic``)."""
    for batch in split_batches(batches, 2**20):
        term_hashes, text_idx, _, _ = _term_counts(batch["text"])
        starts, doc_freqs = runs(term_hashes)
        n_confirmed = np.add.reduceat(
            batch["confirmed"].to_numpy(zero_copy_only=False)[text_idx],
            starts,
            dtype=np.int64,
        )
        yield pa.record_batch(
            {"term": term_hashes[starts], "holders": doc_freqs, "toxic": n_confirmed}
        )


def _term_features(
    texts: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as (text index, index into ``terms``, value).

    Each value is the square root of the term's smoothed frequency per 100 words.
    """
    term_hashes, text_idx, counts, n_words = _term_counts(texts)
    matches, term_idx = find_sorted(terms, term_hashes)
    return (
        text_idx[matches],
        term_idx,
        np.sqrt(100 * counts[matches] / (n_words[text_idx[matches]] + 100)),
    )


def _to_sparse_vectors(texts: pa.Array, terms: np.ndarray) -> pa.StructArray:
    text_idx, term_idx, values = _term_features(texts, terms)
    order = np.argsort(text_idx, kind="stable")
    offsets = np.searchsorted(text_idx[order], np.arange(len(texts) + 1))
    arrays = [
        list_array(term_idx[order].astype(np.int32), offsets),
        list_array(values[order].astype(np.float32), offsets),
    ]
    return pa.StructArray.from_arrays(arrays, ["terms", "values"])
