import random
import zlib

import numpy as np
import pytest

from leadflow.llm import jobs
from leadflow.llm.quality_model import (
    FourierFeatures,
    fit_isotonic_curve,
    score_quality,
    train_quality,
)
from leadflow.llm.toxicity import (
    Examples,
    risk_gradient,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    write_corpus,
)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize(
    ("job", "label", "threshold", "accuracy"),
    [
        (jobs.quality_scores, "quality", 0.3, 0.97),
        (jobs.toxicity_scores, "toxic", 0.5, 0.93),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_data, tmp_path, job, label, threshold, accuracy
):
    labels = dict(read_table_rows(medium_data, "labels", "doc_id", label))
    scored = {row.doc_id: row for row in job(spark, medium_data).collect()}

    assert all(row.held_out == is_held_out(doc_id) for doc_id, row in scored.items())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in scored.values()
    )
    assert (
        np.mean(
            [
                scored[doc_id].predicted == value
                for doc_id, value in labels.items()
                if is_held_out(doc_id)
            ]
        )
        >= accuracy
    )

    flipped_labels = [
        (doc_id, *[1 - value if is_held_out(doc_id) else value] * 2)
        for doc_id, value in labels.items()
    ]
    flipped_dir = write_corpus(
        tmp_path,
        documents=read_table_rows(medium_data, "documents", "doc_id", "text"),
        labels=flipped_labels,
    )
    rerun_scores = {row.doc_id: row.score for row in job(spark, flipped_dir).collect()}
    assert rerun_scores == pytest.approx(
        {doc_id: row.score for doc_id, row in scored.items()}, abs=1e-3
    )


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = FourierFeatures(
        np.zeros(3), np.ones(3), rng.normal(0, 1 / 2, (3, 20_000))
    )(points)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 2**2))
    assert features @ features.T - 1 == pytest.approx(kernel, abs=0.03)


def test_isotonic_curve_matches_the_minimax_formula():
    rng = np.random.default_rng(0)
    means = rng.random(12)
    counts = rng.integers(1, 9, 12)
    _, fitted_values = fit_isotonic_curve(list(zip(range(12), means, counts)))

    def weighted_mean(first, last):
        return np.average(means[first : last + 1], weights=counts[first : last + 1])

    minimax = [
        max(min(weighted_mean(a, b) for b in range(n, 12)) for a in range(n + 1))
        for n in range(12)
    ]
    assert fitted_values == pytest.approx(minimax)


def test_quality_training_handles_edge_cases_and_is_partition_invariant(spark):
    rows = [
        (100 + n, generate_text(n, 40 + n).replace(" ", "### " if n % 3 == 0 else " "))
        for n in range(90)
    ] + make_edge_case_rows()
    label_rows = [(100 + n, int(n % 3 > 0)) for n in range(60)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (5, 0),
        (5, 1),
        (999, 0),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")

    baseline_model, partitioned_model = (
        train_quality(documents(spark, rows, partitions), labels_df)
        for partitions in (1, 5)
    )
    scored = score_quality(documents(spark, rows), partitioned_model).collect()
    scores = {row.doc_id: row.score for row in scored}

    assert baseline_model.weights == pytest.approx(partitioned_model.weights, abs=1e-6)
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert scores[1] == scores[2]
    assert all((scores[100 + n] > 0.5) == (n % 3 > 0) for n in range(60, 90))


def test_detects_unlabelled_toxic_documents(spark):
    # The insults are synthetic. A fifth of the documents contain them, and a third of those are labelled positive.
    rng = random.Random(0)
    insults = ["grobnik", "Snarfle!", "zwump"]
    rows = [
        (
            100 + n,
            " ".join([generate_text(n, 60), *rng.choices(insults, k=3 * (n % 5 == 0))]),
        )
        for n in range(600)
    ]
    docs_df = documents(spark, rows + make_edge_case_rows())
    positives_df = documents(
        spark, [(doc_id, None) for doc_id in (*range(100, 700, 15), 100, None, 9999)]
    )

    scored = score_toxicity(
        docs_df, train_toxicity(docs_df, positives_df, prior=0.2, max_unlabelled=500)
    ).collect()

    assert len(scored) == len(rows + make_edge_case_rows())
    assert {row.doc_id for row in scored if row.score >= 0.5} == set(range(100, 700, 5))
    assert {row.score for row in scored if not row.text} == {
        min(row.score for row in scored)
    }


def test_toxicity_scores_equal_prior_without_positive_labels(spark):
    docs_df = documents(spark, make_edge_case_rows())
    scored = score_toxicity(
        docs_df, train_toxicity(docs_df, documents(spark, []), prior=0.1)
    ).collect()
    assert [row.score for row in scored] == pytest.approx(
        [0.1] * len(make_edge_case_rows())
    )


def test_gradient_reverses_when_risk_estimate_is_negative():
    positives = Examples(np.ones(1), np.array([0]), np.array([0]), np.ones(1))
    unlabelled = Examples(np.array([1, 99]), np.array([0]), np.array([0]), np.ones(1))

    def compute_gradient(weight):
        return risk_gradient(
            np.array([weight, -3.0]), positives, unlabelled, prior=0.2, penalty=0
        )[0]

    assert compute_gradient(0.0) < 0 < compute_gradient(8.0)
