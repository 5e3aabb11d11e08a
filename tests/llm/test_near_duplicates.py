import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from leadflow.llm import near_duplicates
from leadflow.llm.icws import weighted_samples
from leadflow.llm.near_duplicates import (
    SimilarityRules,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.support import documents, make_edge_case_rows, generate_text


def apply_word_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(0, len(words), 9)] = rng.choice(("x", "y"))
    return " ".join(words)


def brute_force_classes(rows):
    counts = {}
    for text in {text or "" for _, text in rows}:
        words = text.lower().encode().split()
        counts[text] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
    doc_frequencies = Counter(
        shingle for shingles in counts.values() for shingle in shingles
    )
    idf = {
        shingle: 1 - 0.5 * math.log(n) / math.log(len(counts) + 1)
        for shingle, n in doc_frequencies.items()
    }
    total_weights = {
        text: sum(n * idf[shingle] for shingle, n in shingles.items())
        for text, shingles in counts.items()
    }

    components = {text: {text} for text in counts}
    for a, b in combinations(counts, 2):
        intersection = sum(
            min(counts[a][shingle], counts[b][shingle]) * idf[shingle]
            for shingle in counts[a].keys() & counts[b].keys()
        )
        if intersection / (total_weights[a] + total_weights[b] - intersection) >= 0.8:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)

    def get_min_doc_id(members):
        return min(
            (
                doc_id
                for doc_id, text in rows
                if doc_id is not None and (text or "") in members
            ),
            default=None,
        )

    return Counter(
        (doc_id, get_min_doc_id(components[text or ""])) for doc_id, text in rows
    )


def test_sample_collision_rate_approximates_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    elements = rng.integers(0, 2**64, 40, np.uint64)
    weights_a = rng.lognormal(0, 1.5, 40)
    for weights_b in (
        weights_a * 2,
        weights_a * rng.uniform(0.7, 1.3, 40),
        rng.lognormal(0, 1.5, 40),
    ):
        a, b = weighted_samples(
            np.tile(elements, 2),
            np.concatenate([weights_a, weights_b]),
            np.array([0, 40, 80]),
            4000,
        )
        similarity = (
            np.minimum(weights_a, weights_b).sum()
            / np.maximum(weights_a, weights_b).sum()
        )
        assert (a == b).mean() == pytest.approx(similarity, abs=0.03)


@pytest.mark.parametrize("tile_shingles", [250_000, 900])
def test_classes_match_brute_force_connected_components(spark, tile_shingles):
    variants = [
        (100 + n, apply_word_edits(generate_text(1, 150), n % 7, n)) for n in range(120)
    ]
    words = generate_text(2, 600).split()
    chain = [(300 + n, " ".join(words[15 * n :][:200])) for n in range(20)]
    other_rows = [
        (400, generate_text(3, 90)),
        (401, generate_text(3, 90).replace("the ", "THE\n")),
        (402, "a b"),
        (403, "a b c"),
    ]
    rows = make_edge_case_rows() + variants + chain + other_rows

    classes_df = near_duplicate_classes(
        documents(spark, rows), SimilarityRules(tile_shingles=tile_shingles)
    )
    actual = Counter(map(tuple, classes_df.collect()))

    assert actual == brute_force_classes(rows)
    assert {(319, 300), (401, 400), (403, 403), (3, 1)} <= actual.keys()


def test_texts_just_below_similarity_threshold_are_compared_only_with_pivots(
    spark, monkeypatch
):
    original_verify = near_duplicates._verified_links
    pair_counts = []

    def verify_spy(left, right, *args):
        pair_counts.append(
            left.select("group").join(right.select("group"), "group").count()
        )
        return original_verify(left, right, *args)

    monkeypatch.setattr(near_duplicates, "_verified_links", verify_spy)
    suffixes = [[f"{n}-{i}" for i in range(23 if n % 2 else 6)] for n in range(400)]
    rows = [
        (n, " ".join([generate_text(1, 204), *suffix]))
        for n, suffix in enumerate(suffixes)
    ]

    assert dict(near_duplicate_classes(documents(spark, rows)).collect()) == {
        n: n if n % 2 else 0 for n in range(400)
    }
    pivot_pair_count, *non_pivot_pair_counts = pair_counts
    assert (
        pivot_pair_count <= SimilarityRules.bands * len(rows)
        and sum(non_pivot_pair_counts) == 0
    )


def test_deduplication_keeps_one_row_per_class_and_preserves_schema(spark):
    text = generate_text(1, 300)
    rows = [
        (7, text),
        (3, apply_word_edits(text, 1, 0)),
        (3, apply_word_edits(text, 1, 0)),
        (None, text),
        (9, "other"),
        (None, "alone"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [rows[1], rows[4], rows[5]]
    )
