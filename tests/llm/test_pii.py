"""Tests for PII detection and redaction. All addresses, numbers and secrets are synthetic."""

import re
import time
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadflow.llm.crf import ChainCRF
from leadflow.llm.pii import find_personal_data, redact, train_tagger
from leadflow.llm.pii_examples import (
    generate_labelled_sentences,
    build_synthetic_examples,
)
from leadflow.llm.pii_patterns import find_pattern_spans
from tests.llm.support import documents, make_edge_case_rows, read_table_rows, texts


def extract_digits(match):
    return re.findall("[0-9]", match)


def passes_luhn(match):
    doubled = "".join(
        str(int(digit) * (1 + i % 2))
        for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return sum(map(int, doubled)) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(build_synthetic_examples(spark))


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.-+ ()é07",
                "b.c",
                "1.2.",
                "255",
                "256",
                "0000",
                "4111111111111111",
                "+1 555",
            ]
        )
    )
)
def test_pattern_spans_match_reference_rules(parts):
    text = "".join(parts)
    assert list(find_pattern_spans(text)) == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match.group())
    ]


def test_pattern_matching_takes_linear_time_on_long_runs():
    start_time = time.process_time()
    assert not list(
        find_pattern_spans(
            "a" * 300_000 + " @ " + "9" * 300_000 + ".1.1.1 " + "9" * 300_000
        )
    )
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("lead_of_outside", [0, 3])
def test_crf_decoding_returns_highest_scoring_path(lead_of_outside):
    rng = np.random.default_rng(0)
    offsets = np.cumsum([0, *rng.integers(0, 7, 30)])
    emission = rng.normal(0, 2, (offsets[-1], 3)) + [lead_of_outside, 0, 0]
    crf = ChainCRF(emission, rng.normal(0, 1, (3, 3)))
    labels = crf.decode(np.arange(offsets[-1])[None], offsets)

    def score_path(path, start):
        transition_score = sum(crf.transition[pair] for pair in pairwise((0, *path, 0)))
        return transition_score + sum(
            emission[start + i, label] for i, label in enumerate(path)
        )

    for start, end in pairwise(offsets):
        assert tuple(labels[start:end]) == max(
            product(range(3), repeat=end - start), key=lambda p: score_path(p, start)
        )


def test_crf_tags_held_out_sentences(tagger):
    sentences, gold_spans = zip(*generate_labelled_sentences(600, seed=1))
    predicted = {
        (n, *span[:3])
        for n, spans in enumerate(tagger.tagged_spans(texts(*sentences)))
        for span in spans
    }
    expected = {(n, *span) for n, spans in enumerate(gold_spans) for span in spans}
    assert len(predicted & expected) > 0.9 * max(len(predicted), len(expected))


def test_no_false_positives_on_plain_prose(tagger, medium_data):
    plain_texts = [
        text
        for (text,) in read_table_rows(medium_data, "documents", "text")
        if not re.search("[0-9]{2}|@", text)
    ]
    assert len(plain_texts) > 500 and not any(tagger.spans(texts(*plain_texts)))
    assert tagger.spans(
        texts("We meet at noon at home.", "Look at this at once, or stay at the net")
    ) == [[], []]


def test_crf_adds_spans_and_preserves_pattern_spans(spark, tagger):
    text = "😀 Call (555) 010-4477 or write to ann@example.org, else bob [at] example [dot] com today."
    rows = find_personal_data(
        documents(spark, [*make_edge_case_rows(), (99, text)]), tagger
    ).collect()

    assert len(rows) == len(make_edge_case_rows()) + 1
    assert [
        (row.doc_id, kind, text[start:end], from_pattern)
        for row in rows
        for kind, start, end, from_pattern in row.spans
    ] == [
        (99, "email", "ann@example.org", True),
        (99, "email", "bob [at] example [dot] com", False),
        (99, "phone", "(555) 010-4477", False),
    ]


def test_redaction_changes_only_pii_spans(spark, tagger):
    text = f'From 10.0.0.1@example.org with 4111 1111 1111 1111 and token = "{"3fa9" * 10}" it came.'
    docs_df = documents(spark, [*make_edge_case_rows(), (99, text)])
    redacted_df = redact(docs_df, tagger)

    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        *make_edge_case_rows(),
        (99, 'From [EMAIL] with [CARD] and token = "[SECRET]" it came.'),
    ]
    assert Counter(row[:2] for row in redacted_df.collect()) == Counter(expected)


@pytest.mark.parametrize(
    "examples", [[], [(None, None), ("", []), ("some words", [None, (None, 0, 4)])]]
)
def test_tagger_falls_back_to_patterns_without_valid_examples(spark, examples):
    untrained_tagger = train_tagger(
        spark.createDataFrame(examples, build_synthetic_examples(spark).schema)
    )
    assert untrained_tagger.spans(texts("call 555-010-4477", "a@b.c")) == [
        [],
        [("email", 0, 5, True)],
    ]
