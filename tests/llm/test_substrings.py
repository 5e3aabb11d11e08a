import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadflow.llm.rlz import ReferenceBlock, find_long_factors
from leadflow.llm.substrings import remove_repeated_passages
from tests.llm.support import documents, make_edge_case_rows, generate_text, texts


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_repeated_positions(token_lists, window):
    ngram_counts = Counter(
        tuple(tokens[i : i + window])
        for tokens in token_lists
        for i in range(len(tokens) - window + 1)
    )
    return [
        {
            i + offset
            for i in range(len(tokens))
            if ngram_counts[tuple(tokens[i : i + window])] > 1
            for offset in range(window)
        }
        for tokens in token_lists
    ]


def assert_matches_brute_force(spark, rows, window, **options):
    token_lists = [words(text) for _, text in rows]
    expected = Counter(
        (
            doc_id,
            len(tokens),
            len(removed),
            frozenset(removed),
            tuple(token for i, token in enumerate(tokens) if i not in removed),
        )
        for (doc_id, _), tokens, removed in zip(
            rows, token_lists, find_repeated_positions(token_lists, window)
        )
    )
    actual = Counter(
        (
            doc_id,
            n_words,
            n_removed,
            frozenset(i for span in spans for i in range(*span)),
            tuple(words(text)),
        )
        for doc_id, text, n_words, n_removed, spans in remove_repeated_passages(
            documents(spark, rows), window, **options
        ).collect()
    )
    assert actual == expected


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from("abc"), min_size=1, max_size=16),
        min_size=1,
        max_size=6,
    ),
    st.integers(1, 6),
)
def test_long_factors_cover_exactly_the_repeated_windows(passages, window):
    passage_counts = Counter(" ".join(passage) for passage in passages)
    block = ReferenceBlock(
        texts(*passage_counts),
        np.array([count > 1 for count in passage_counts.values()]),
    )
    covered = {
        i
        for start, end in zip(*find_long_factors(block, window))
        for i in range(start, end)
    }

    repeated = dict(
        zip(map(" ".join, passages), find_repeated_positions(passages, window))
    )
    assert covered == {
        start + i
        for start, passage in zip(block.starts, passage_counts)
        for i in repeated[passage]
    }


@pytest.mark.parametrize("crowded", [1024, 3])
def test_injected_repeats_and_edge_cases_match_brute_force(spark, crowded):
    shared = generate_text(100, 35)
    below_min_length = generate_text(101, 34)
    injected_rows = [
        *(
            (
                20 + n,
                f"{generate_text(20 + n, 9 * n)} {shared} {generate_text(40 + n, 30 - n)}",
            )
            for n in range(8)
        ),
        (30, shared.replace(" ", " \n\t")),
        (31, f"a {below_min_length} b"),
        (32, f"c {below_min_length} d"),
        (33, f"{generate_text(102, 50)} between {generate_text(102, 50)}"),
        (34, "echo " * 35),
        (35, "again " * 400),
        (36, shared.upper()),
        *(
            (50 + n, f"{generate_text(50 + n, n)} {f'stutter{n} ' * (34 + n)}")
            for n in range(40)
        ),
        *(
            (90 + n, " ".join((generate_text(190 + n, n).split() * 40)[: 35 + n]))
            for n in range(1, 40)
        ),
    ]
    assert_matches_brute_force(
        spark, make_edge_case_rows() + injected_rows, 35, crowded=crowded
    )


def test_small_vocabulary_texts_match_brute_force(spark):
    rng = random.Random(1)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 90)))) for n in range(60)]
    assert_matches_brute_force(spark, rows, 13, crowded=20)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " one\ntwo  a b c\n\nthree\t"), (2, "a b\tc")]
    actual = {
        row.doc_id: row.text
        for row in remove_repeated_passages(documents(spark, rows), 3).collect()
    }
    assert actual == {1: " one\ntwo  three\t", 2: ""}
