"""Test that all string pairs at edit distance 1 are found without shuffling one row per character."""

import random

import pytest

from leadflow.operators import similarity
from leadflow.operators.similarity import find_one_edit_pairs
from leadflow.plans.matching import email_typo_matches
from tests.support import add_row_numbers

ALPHABET = "a\u00e9\U0001f600"


def typos(text):
    """Map every string one edit away from ``text`` to its edit type."""
    variants = {}
    for i in range(len(text) + 1):
        prefix, suffix = text[:i], text[i:]
        variants |= {prefix + char + suffix: "extra" for char in ALPHABET}
        if suffix:
            variants |= {prefix + char + suffix[1:]: "replaced" for char in ALPHABET}
            variants |= {
                prefix + suffix[1:]: "missing",
                prefix + suffix[:2][::-1] + suffix[2:]: "swapped",
            }
    return {typo: edit for typo, edit in variants.items() if typo != text}


def collect_one_edit_pairs(spark, left, right, **options):
    sides = {"typed": left, "known": right}
    dfs = (
        spark.createDataFrame([(text,) for text in texts], f"{column} string")
        for column, texts in sides.items()
    )
    return sorted(map(tuple, find_one_edit_pairs(*dfs, **options).collect()))


@pytest.mark.parametrize("block_texts", [0, 12, 10**9])
def test_finds_every_edit_at_every_position_for_any_block_size_limit(
    spark, block_texts
):
    # Generate strings from a small alphabet so that runs of one character cross segment boundaries.
    rng = random.Random(0)
    base_texts = {
        "".join(rng.choices(ALPHABET, k=length))
        for length in range(26)
        for _ in range(4)
    } | {"a" * 16}
    left = sorted(base_texts.union(*map(typos, base_texts)))
    right = base_texts.union(rng.sample(left, 300))
    left_set = set(left)
    expected = [
        (typo, text, edit)
        for text in right
        for typo, edit in typos(text).items()
        if typo in left_set
    ]

    assert collect_one_edit_pairs(
        spark, left, right, block_texts=block_texts
    ) == sorted(expected)


# Synthetic emails: the first pattern varies in every segment, the second only in its first segment (10 characters).
@pytest.mark.parametrize(
    ("pattern", "most"),
    [("{0}.ann.{0}.lee@{0}.mail.test", 0), ("{0}@customers.example.test", 1 + 10)],
)
def test_deletion_variants_are_generated_only_for_segments_of_oversized_blocks(
    spark, monkeypatch, pattern, most
):
    emails = [pattern.format(n) for n in range(1000, 2000)]
    original_deletions = similarity._deletions
    row_counts = []

    def deletions_spy(texts_df, side):
        row_counts.append((variants_df := original_deletions(texts_df, side)).count())
        return variants_df

    monkeypatch.setattr(similarity, "_deletions", deletions_spy)
    collect_one_edit_pairs(spark, emails[::2], emails[1::2])
    assert sum(row_counts) <= most * len(emails)


def test_blank_emails_duplicates_and_empty_tables_add_no_matches(spark, data_with):
    # Synthetic emails that deliberately include blanks and duplicates.
    contacts = add_row_numbers(
        *({"email": email} for email in (None, "", " ", "x", "ab", " AB", "ab", "abc"))
    )
    erp_emails = [
        {"businessentityid": 1, "emailaddress": email}
        for email in (None, "", "y", "ba", "BA ", "abc")
    ]
    matches_df = email_typo_matches(
        spark, data_with(crm_contacts=contacts * 2, erp_emails=erp_emails * 2)
    )

    expected = [
        ("ab", "abc", "missing", 2),
        ("ab", "ba", "swapped", 2),
        ("x", "y", "replaced", 1),
    ]
    assert sorted(map(tuple, matches_df.collect())) == expected
    assert email_typo_matches(spark, data_with(crm_contacts=contacts)).isEmpty()
    assert email_typo_matches(spark, data_with(erp_emails=erp_emails)).isEmpty()
