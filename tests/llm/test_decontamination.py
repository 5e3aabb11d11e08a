import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from leadflow.llm import qgrams
from leadflow.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from leadflow.llm.text import code_points
from tests.llm.support import documents, make_edge_case_rows, generate_text, texts

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    (1, generate_text(201, 40)),
    (2, generate_text(202, 30)),
    (2, generate_text(202, 30)),
    (None, generate_text(203, 7)),
    (4, None),
    (5, "the"),
]


def min_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_char != text_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row)


def add_typos(text, n_typos, rng):
    for _ in range(n_typos):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "a", "b" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.fixture
def items(spark):
    return documents(spark, BENCHMARK_ITEMS).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("hits_at_once", [2**20, 40])
def test_qgram_search_matches_brute_force_alignment(monkeypatch, hits_at_once):
    monkeypatch.setattr(qgrams, "HITS_AT_ONCE", hits_at_once)
    rng = random.Random(0)

    def generate_noise(min_length, max_length):
        return "".join(rng.choices("abc", k=rng.randint(min_length, max_length)))

    patterns = [generate_noise(12, 30) for _ in range(8)]
    haystacks = [
        generate_noise(0, 3) * 4
        + add_typos(rng.choice(patterns), n % 7, rng)
        + generate_noise(0, 9)
        for n in range(90)
    ]
    haystacks.append("")
    characters, offsets = code_points(texts(*patterns))
    max_edits = np.diff(offsets) // 6
    index = qgrams.PatternIndex(
        characters, offsets[:-1], np.diff(offsets), max_edits, q=3
    )

    actual = {}
    for batch in index.search(*code_points(texts(*haystacks))):
        for text_idx, pattern_idx, start, end, edits in zip(*batch):
            assert (
                min_edit_distance(patterns[pattern_idx], "".join(haystacks)[start:end])
                <= edits
            )
            actual[text_idx, pattern_idx] = min(
                edits, actual.get((text_idx, pattern_idx), edits)
            )
    pairs = product(enumerate(haystacks), enumerate(patterns))
    distances = {
        (t, p): min_edit_distance(pattern, text) for (t, text), (p, pattern) in pairs
    }
    assert actual == {
        pair: edits for pair, edits in distances.items() if edits <= max_edits[pair[1]]
    }


def test_exact_edited_reformatted_and_partial_leaks_are_flagged(spark, items):
    item = BENCHMARK_ITEMS[0][1]
    leaks = [
        item,
        add_typos(item, 15, random.Random(0)),
        item.title().replace(" ", " |\n"),
        item[50:160],
        BENCHMARK_ITEMS[3][1],
    ]
    contaminated = [
        (100 + n, f"{generate_text(n + 300, 50)} {leak} {generate_text(n + 400, 50)}")
        for n, leak in enumerate(leaks)
    ]
    clean = [*make_edge_case_rows(), (100, item[:40])]
    docs_df = documents(spark, contaminated + clean)

    flags = Counter(
        (doc_id, flag, bool(matches))
        for doc_id, flag, matches in flag_contaminated(docs_df, items).collect()
    )
    decontaminated_df = drop_contaminated(docs_df, items)

    assert flags == Counter(
        [(doc_id, True, True) for doc_id, _ in contaminated]
        + [(doc_id, False, False) for doc_id, _ in clean]
    )
    assert decontaminated_df.dtypes == docs_df.dtypes
    assert Counter(row[:2] for row in decontaminated_df.collect()) == Counter(clean)


@pytest.mark.parametrize("block_chars", [10_000, 150])
def test_leak_offsets_refer_to_original_text(spark, items, block_chars):
    first = BENCHMARK_ITEMS[0][1].rstrip(".,")
    second = BENCHMARK_ITEMS[1][1].rstrip(".,")
    text = f"😀 ...   {first} --- {second}!"
    leaks = find_leaks(
        documents(spark, [(1, text)]), items, block_chars=block_chars
    ).collect()
    matches = sorted(
        (row.item_id, text[row.start : row.end], row.edits) for row in leaks
    )
    assert matches == [(1, first, 0), (2, second, 0)]
