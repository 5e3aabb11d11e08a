import random
import re
from collections import Counter

import pytest

from leadflow.llm.quality_rules import COUNTS, Threshold, apply_rules
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import get_executed_plan

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    parts = ["a", "a ", "b ", "1 ", "\x01", "\n", "\r\n", " ", "#<", "é ", "😀"]
    rows = (
        make_edge_case_rows()
        + [(100 + n, "".join(rng.choices(parts, k=n % 60))) for n in range(300)]
        + [(0, "a a a a")]
    )

    results = apply_rules(documents(spark, rows)).collect()

    assert len(results) == len(rows)
    assert all(
        tuple(row.quality[name] for name in COUNTS)
        == compute_reference_counts(row.text or "")
        for row in results
    )


def test_low_quality_texts_violate_expected_rules(spark):
    words = generate_text(1, 200).split()
    cases = {
        " ".join(words): [],
        " ".join(words[:50]): [],
        " ".join(words[:49]): ["n_words"],
        " ".join(words * 2): ["repeat_word_ratio"],
        " ".join(words) + "#" * 21: ["symbol_ratio"],
        " ".join(word + "s" for word in words): ["stop_word_ratio"],
        " ".join(words) + "\nmenu\nhome" * 4: ["dup_line_ratio"],
        "\n".join("- " + " ".join(words[i : i + 10]) for i in range(0, 200, 10)): [
            "bullet_line_ratio"
        ],
        " ".join(words) + " ... \r\n": ["ellipsis_line_ratio"],
    }
    results = apply_rules(documents(spark, list(enumerate(cases)))).collect()
    assert {row.text: row.quality.broken for row in results} == cases


def test_thresholds_can_be_loaded_from_a_table(spark):
    thresholds_df = spark.createDataFrame(
        [("n_words", None, 2.0)], "metric string, low double, high double"
    )
    results = apply_rules(
        documents(spark, [(1, "a b"), (2, "a b c")]), thresholds_df.collect()
    ).collect()
    assert {row.doc_id: row.quality.broken for row in results} == {
        1: [],
        2: ["n_words"],
    }

    with pytest.raises(ValueError, match="No such metrics"):
        apply_rules(documents(spark, []), [Threshold("beauty", low=1)])


def test_plan_is_one_projection_that_splits_words_once(spark, small_data):
    result_df = apply_rules(spark.read.parquet(f"{small_data}/documents.parquet"))
    plan = get_executed_plan(result_df)

    assert plan.count("Project") == 1
    assert not re.search("Python|Arrow|Exchange|Generate", plan)
    assert plan.count("regexp_extract_all") == 1
