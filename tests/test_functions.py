import sys
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadflow.functions import provenance, text, times
from leadflow.schemas import TEXT, schema
from leadflow.sources.frames import from_records


def apply(spark, column_fn, values):
    df = from_records(spark, [{"value": value} for value in values], schema(value=TEXT))
    return {
        value: result
        for value, result in df.select("value", column_fn("value")).collect()
    }


def assert_maps(spark, column_fn, expected):
    assert apply(spark, column_fn, expected) == expected


def test_whitespace_matches_unicode_whitespace(spark):
    assert text.WHITESPACE == "".join(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )
    removed = [
        value
        for value, compacted in apply(
            spark, text.compact, map(chr, range(0xD800))
        ).items()
        if not compacted
    ]
    assert "".join(sorted(removed)) == text.WHITESPACE


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.text(text.WHITESPACE + "aZ@.Éßİж\u200b\ufeff\U0001f600"), min_size=20)
)
def test_text_normalization_matches_python(spark, values):
    assert_maps(spark, text.clean, {value: value.lower().strip() for value in values})
    assert_maps(
        spark,
        text.is_blank,
        {None: True} | {value: not value.strip() for value in values},
    )
    assert_maps(
        spark,
        text.squeeze,
        {value: " ".join(value.lower().split()) for value in values},
    )


def test_phone_key_requires_seven_ascii_digits(spark):
    assert_maps(
        spark,
        text.phone_key,
        {"(555) 010-0": "5550100", "555-010": None, "٥٥٥٠١٠٠٠": None, None: None},
    )


def test_street_key_normalizes_full_address_line_and_strips_unit(spark):
    expected = {
        " 12  ELM Rd.": "12 elm road",
        "12 Elm Road\nUnit 4": "12 elm road",
        "12 N. Main St, Apt 3b": "12 north main street",
        "12 North Oak Ave": "12 north oak avenue",
        "PO Box 12": "po box 12",
        "PO Box 99": "po box 99",
        "Rue de Rivoli 3": "rue de rivoli 3",
        "7 Flat Road": "7 flat road",
        " ": None,
    }
    assert_maps(spark, text.street_key, expected)


def test_email_domain_is_extracted_only_from_well_formed_emails(spark):
    malformed = [
        "@x.test",
        "a@x",
        "a@x.",
        "a@.test",
        "a@x..test",
        "a@b@x.test",
        "a b@x.test",
        "a@x.test\n",
    ]
    long_domain = "b." * 20_000 + "test"
    well_formed = {"a.b@x.y.test": "x.y.test", f"a@{long_domain}": long_domain}
    assert_maps(spark, text.email_domain, well_formed | dict.fromkeys(malformed))


def test_is_true_accepts_only_case_insensitive_true(spark):
    assert_maps(
        spark,
        provenance.is_true,
        {"TRUE": True, "true": True, "1": False, "yes": False, None: False},
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_timestamps_are_independent_of_session_time_zone(session_with, zone):
    spark = session_with({"spark.sql.session.timeZone": zone})
    invalid_timestamps = [
        "2024-02-30T00:00:00.000+0000",
        "2024-06-01T24:00:00.000+0000",
        "2024-06-01T12:00:00.000+0099",
    ]
    expected_parsed = {
        "2024-03-10T02:30:00.250+0000": datetime(2024, 3, 10, 2, 30, 0, 250_000),
        "2024-01-01T03:00:00.000+0530": datetime(2023, 12, 31, 21, 30),
        "2024-01-01T03:00:00.000-0045": datetime(2024, 1, 1, 3, 45),
    }

    assert_maps(
        spark,
        times.crm_instant,
        expected_parsed | dict.fromkeys([*invalid_timestamps, "", None]),
    )
    expected_formatted = {
        "2024-03-10T02:30:00.999+0000": "2024-03-10 02:30:00",
        None: None,
    }
    assert_maps(
        spark,
        lambda column: times.format_timestamp(times.crm_instant(column)),
        expected_formatted,
    )
