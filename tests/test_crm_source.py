import json

import pytest

from leadflow.plans.audits import crm_response_audit
from leadflow.plans.contacts import crm_incremental_merge
from leadflow.sinks.quarantine import Quarantine
from leadflow.sources.crm import (
    parse_responses,
    read_response_files,
    extract_response_records,
)
from leadflow.sources.tables import ParquetTables
from tests.support import (
    to_row_multiset,
    get_executed_plan,
    create_df,
    keyed,
    add_row_numbers,
)

# Synthetic responses, some of them intentionally malformed.
RECORDS = [
    {"Id": "a", "Email": "a@x.test"},
    {"Id": "b", "DoNotCall": True},
    {"EmailAddress": "c"},
]
VALID_BODY = json.dumps({"records": RECORDS})
RESPONSES = add_row_numbers(
    {"body": VALID_BODY},
    {"body": VALID_BODY, "statuscode": 500},
    {"body": VALID_BODY[:-1]},
    column="responseno",
    statuscode=200,
)


def test_body_with_truncation_or_trailing_content_is_unreadable(spark):
    malformed_bodies = [VALID_BODY[:length] for length in range(len(VALID_BODY))] + [
        VALID_BODY + suffix for suffix in ("}", "]", " x", VALID_BODY)
    ]
    malformed_bodies += [
        VALID_BODY + suffix
        for suffix in ('],"x":[1', '],"x":[{}', '],"bodies":[{}', ",{}]}")
    ]
    responses = create_df(
        spark,
        "crm_responses",
        *(
            {"body": body, "statuscode": 200}
            for body in [*malformed_bodies, f" {VALID_BODY}\n"]
        ),
    )
    outcomes = keyed(parse_responses(responses), "body", "outcome")

    assert outcomes == dict.fromkeys(malformed_bodies, "unreadable") | {
        f" {VALID_BODY}\n": "ok"
    }


def test_invalid_responses_are_quarantined_with_raw_body(spark, data_with, tmp_path):
    crm_response_audit(spark, data_with(crm_responses=RESPONSES), str(tmp_path))
    quarantine_df = Quarantine(spark, tmp_path / "quarantined_responses").read()

    assert keyed(quarantine_df, "responseno", "reason", "body") == {
        2: ("failed", VALID_BODY),
        3: ("unreadable", VALID_BODY[:-1]),
    }


def test_incremental_merge_is_idempotent(spark, data_with, tmp_path):
    data_dir = data_with(
        crm_responses=RESPONSES,
        crm_contacts=add_row_numbers({"id": "a"}, {"id": "z"}, {"id": ""}),
    )
    first_run = crm_incremental_merge(spark, data_dir, str(tmp_path))
    reason_counts = (
        Quarantine(spark, tmp_path / "quarantined_contacts")
        .read()
        .groupBy("reason")
        .count()
    )
    second_run = crm_incremental_merge(spark, data_dir, str(tmp_path))

    assert keyed(first_run, "id", "outcome") == {
        "a": "replaced",
        "b": "new",
        "z": "kept",
    }
    assert keyed(reason_counts, "reason", "count") == {
        "failed": 1,
        "unreadable": 1,
        "no_id": 2,
    }
    assert to_row_multiset(first_run.drop("outcome").toArrow()) == to_row_multiset(
        second_run.drop("outcome").toArrow()
    )


def test_responses_are_read_from_numbered_files(spark, tmp_path):
    (tmp_path / "2024-page-10.json").write_text(
        json.dumps({"records": [{"Id": "ö"}]}, indent=2, ensure_ascii=False)
    )
    (tmp_path / "2024-page-9.json").write_text('{"records": [{"Id": "first"}]}')
    records = extract_response_records(read_response_files(spark, str(tmp_path)))
    assert keyed(records, "responseno", "id") == {9: "first", 10: "ö"}

    (tmp_path / "unnumbered.json").write_text("{}")
    with pytest.raises(Exception, match="No response number"):
        read_response_files(spark, str(tmp_path)).collect()


def test_each_body_is_parsed_once(spark, small_data):
    assert (
        get_executed_plan(
            extract_response_records(ParquetTables(spark, small_data)["crm_responses"])
        ).count("from_json")
        == 1
    )


def test_quarantine_accumulates_across_batches_without_duplicates(
    spark, data_with, tmp_path
):
    first_batch_dir = data_with(
        crm_responses=RESPONSES, crm_contacts=add_row_numbers({"id": ""})
    )
    second_batch_dir = data_with(crm_responses=[{"responseno": 9, "statuscode": 503}])
    for data_dir in (first_batch_dir, second_batch_dir, first_batch_dir):
        crm_incremental_merge(spark, data_dir, str(tmp_path))

    rejection_reasons = keyed(
        Quarantine(spark, tmp_path / "quarantined_contacts").read(),
        "responseno",
        "reason",
    )
    assert rejection_reasons == {
        None: "no_id",
        1: "no_id",
        2: "failed",
        3: "unreadable",
        9: "failed",
    }
