"""Tests for warehouse load rules, which apply to both file and database storage."""

import pytest

from leadflow.operators.consolidate import consolidate_leads
from leadflow.operators.upsert import compare_tables
from leadflow.plans.consent import purge_opted_out_leads
from leadflow.plans.load import load_with_quarantine, merge_case_variant_leads
from leadflow.plans.steps.load import atomic_load
from leadflow.sinks.quarantine import Quarantine
from leadflow.sinks.tables import StoredTable
from leadflow.sinks.warehouse import Warehouse
from tests.support import create_df, keyed, add_row_numbers


def batch(spark, *rows):
    return create_df(spark, "lead_batches", *add_row_numbers(*rows, batchno=1))


def test_quarantines_rejected_records_intact_and_loads_valid_records(
    spark, data_with, tmp_path
):
    records = [
        {"email": "a", "city": "1"},
        {"email": "a", "city": "2", "source": "Both"},
        {"city": "3"},
    ]
    records.append({"email": "b", "city": "4" * 101})
    data = data_with(
        leads=[{"leadid": 7, "email": "a"}],
        lead_batches=add_row_numbers(*records, batchno=1),
    )
    load_with_quarantine(spark, data, str(tmp_path))

    assert keyed(Warehouse(spark, str(tmp_path)).read(), "leadid", "city") == {7: "2"}
    quarantine = Quarantine(spark, tmp_path / "quarantine").read()
    assert keyed(quarantine, "reason", "city") == {
        "duplicate": "1",
        "no_email": "3",
        "too_long": "4" * 101,
    }


def test_rerunning_merge_preserves_retired_id_mapping(spark, data_with, tmp_path):
    data = data_with(
        leads=add_row_numbers(
            {"email": "A"},
            {"email": "b"},
            {"email": " a"},
            {"email": "a"},
            column="leadid",
        )
    )
    for _ in range(2):
        assert keyed(
            merge_case_variant_leads(spark, data, str(tmp_path)), "email", "leadid"
        ) == {"a": 1, "b": 2}

    retired = StoredTable(
        spark, tmp_path / "retired_ids", key=("retired_leadid",)
    ).read()
    assert keyed(retired, "retired_leadid", "leadid") == {3: 1, 4: 1}


def test_purged_lead_id_is_not_reused(spark, data_with, tmp_path):
    leads = [{"leadid": 1, "email": "stays"}, {"leadid": 90_000, "email": "Leaves "}]
    data = data_with(
        leads=leads,
        crm_contacts=add_row_numbers({"email": "leaves", "donotcall": True}),
    )
    assert keyed(
        purge_opted_out_leads(spark, data, str(tmp_path)), "email", "leadid"
    ) == {"stays": 1}

    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load(batch(spark, {"email": "new"}))
    assert keyed(warehouse.read(), "email", "leadid")["new"] > 90_000


def test_quarantine_accumulates_across_runs_without_duplicates(
    spark, data_with, tmp_path
):
    weekly_data = [
        data_with(lead_batches=add_row_numbers({"city": f"week {week}"}, batchno=week))
        for week in (1, 2)
    ]
    for data in (*weekly_data, weekly_data[1]):
        load_with_quarantine(spark, data, str(tmp_path))

    assert keyed(
        Quarantine(spark, tmp_path / "quarantine").read(), "batchno", "city"
    ) == {1: "week 1", 2: "week 2"}


def test_atomic_load_commits_valid_batch_and_rejects_entire_invalid_batch(
    spark, data_with
):
    records = add_row_numbers(
        {"email": "a", "batchno": 1},
        {"email": "b"},
        {"email": "c", "city": "x" * 101},
        batchno=2,
    )
    assert [
        row.email
        for row in atomic_load(spark, data_with(lead_batches=records)).collect()
    ] == ["a"]


def test_load_results_match_with_and_without_broadcast_pruning(
    spark, small_data, tmp_path, monkeypatch
):
    def run_load(subdir):
        warehouse = Warehouse(
            spark,
            str(tmp_path / subdir),
            spark.read.parquet(f"{small_data}/leads.parquet"),
        )
        return warehouse.load(
            spark.read.parquet(f"{small_data}/lead_batches.parquet")
        ), set(warehouse.read().collect())

    pruned_result = run_load("bypassing")
    monkeypatch.setattr("leadflow.sinks.warehouse.MAX_BROADCAST_KEYS", 0)
    assert run_load("whole") == pruned_result


# Synthetic leads as (leadid, email, city); some intentionally violate the table's key constraints.
@pytest.mark.parametrize(
    ("before", "after", "expected"),
    [
        ([], [], (0, 0, 0, 0, 0)),
        ([(1, "a", None)], [], (0, 0, 0, 1, 0)),
        (
            [(1, "a", None), (2, "b", None)],
            [(1, "a", None), (2, "b", ""), (2, "c", None)],
            (3, 1, 1, 0, 1),
        ),
        (
            [(1, None, "x"), (None, "", None)],
            [(1, None, "x"), (None, "", None)],
            (2, 1, 0, 1, 1),
        ),
        ([(1, "a", "x")], [(1, "a", "x"), (1, "a", "x")], (2, 0, 0, 0, 1)),
        (
            [(1, "a", "x"), (2, "a", "x")],
            [(1, "a", "x"), (2, "a", "x")],
            (4, 0, 2, 2, 0),
        ),
    ],
)
def test_compare_tables_handles_null_and_duplicate_keys(spark, before, after, expected):
    tables = (
        spark.createDataFrame(rows, "leadid bigint, email string, city string")
        for rows in (before, after)
    )
    assert tuple(compare_tables(*tables).first()) == expected


@pytest.mark.parametrize("ids", [[], [None], [-5000], [7000, 7000, None]])
def test_new_ids_and_totals_are_correct_regardless_of_existing_ids(
    spark, tmp_path, ids
):
    existing_leads = create_df(
        spark,
        "leads",
        *({"leadid": lead_id, "email": f"{i}@x.test"} for i, lead_id in enumerate(ids)),
    )
    warehouse = Warehouse(spark, str(tmp_path), initial=existing_leads)
    (result,) = warehouse.load(batch(spark, {"email": "new@x.test"}))

    assert (result.inserted, result.total_leads) == (1, len(ids) + 1)
    assert keyed(warehouse.read(), "email", "leadid")["new@x.test"] > max(
        [0, *filter(None, ids)]
    )
