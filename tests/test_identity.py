import json

from leadflow.operators.identity import MAX_RECORDS_PER_IDENTIFIER
from leadflow.plans.identity import (
    identity_cluster_update,
    identity_clusters,
    identity_golden_records,
)
from leadflow.sinks.tables import StoredTable
from tests.support import keyed, add_row_numbers

CONTACTS = add_row_numbers(
    {"email": "a@x.test"}, {"phone": "555-000-1111"}, {"email": "c@x.test"}
)


def pull(response_number, *records):
    """Build a single-row list holding a mock CRM response with the given records."""
    return [
        {
            "responseno": response_number,
            "statuscode": 200,
            "body": json.dumps({"records": records}),
        }
    ]


def read_stored_clusters(spark, path):
    members_df = StoredTable(spark, path, key=("node",)).read()
    return {tuple(node): component.recordid for node, component in members_df.collect()}


def test_identifier_exceeding_max_records_is_excluded_from_matching(spark, data_with):
    contacts = [{"email": "family@x.test"}] * MAX_RECORDS_PER_IDENTIFIER + [
        {"email": "none@x.test"}
    ] * (MAX_RECORDS_PER_IDENTIFIER + 1)
    size_counts_df = (
        identity_clusters(spark, data_with(crm_contacts=add_row_numbers(*contacts)))
        .groupBy("cluster_size")
        .count()
    )

    assert keyed(size_counts_df, "cluster_size", "count") == {
        MAX_RECORDS_PER_IDENTIFIER: MAX_RECORDS_PER_IDENTIFIER,
        1: MAX_RECORDS_PER_IDENTIFIER + 1,
    }


def test_every_record_is_mapped_to_its_golden_record(spark, data_with, tmp_path):
    person = {
        "businessentityid": 9,
        "emailaddress": "A@x.test ",
        "phonenumber": "(555) 000 1111",
    }
    data = data_with(
        crm_contacts=CONTACTS,
        erp_persons=[person],
        erp_emails=[person],
        erp_phones=[person],
    )
    golden_records_df = identity_golden_records(spark, data, str(tmp_path))

    identifiers_by_cluster = keyed(
        golden_records_df, "cluster_recordid", "email", "phone"
    )
    assert identifiers_by_cluster == {
        1: ("a@x.test", "5550001111"),
        3: ("c@x.test", None),
    }
    expected = {("crm", 1, 0): 1, ("crm", 2, 0): 1, ("erp", 9, 0): 1, ("crm", 3, 0): 3}
    assert read_stored_clusters(spark, tmp_path / "record_map") == expected


def test_cluster_update_is_incremental_and_idempotent(spark, data_with, tmp_path):
    def update(**tables):
        result_df = identity_cluster_update(spark, data_with(**tables), str(tmp_path))
        return keyed(
            result_df, "cluster_recordid", "new_recordid", "old_clusters", "new_records"
        )

    first_batch = pull(
        70, {"Email": "a@x.test", "Id": "new"}, {"Email": "stranger@x.test"}
    )
    second_batch = pull(80, {"Id": "new", "Phone": "5550001111"})

    assert update(crm_contacts=CONTACTS, crm_responses=first_batch) == {
        1: (1, 1, 1),
        2: (2, 1, 0),
        3: (3, 1, 0),
    }
    assert update(crm_responses=second_batch) == {
        1: (1, 2, 1),
        2: (1, 2, 1),
        3: (3, 1, 0),
        70: (70, 1, 0),
    }
    assert update(crm_responses=second_batch) == {
        1: (1, 1, 0),
        3: (3, 1, 0),
        70: (70, 1, 0),
    }
    assert read_stored_clusters(spark, tmp_path / "cluster_members") == {
        ("crm", 1, 0): 1,
        ("crm", 2, 0): 1,
        ("crm", 3, 0): 3,
        ("pull", 70, 0): 1,
        ("pull", 70, 1): 70,
        ("pull", 80, 0): 1,
    }
