from datetime import datetime

import pytest

from leadflow.operators.consolidate import MergeRules, union_sources, consolidate_leads
from leadflow.operators.profile import build_customer_profiles, build_first_profiles
from leadflow.rules import MappedField
from leadflow.sources.tables import ParquetTables
from tests.awkward import generate_edge_case_tables
from tests.support import to_row_multiset, get_executed_plan, keyed, add_row_numbers

CONTACTS = add_row_numbers(
    {"Id": "C1", "Email": " A@X.TEST ", "FirstName": "Ari", "DoNotCall": False},
    {
        "Id": "C2",
        "Email": "a@x.test",
        "FirstName": "Later",
        "Phone": "200",
        "DoNotCall": False,
    },
    {"Id": "C3", "Email": "b@x.test", "FirstName": "", "Phone": " "},
    {
        "Id": "C4",
        "Email": "c@x.test",
        "FirstName": "Cam",
        "Phone": "400",
        "DoNotCall": True,
    },
    {
        "Id": "C5",
        "Email": "d@x.test",
        "FirstName": "",
        "Phone": "500",
        "DoNotCall": False,
    },
    {
        "Id": "",
        "Email": "e@x.test",
        "FirstName": "Eli",
        "Phone": "",
        "DoNotCall": False,
    },
    {"Id": "C7", "Email": "  ", "FirstName": "Blank", "DoNotCall": False},
)
PROFILES = [
    {"CustomerID": 0, "EmailAddress": "z@x.test", "FirstName": "Zed"},
    {
        "CustomerID": 11,
        "EmailAddress": "a@x.test",
        "FirstName": "Arin",
        "PhoneNumber": "919",
    },
    {
        "CustomerID": 11,
        "EmailAddress": "a@x.test",
        "FirstName": "Arin",
        "PhoneNumber": "911",
    },
    {"CustomerID": 12, "EmailAddress": "b@x.test", "PhoneNumber": "912"},
    {
        "CustomerID": 13,
        "EmailAddress": "c@x.test",
        "FirstName": "Camryn",
        "PhoneNumber": "913",
    },
    {
        "CustomerID": 14,
        "EmailAddress": "D@x.test",
        "FirstName": "Dee",
        "PhoneNumber": "914",
    },
    {
        "CustomerID": 15,
        "EmailAddress": "e@x.test",
        "FirstName": "Ellis",
        "PhoneNumber": "915",
    },
]


def test_crm_takes_precedence_with_erp_fallback(spark):
    assert keyed(
        consolidate_leads(spark, CONTACTS, PROFILES),
        "email",
        "firstname",
        "phone",
        "source",
        "sourceid",
    ) == {
        "a@x.test": ("Ari", "911", "Both", "C1"),
        "b@x.test": (None, " ", "Both", "C3"),
        "c@x.test": ("Camryn", "913", "ERP", "ERP-13"),
        "d@x.test": ("", "500", "Salesforce", "C5"),
        "D@x.test": ("Dee", "914", "ERP", "ERP-14"),
        "e@x.test": ("Eli", "915", "Both", "ERP-15"),
        "z@x.test": ("Zed", None, "ERP", None),
        "": ("Blank", None, "Salesforce", "C7"),
    }


def test_strict_rules_normalize_emails_and_suppress_opt_outs(spark):
    rules = MergeRules(
        clean_erp_emails=True, suppress_opt_outs=True, drop_blank_emails=True
    )
    sources = keyed(
        consolidate_leads(spark, CONTACTS, PROFILES, rules), "email", "source"
    )

    assert sources == {f"{name}@x.test": "Both" for name in "abde"} | {
        "z@x.test": "ERP"
    }


def test_lead_timestamps_use_provided_run_time(spark):
    leads = consolidate_leads(
        spark, CONTACTS, [], run_time=datetime(2030, 5, 6, 7, 8, 9, 500)
    )
    assert set(keyed(leads, "email", "createddate", "modifieddate").values()) == {
        (datetime(2030, 5, 6, 7, 8, 9),) * 2
    }


def test_missing_sources_warn_and_return_empty_df_with_same_schema(spark, caplog):
    leads = consolidate_leads(spark, None, None)

    assert (
        leads.isEmpty()
        and leads.dtypes == consolidate_leads(spark, CONTACTS, PROFILES).dtypes
    )
    assert (
        "CRM source is absent" in caplog.text and "ERP source is absent" in caplog.text
    )


def test_source_without_email_column_is_treated_as_empty(spark, caplog):
    assert set(
        keyed(
            consolidate_leads(spark, spark.range(3), PROFILES), "email", "source"
        ).values()
    ) == {"ERP"}
    assert "CRM source has no email column" in caplog.text


def test_accepts_mixed_case_columns_and_partial_schemas(spark):
    contacts = spark.sql(
        "SELECT 'A@x.test' AS EMAIL, double('NaN') AS Score, map('type', 'Contact') AS attributes"
    )
    profiles = spark.sql(
        "SELECT 'a@x.test' AS eMailAddress, 'Ann' AS FIRSTNAME, 0.5D AS score"
    )
    leads = consolidate_leads(spark, contacts, profiles, MergeRules(fields=None))

    assert keyed(leads, "email", "firstname", "score", "source", "sourceid") == {
        "a@x.test": ("Ann", 0.5, "Both", None)
    }
    assert keyed(consolidate_leads(spark, contacts, profiles), "email", "source") == {
        "a@x.test": "Both"
    }


def test_field_mapping_is_configurable_and_skips_missing_fields(spark):
    mapping = [
        MappedField("city", crm="Town", erp="place"),
        MappedField("fax", crm="telefax", erp="faxnumber"),
    ]
    contacts = spark.sql("SELECT 'a' AS email, 'Ulm' AS town, 'unused' AS city")
    union_df = union_sources(
        spark,
        contacts,
        spark.sql("SELECT 'b' AS email, 'Rom' AS place"),
        MergeRules(mapping),
    )

    assert keyed(union_df, "source", "city") == {"Salesforce": "Ulm", "ERP": "Rom"}
    assert "fax" not in union_df.columns


@pytest.mark.parametrize("exact_order_count", [False, True])
def test_merging_first_profiles_matches_all_profiles_regardless_of_partitioning(
    spark, data_with, exact_order_count
):
    tables = ParquetTables(spark, data_with(**generate_edge_case_tables(seed=4)))
    options = {"with_orders": True, "exact_order_count": exact_order_count}
    contacts = tables["crm_contacts"]
    rules = MergeRules(fields=None)
    leads_from_all = consolidate_leads(
        spark,
        contacts.repartition(5),
        build_customer_profiles(tables, **options).repartition(7),
        rules,
    )
    leads_from_first = consolidate_leads(
        spark, contacts, build_first_profiles(tables, **options), rules
    )

    assert to_row_multiset(leads_from_all.toArrow()) == to_row_multiset(
        leads_from_first.toArrow()
    )


def test_duplicate_address_link_doubles_order_count_unless_exact_count_enabled(
    spark, data_with
):
    data_dir = data_with(
        erp_customers=[{"customerid": 1, "personid": 5}],
        erp_persons=[{"businessentityid": 5}],
        erp_address_links=[{"businessentityid": 5, "addressid": 9}] * 2,
        erp_orders=add_row_numbers({}, {}, {}, column="salesorderid", customerid=1),
    )
    tables = ParquetTables(spark, data_dir)

    assert keyed(build_customer_profiles(tables), "customerid", "totalorders") == {1: 6}
    assert keyed(
        build_customer_profiles(tables, exact_order_count=True),
        "customerid",
        "totalorders",
    ) == {1: 3}


def test_merge_uses_single_shuffle(spark):
    assert (
        get_executed_plan(consolidate_leads(spark, CONTACTS, PROFILES)).count(
            "Exchange "
        )
        == 1
    )


def test_first_profile_follows_sort_order_with_nulls_and_duplicate_ids(spark):
    # Synthetic profiles whose alphabetical name order is the reverse of their rank.
    profiles = [
        {"customerid": 1, "firstname": "Al", "phonenumber": "1"},
        {"customerid": 1, "firstname": "Zoe"},
        {"emailaddress": "", "customerid": 2, "firstname": "Al"},
        {"emailaddress": "", "firstname": "Zoe"},
        {
            "emailaddress": "a",
            "customerid": 3,
            "firstname": "Al",
            "phonetype": "Work",
            "city": "Aue",
        },
        {
            "emailaddress": "a",
            "customerid": 3,
            "firstname": "Zoe",
            "phonetype": "Cell",
            "city": "Ulm",
        },
        {"emailaddress": "b"},
    ]
    assert keyed(
        consolidate_leads(spark, None, profiles * 2),
        "email",
        "firstname",
        "source",
        "sourceid",
    ) == {
        None: ("Zoe", "ERP", "ERP-1"),
        "": ("Zoe", "ERP", None),
        "a": ("Zoe", "ERP", "ERP-3"),
        "b": (None, "ERP", None),
    }


def test_preserves_non_orderable_columns(spark):
    profiles = spark.range(3).selectExpr(
        "'a' AS email", "id AS customerid", "map('account', id) AS tags"
    )
    assert keyed(
        consolidate_leads(spark, None, profiles, MergeRules(fields=None)),
        "email",
        "tags",
    ) == {"a": {"account": 0}}
