"""Denormalise the ERP tables into flat customer profiles.

A profile row is one combination of a customer's email, phone and address. Before joining, each of the
three is aggregated to distinct values with a count, and orders to one row per customer, so the joins
produce exactly the output rows with no further aggregation. The joins share one partitioning by
person; only persons with a very high fan-out are split into tiles.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import concat_null_safe
from leadflow.functions.times import timestamp_literal, format_timestamp
from leadflow.operators.conform import (
    select_fields,
    tag_source,
    union_by_name,
    with_email_key,
)
from leadflow.operators.dedup import first_per_key
from leadflow.operators.joins import lookup_join, tiled_join
from leadflow.operators.orders import with_order_summary
from leadflow.rules import ERP, RUN_TIME
from leadflow.schemas import CUSTOMER_PROFILE
from leadflow.session import get_shuffle_partitions
from leadflow.sources.tables import Tables

PERSON_ID_COL = "businessentityid"
PHONE_KEY = ("phonenumber", "phonetype")
ADDRESS_KEY = ("addressline1", "city", "stateprovince", "country")
# Sort order used to break ties between profile rows with the same email.
PROFILE_ORDER = ("customerid", *PHONE_KEY, *ADDRESS_KEY)

_COMPLETENESS_COLUMNS = {
    "email": "emailaddress",
    "phone": "phonenumber",
    "address": "addressline1",
}


def get_code_lookup(lookups: DataFrame, kind: str) -> DataFrame:
    """Return one ERP lookup table: ``phonetype``, ``territory``, ``state`` or ``country``."""
    return lookups.filter(F.col("kind") == kind)


def with_territory(customers: DataFrame, lookups: DataFrame) -> DataFrame:
    """Look up ``territory`` and ``countryregioncode`` by ``territoryid``; unknown ids give nulls."""
    territories = get_code_lookup(lookups, "territory").selectExpr(
        "lookupid AS territoryid", "name AS territory", "countryregioncode"
    )
    return customers.join(territories, "territoryid", "left")


def full_name() -> Column:
    """Concatenate first, middle and last name with spaces. A missing middle name leaves two spaces."""
    return concat_null_safe(" ", "firstname", "middlename", "lastname")


def customer_persons(customers: DataFrame, persons: DataFrame) -> DataFrame:
    """Join customers to persons and add the full name, dropping stores and customers with no matching person."""
    accounts = customers.withColumnsRenamed(
        {"personid": PERSON_ID_COL, "modifieddate": "customermodifieddate"}
    )
    return accounts.join(persons, PERSON_ID_COL).withColumn("fullname", full_name())


def person_accounts(erp: Tables) -> DataFrame:
    """Return the customer id and person id of each customer with a matching person."""
    accounts = erp["erp_customers"].selectExpr(
        "customerid", f"personid AS {PERSON_ID_COL}"
    )
    return accounts.join(erp["erp_persons"], PERSON_ID_COL, "left_semi")


def person_email_keys(emails: DataFrame) -> DataFrame:
    """Return the distinct pairs of person id and cleaned, non-blank ``email``."""
    return (
        with_email_key(emails, "emailaddress").select(PERSON_ID_COL, "email").distinct()
    )


def person_phones(erp: Tables) -> DataFrame:
    """Return every phone row with its phone type name."""
    phone_types = get_code_lookup(erp["erp_lookups"], "phonetype").selectExpr(
        "lookupid AS phonenumbertypeid", "name AS phonetype"
    )
    return (
        erp["erp_phones"]
        .join(phone_types, "phonenumbertypeid", "left")
        .select(PERSON_ID_COL, *PHONE_KEY)
    )


def linked_addresses(erp: Tables) -> DataFrame:
    """Join address links to their raw addresses, dropping orphaned links."""
    return erp["erp_address_links"].join(erp["erp_addresses"], "addressid")


def person_addresses(erp: Tables) -> DataFrame:
    """Join every address link to its address, state and country; orphaned links give nulls."""
    # The lookup tables have a few hundred rows at any scale; coalescing to one partition avoids a window shuffle.
    is_country = "kind = 'country' AND countryregioncode IS NOT NULL"
    country = F.expr(
        f"min_by(name, IF({is_country}, lookupid, NULL)) OVER (PARTITION BY countryregioncode)"
    )
    lookups = erp["erp_lookups"].coalesce(1).withColumn("country", country)
    states = get_code_lookup(lookups, "state").selectExpr(
        "lookupid AS stateprovinceid", "name AS stateprovince", "country"
    )
    links = erp["erp_address_links"].withColumnRenamed("addressid", "linked")
    return (
        links.join(erp["erp_addresses"], F.expr("linked = addressid"), "left")
        .join(states, "stateprovinceid", "left")
        .selectExpr(
            PERSON_ID_COL, "addressid", *ADDRESS_KEY, "addressline2", "postalcode"
        )
    )


def select_person_ids(erp: Tables, *table_names: str) -> list[DataFrame]:
    """Select the person id column from each named table, for estimating join fan-out per person."""
    return [
        erp[name].withColumnRenamed("personid", PERSON_ID_COL).select(PERSON_ID_COL)
        for name in table_names
    ]


def accounts_with_contact_points(erp: Tables) -> DataFrame:
    """Return one row per account and distinct email and phone combination, with nulls where either is missing."""
    person_ids = select_person_ids(erp, "erp_customers", "erp_emails", "erp_phones")
    sides = [person_accounts(erp), _count_emails(erp), _count_phones(erp)]
    return tiled_join(sides, PERSON_ID_COL, "left", sized_by=person_ids)


def build_customer_profiles(
    erp: Tables,
    run_time: datetime = RUN_TIME,
    *,
    with_orders: bool = True,
    exact_order_count: bool = False,
) -> DataFrame:
    """Build one profile row per customer and distinct combination of email, phone and address.

    ``totalorders`` is the order count multiplied by the number of source rows collapsed into the profile row,
    matching a flat join of the tables; set ``exact_order_count`` to get the true count instead.
    Addresses that differ only in second line or postal code take both from the lowest address id.
    """
    accounts = customer_persons(_get_accounts(erp, with_orders), erp["erp_persons"])
    sides = [accounts, _count_emails(erp), _count_phones(erp), _count_addresses(erp)]
    person_ids = select_person_ids(
        erp, "erp_customers", "erp_emails", "erp_phones", "erp_address_links"
    )
    profiles = tiled_join(sides, PERSON_ID_COL, "left", sized_by=person_ids)
    return _finalize_profiles(
        profiles, erp, run_time, multiply_orders=with_orders and not exact_order_count
    )


def build_first_profiles(
    erp: Tables,
    run_time: datetime = RUN_TIME,
    *,
    with_orders: bool = False,
    exact_order_count: bool = False,
) -> DataFrame:
    """Build only the first ``build_customer_profiles`` row per person and email, ordered by ``PROFILE_ORDER``.

    The merge uses only these rows. The first combination consists of the first account, phone and
    address, so the other combinations are never computed.
    """
    multiply_orders = with_orders and not exact_order_count
    if multiply_orders:
        phones = first_per_key(_count_phones(erp), PERSON_ID_COL, PHONE_KEY)
        addresses = first_per_key(_count_addresses(erp), PERSON_ID_COL, ADDRESS_KEY)
    else:
        phones = first_per_key(person_phones(erp), PERSON_ID_COL, PHONE_KEY)
        id_nulls_last = [F.isnull("addressid"), "addressid"]
        addresses = first_per_key(
            person_addresses(erp),
            PERSON_ID_COL,
            [*ADDRESS_KEY, *id_nulls_last],
            by_window=True,
        )
    accounts = first_per_key(
        _get_accounts(erp, with_orders), "personid", ["customerid"], by_window=True
    )
    # The join reuses this shuffle. An explicit count stops Spark from coalescing the narrow partitions into fewer tasks.
    repartitioned = erp["erp_persons"].repartition(
        get_shuffle_partitions(accounts.sparkSession), PERSON_ID_COL
    )
    persons = (
        customer_persons(accounts, repartitioned)
        .join(phones, PERSON_ID_COL, "left")
        .join(addresses, PERSON_ID_COL, "left")
    )
    return _finalize_profiles(
        _with_emails(persons, erp), erp, run_time, multiply_orders
    )


def get_first_profile_keys(erp: Tables) -> DataFrame:
    """Return ``customerid`` and ``emailaddress`` of ``build_first_profiles``; neither depends on phone or address."""
    accounts = (
        person_accounts(erp)
        .groupBy(PERSON_ID_COL)
        .agg(F.expr("min(customerid) AS customerid"))
    )
    return _with_emails(accounts, erp).select("customerid", "emailaddress")


def completeness_counts() -> dict[str, Column]:
    """Return aggregate expressions for the profile row count and the non-null email, phone and address counts."""
    return {"total_records": F.count("*")} | {
        f"with_{kind}": F.count(name) for kind, name in _COMPLETENESS_COLUMNS.items()
    }


def customer_email_counts(erp: Tables) -> DataFrame:
    """Count ``customers`` per raw profile email. Customers without an email are grouped under a null key."""
    accounts = (
        person_accounts(erp).groupBy(PERSON_ID_COL).agg(F.expr("count(*) AS accounts"))
    )
    return (
        _with_emails(accounts, erp)
        .groupBy(F.col("emailaddress").alias("email"))
        .agg(F.expr("sum(accounts) AS customers"))
    )


def compute_profile_stats(erp: Tables) -> DataFrame:
    """Compute profile statistics for one account of each person with contact details, without building profiles.

    Returns the ``completeness_counts`` plus ``inflated_rows`` (profile rows that represent several source
    rows) and ``most_copies`` (the maximum number of source rows per profile row).
    """
    contact_counts = {
        "email": _count_emails(erp),
        "phone": _count_phones(erp),
        "address": _count_addresses(erp),
    }
    contact_points = union_by_name(
        *(
            df.selectExpr(
                PERSON_ID_COL,
                f"{kind}_copies",
                f"{_COMPLETENESS_COLUMNS[kind]} IS NOT NULL AS {kind}_given",
            )
            for kind, df in contact_counts.items()
        )
    )

    def build_product_sql(agg_template: str, exclude: str = "") -> str:
        """Build SQL that multiplies an aggregate across contact types. A missing type counts as one null row."""
        return " * ".join(
            f"coalesce({agg_template.format(kind)}, 1)"
            for kind in contact_counts
            if kind != exclude
        )

    count_template = "nullif(count({}_copies), 0)"
    return contact_points.groupBy(PERSON_ID_COL).agg(
        F.expr(f"{build_product_sql(count_template)} AS total_records"),
        *(
            F.expr(
                f"count_if({kind}_given) * {build_product_sql(count_template, exclude=kind)} AS with_{kind}"
            )
            for kind in contact_counts
        ),
        F.expr(
            f"{build_product_sql(count_template)} - {build_product_sql('sum(int({}_copies = 1))')} AS inflated_rows"
        ),
        F.expr(f"{build_product_sql('max({}_copies)')} AS most_copies"),
    )


def count_completeness_by_group(
    accounts: DataFrame, erp: Tables, *group_cols: str
) -> DataFrame:
    """Compute ``completeness_counts`` per group of ``accounts`` without building their profiles."""
    # A customer without any contact details still has one profile row.
    account_stats = lookup_join(
        accounts, compute_profile_stats(erp), PERSON_ID_COL
    ).fillna(1, "total_records")
    totals = (
        F.expr(f"zeroifnull(sum({name})) AS {name}") for name in completeness_counts()
    )
    return account_stats.groupBy(*group_cols).agg(*totals)


def _get_accounts(erp: Tables, with_orders: bool) -> DataFrame:
    customers = erp["erp_customers"]
    return (
        with_order_summary(customers, erp["erp_orders"]) if with_orders else customers
    )


def _count_emails(erp: Tables) -> DataFrame:
    return (
        erp["erp_emails"]
        .groupBy(PERSON_ID_COL, "emailaddress")
        .agg(F.expr("count(*) AS email_copies"))
    )


def _count_phones(erp: Tables) -> DataFrame:
    return (
        person_phones(erp)
        .groupBy(PERSON_ID_COL, *PHONE_KEY)
        .agg(F.expr("count(*) AS phone_copies"))
    )


def _count_addresses(erp: Tables) -> DataFrame:
    return (
        person_addresses(erp)
        .groupBy(PERSON_ID_COL, *ADDRESS_KEY)
        .agg(
            F.expr("min_by(addressline2, addressid) AS addressline2"),
            F.expr("min_by(postalcode, addressid) AS postalcode"),
            F.expr("count(*) AS address_copies"),
        )
    )


def _with_emails(persons: DataFrame, erp: Tables) -> DataFrame:
    """Left join ``persons``, which must have one row per person, to their distinct emails."""
    person_ids = select_person_ids(erp, "erp_persons", "erp_emails")
    return tiled_join(
        [persons, _count_emails(erp)], PERSON_ID_COL, "left", sized_by=person_ids
    )


def _finalize_profiles(
    profiles: DataFrame, erp: Tables, run_time: datetime, multiply_orders: bool
) -> DataFrame:
    derived_cols = {"extracteddate": format_timestamp(timestamp_literal(run_time))}
    if multiply_orders:
        fanout_sql = "coalesce(email_copies, 1) * coalesce(phone_copies, 1) * coalesce(address_copies, 1)"
        derived_cols["totalorders"] = F.expr(f"totalorders * {fanout_sql}")
    profiles = tag_source(
        with_territory(profiles, erp["erp_lookups"]), ERP
    ).withColumns(derived_cols)
    return select_fields(
        profiles, [name for name in CUSTOMER_PROFILE.names if name in profiles.columns]
    )
