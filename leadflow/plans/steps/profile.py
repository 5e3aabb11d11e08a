"""Joins and aggregations used to build customer profiles."""

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators import orders, profile
from leadflow.operators.profile import PERSON_ID_COL, PROFILE_ORDER
from leadflow.sources.tables import ParquetTables


def customer_person_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join customers to persons, dropping unmatched customers."""
    tables = ParquetTables(spark, data_dir)
    joined = profile.customer_persons(tables["erp_customers"], tables["erp_persons"])
    return joined.select(
        "customerid",
        "accountnumber",
        PERSON_ID_COL,
        "persontype",
        "firstname",
        "lastname",
    )


def full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each person's first, middle and last name."""
    return ParquetTables(spark, data_dir)["erp_persons"].select(
        PERSON_ID_COL, profile.full_name().alias("fullname")
    )


def contact_points_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's distinct email and phone combinations, with nulls for missing values."""
    contact_points = profile.accounts_with_contact_points(
        ParquetTables(spark, data_dir)
    )
    return contact_points.select(
        "customerid", "emailaddress", "phonenumber", "phonetype"
    )


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each customer's sales territory, returning nulls for unmatched IDs."""
    tables = ParquetTables(spark, data_dir)
    joined = profile.with_territory(tables["erp_customers"], tables["erp_lookups"])
    return joined.select("customerid", "territoryid", "territory", "countryregioncode")


def address_chain_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each address link to its address, state and country."""
    return profile.person_addresses(ParquetTables(spark, data_dir))


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first and last order dates and order count per customer ID, including orphaned IDs."""
    return orders.order_summary(ParquetTables(spark, data_dir)["erp_orders"])


def customer_orders_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join customers that have a profile to their order summary, keeping those without orders."""
    tables = ParquetTables(spark, data_dir)
    return orders.with_order_summary(
        profile.person_accounts(tables), tables["erp_orders"]
    )


def collapse_profile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's deduplicated combinations of contact details."""
    profiles = profile.build_customer_profiles(
        ParquetTables(spark, data_dir), with_orders=False
    )
    return profiles.select(*PROFILE_ORDER, "emailaddress", "addressline2", "postalcode")


def completeness_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profile rows per territory: in total, with an email, with a phone and with an address."""
    tables = ParquetTables(spark, data_dir)
    accounts = profile.customer_persons(tables["erp_customers"], tables["erp_persons"])
    return profile.count_completeness_by_group(
        profile.with_territory(accounts, tables["erp_lookups"]), tables, "territory"
    )
