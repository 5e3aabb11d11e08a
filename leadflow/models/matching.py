"""Match scoring for contact-person pairs, trained with email agreement as the label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.text import match_key, phone_key, street_key
from leadflow.models.logistic import fit_logistic_regression
from leadflow.operators.joins import lookup_join, tiled_join
from leadflow.operators.profile import PERSON_ID_COL, linked_addresses
from leadflow.sources.tables import ParquetTables, Tables
from leadflow.workspace import checkpoint

HOLDOUT_MODULUS = 5

# Each comparison is a boolean, or null when either side has no value.
COMPARISON_FEATURES = (
    "same_firstname",
    "close_firstname",
    "same_initial",
    "same_phone",
    "same_street",
    "same_city",
)


def _with_match_flag(
    pairs_df: DataFrame, identifiers_df: DataFrame, kind: str
) -> DataFrame:
    """Add ``same_<kind>``: whether the contact's value matches any of the person's; null if either side is missing."""
    identifiers_df = identifiers_df.filter(F.isnotnull(kind))
    flagged_df = lookup_join(
        pairs_df,
        identifiers_df.select(PERSON_ID_COL)
        .distinct()
        .withColumn("has_any", F.lit(True)),
        PERSON_ID_COL,
    )
    compared_df = lookup_join(
        flagged_df,
        identifiers_df.distinct().withColumn("has_it", F.lit(True)),
        [PERSON_ID_COL, kind],
    )
    is_match = F.expr(f"IF(has_any AND {kind} IS NOT NULL, has_it IS TRUE, NULL)")
    return compared_df.withColumn(f"same_{kind}", is_match).drop(
        "has_any", "has_it", kind
    )


def build_candidate_pairs(tables: Tables) -> DataFrame:
    """Return contact-person pairs blocked on last name and postal code, with ``same_email`` and ``COMPARISON_FEATURES``."""
    blocking_keys = ["lastname", "postalcode"]
    contacts_df = tables["crm_contacts"].select(
        "seq",
        match_key("lastname").alias("lastname"),
        match_key("mailingpostalcode").alias("postalcode"),
        match_key("firstname").alias("crm_name"),
        street_key("mailingstreet").alias("crm_street"),
        match_key("mailingcity").alias("crm_city"),
        match_key("email").alias("email"),
        phone_key("phone").alias("phone"),
    )
    person_addresses_df = (
        linked_addresses(tables)
        .join(tables["erp_persons"], PERSON_ID_COL)
        .select(
            PERSON_ID_COL,
            match_key("lastname").alias("lastname"),
            match_key("postalcode").alias("postalcode"),
            match_key("firstname").alias("erp_name"),
            street_key("addressline1").alias("erp_street"),
            match_key("city").alias("erp_city"),
        )
    )
    conditions = {
        "same_firstname": "crm_name = erp_name",
        "close_firstname": "levenshtein(crm_name, erp_name, 2) >= 0 OR startswith(erp_name, rtrim('.', crm_name))",
        "same_initial": "left(crm_name, 1) = left(erp_name, 1)",
        "same_street": "crm_street = erp_street",
        "same_city": "crm_city = erp_city",
    }
    pairs_df = (
        tiled_join(
            [contacts_df, checkpoint(person_addresses_df.distinct())], blocking_keys
        )
        .groupBy("seq", PERSON_ID_COL, "email", "phone")
        .agg(
            *(
                F.expr(f"bool_or({condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )
    pairs_df = _with_match_flag(
        pairs_df,
        tables["erp_emails"].select(
            PERSON_ID_COL, match_key("emailaddress").alias("email")
        ),
        "email",
    )
    return _with_match_flag(
        pairs_df,
        tables["erp_phones"].select(
            PERSON_ID_COL, phone_key("phonenumber").alias("phone")
        ),
        "phone",
    )


def contact_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the probability that a contact matches an ERP person, using only names, phones and addresses.

    Pairs in which both sides have an email provide the labels. Every fifth person is held out of
    training, so that the scores can be evaluated.
    """
    pairs_df = checkpoint(build_candidate_pairs(ParquetTables(spark, data_dir)))
    pairs_df = pairs_df.withColumn(
        "heldout", F.col(PERSON_ID_COL) % HOLDOUT_MODULUS == 0
    )
    features = [
        F.expr(f"coalesce(2 * int({name}) - 1, 0)") for name in COMPARISON_FEATURES
    ]
    agreement_ratio = (sum(features) / len(features) + 1) / 2
    train_df = pairs_df.filter("same_email IS NOT NULL AND NOT heldout")
    score = fit_logistic_regression(
        train_df, features, "same_email", untrained=agreement_ratio
    )
    return pairs_df.select(
        "seq", PERSON_ID_COL, "same_email", "heldout", score.alias("match_score")
    )
