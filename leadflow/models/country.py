"""Predict a contact's country from its other address fields.

The model is a decision list (Yarowsky, 1994): each feature value maps to its most frequent country,
and the most reliable matching rule gives the prediction. Training is an aggregation and prediction is
a join, so the model scales to any number of postal codes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.text import match_key
from leadflow.operators.dedup import count_keys, first_per_key
from leadflow.operators.joins import lookup_join
from leadflow.operators.profile import get_code_lookup
from leadflow.sources.tables import ParquetTables
from leadflow.workspace import checkpoint

HOLDOUT_MODULUS = 5
# Added to each feature value's total count, so rare values get a lower reliability than frequent ones.
SMOOTHING = 2

FEATURE_EXPRESSIONS = {
    "state": "state",
    "city": "city",
    "postal_code": "postalcode",
    "postal_area": "concat(left(postalcode, 3), ':', length(postalcode))",
    "postal_format": "translate(postalcode, '012345678', '999999999')",
}


def _country_aliases(lookups_df: DataFrame) -> DataFrame:
    """Map each normalised country name and code to the canonical country name."""
    countries_df = get_code_lookup(lookups_df, "country").select(
        F.explode(F.array(match_key("name"), match_key("countryregioncode"))).alias(
            "spelling"
        ),
        "name",
        "lookupid",
    )
    return countries_df.groupBy("spelling").agg(
        F.expr("min_by(name, lookupid) AS known_country")
    )


def missing_country_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a country for every contact with a city, state or postal code, holding one in five out of training."""
    tables = ParquetTables(spark, data_dir)
    contacts_df = checkpoint(
        tables["crm_contacts"]
        .select(
            "seq",
            (F.col("seq") % HOLDOUT_MODULUS == 0).alias("heldout"),
            match_key("mailingcountry").alias("spelling"),
            *(
                match_key(f"mailing{field}").alias(field)
                for field in ("city", "state", "postalcode")
            ),
        )
        .filter("coalesce(city, state, postalcode) IS NOT NULL")
        .join(_country_aliases(tables["erp_lookups"]), "spelling", "left")
    )
    output_cols = ["seq", "known_country", "heldout"]
    stack_args = ", ".join(
        f"'{name}', {expression}" for name, expression in FEATURE_EXPRESSIONS.items()
    )
    features_df = contacts_df.selectExpr(
        *output_cols,
        f"stack({len(FEATURE_EXPRESSIONS)}, {stack_args}) AS (clue, value)",
    ).filter("value IS NOT NULL")

    train_filter = "known_country IS NOT NULL AND NOT heldout"
    counts_df = count_keys(
        features_df.filter(train_filter), ["clue", "value", "known_country"]
    )
    rules_df = first_per_key(
        counts_df,
        ["clue", "value"],
        [-F.col("occurrences"), "known_country"],
        total=F.sum("occurrences"),
    ).selectExpr(
        "clue",
        "value",
        "known_country AS vote",
        f"occurrences / (total + {SMOOTHING}) AS reliability",
    )
    most_common_country = (
        contacts_df.filter(train_filter)
        .select(F.mode("known_country", deterministic=True))
        .scalar()
    )

    return (
        lookup_join(features_df, rules_df, ["clue", "value"])
        .groupBy(*output_cols)
        .agg(F.expr("max(struct(reliability, vote)).vote AS predicted_country"))
        .withColumn(
            "predicted_country", F.coalesce("predicted_country", most_common_country)
        )
    )
