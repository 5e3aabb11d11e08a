"""Field-level survivorship and conflict analysis of the record pairs from ``match_sources``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import compact, is_blank
from leadflow.operators.consolidate import surviving_value
from leadflow.operators.tallies import count_by_category
from leadflow.rules import ADDRESS_FIELDS

AGREEMENT_CATEGORIES = (
    "both_missing",
    "crm_missing",
    "erp_missing",
    "identical",
    "cosmetic",
    "conflicting",
)


def unpivot_field_pairs(matched: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Unpivot leads found in both sources to one row per ``email`` and ``field``, with ``crm_value`` and ``erp_value``."""
    stack_args = ", ".join(f"'{name}', crm.{name}, erp.{name}" for name in fields)
    return matched.filter("crm IS NOT NULL AND erp IS NOT NULL").selectExpr(
        "email", f"stack({len(fields)}, {stack_args}) AS (field, crm_value, erp_value)"
    )


def build_field_lineage(matched: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each field pair with its ``merged_value`` and ``supplier`` (``crm``, ``erp`` or ``none``)."""
    return unpivot_field_pairs(matched, fields).selectExpr(
        "*",
        "IF(crm_value != '', crm_value, erp_value) AS merged_value",
        "CASE WHEN crm_value != '' THEN 'crm' WHEN erp_value != '' THEN 'erp' ELSE 'none' END AS supplier",
    )


def count_field_conflicts(matched: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count the matched leads in each of the ``AGREEMENT_CATEGORIES``, per field."""
    crm_missing = is_blank("crm_value")
    erp_missing = is_blank("erp_value")
    agreement = (
        F.when(crm_missing & erp_missing, "both_missing")
        .when(crm_missing, "crm_missing")
        .when(erp_missing, "erp_missing")
        .when(F.expr("crm_value = erp_value"), "identical")
        .when(compact("crm_value") == compact("erp_value"), "cosmetic")
        .otherwise("conflicting")
    )
    pairs = unpivot_field_pairs(matched, fields).withColumn("agreement", agreement)
    return count_by_category(
        pairs,
        "field",
        fields,
        {name: F.expr(f"agreement = '{name}'") for name in AGREEMENT_CATEGORIES},
    )


def select_most_complete_address(matched: DataFrame) -> DataFrame:
    """Select each lead's address from the source with more populated address fields, preferring the CRM on ties.

    ``differs`` indicates whether a field-by-field merge would produce a different address.
    """

    def count_populated_fields(source: str) -> Column:
        blank_count = sum(
            is_blank(f"{source}.{name}").cast("int") for name in ADDRESS_FIELDS
        )
        return F.when(F.isnotnull(source), len(ADDRESS_FIELDS) - blank_count)

    scored = matched.withColumns(
        {
            "crm_parts": count_populated_fields("crm"),
            "erp_parts": count_populated_fields("erp"),
            "mixed": F.array(*map(surviving_value, ADDRESS_FIELDS)),
        }
    ).withColumn("from_crm", F.expr("erp IS NULL OR crm_parts >= erp_parts"))
    return scored.selectExpr(
        "email",
        *(f"IF(from_crm, crm.{name}, erp.{name}) AS {name}" for name in ADDRESS_FIELDS),
        "IF(from_crm, 'crm', 'erp') AS address_from",
        "greatest(crm_parts, erp_parts) AS filled_parts",
        f"array({', '.join(ADDRESS_FIELDS)}) != mixed AS differs",
    )
