"""Match CRM contacts to ERP profiles by email and merge each pair into a lead.

Both sources are unioned and grouped once. This single shuffle deduplicates each side and matches them
with null-safe key equality, while map-side aggregation reduces skew from widely shared emails.
The same plan supports streaming.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DatetimeType,
    NumericType,
    StringType,
    StructType,
)

from leadflow.functions.provenance import source_id, source_label
from leadflow.functions.text import clean, quoted
from leadflow.operators import conform
from leadflow.operators.profile import PROFILE_ORDER
from leadflow.rules import (
    BOTH,
    CRM,
    CRM_FLAG,
    ERP,
    ERP_FLAG,
    FIELD_MAPPING,
    LEAD_FIELDS,
    PROVENANCE_COLUMNS,
    RUN_TIME,
    MappedField,
)
from leadflow.schemas import CUSTOMER_PROFILE, TABLES
from leadflow.sources.frames import (
    OptionalSource,
    from_records,
    resolve_optional_source,
)

log = logging.getLogger(__name__)

# Accepted names for each source's email column.
CRM_KEY_NAMES = ("email",)
ERP_KEY_NAMES = ("email", "emailaddress")

_MERGE_GENERATED_COLUMNS = {"email", *PROVENANCE_COLUMNS, "createddate", "modifieddate"}
_SORTABLE_TYPES = (StringType, NumericType, BooleanType, DatetimeType)


@dataclass(frozen=True)
class MergeRules:
    """Configuration for matching and merging the two sources.

    Attributes:
        mapping: The CRM and ERP source columns for each canonical field.
        crm_order: Sort columns used to select the first contact per email; excluded from the output.
        erp_order: Sort columns used to select the first profile per email, given by source name.
        fields: The fields to include in the shuffle; None includes every column.
        clean_erp_emails: Lowercase and trim ERP emails as well as CRM emails.
        suppress_opt_outs: Exclude opted-out emails entirely, even if they appear in the ERP.
        drop_blank_emails: Drop null and blank emails instead of treating them as keys.
    """

    mapping: Sequence[MappedField] = FIELD_MAPPING
    crm_order: Sequence[str] = ("seq",)
    erp_order: Sequence[str] = PROFILE_ORDER
    fields: Sequence[str] | None = LEAD_FIELDS
    clean_erp_emails: bool = False
    suppress_opt_outs: bool = False
    drop_blank_emails: bool = False

    def erp_columns(self, columns: Sequence[str]) -> list[str]:
        """Return the profile columns required by these merge rules."""
        if self.fields is None:
            return list(columns)
        required = {
            *ERP_KEY_NAMES,
            "customerid",
            *self.fields,
            *self.erp_order,
            *(field.erp for field in self.mapping),
        }
        return [name for name in columns if name.lower() in map(str.lower, required)]


DEFAULT_RULES = MergeRules()


def conform_contacts(
    spark: SparkSession, contacts: OptionalSource, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Map CRM columns to their canonical names and normalize ``email``."""
    keyed = _prepare_keyed_source(
        spark, contacts, TABLES["crm_contacts"], CRM_KEY_NAMES, "CRM"
    )
    mapped = conform.map_fields(
        conform.drop_metadata(keyed), {field.crm: field.name for field in rules.mapping}
    )
    return mapped.withColumn("email", clean("email"))


def conform_profiles(
    spark: SparkSession, profiles: OptionalSource, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Map ERP columns to their canonical names, normalizing ``email`` if ``rules.clean_erp_emails`` is set."""
    keyed = _prepare_keyed_source(
        spark, profiles, CUSTOMER_PROFILE, ERP_KEY_NAMES, "ERP"
    )
    mapped = conform.map_fields(
        keyed, {field.erp: field.name for field in rules.mapping}
    )
    return (
        mapped.withColumn("email", clean("email")) if rules.clean_erp_emails else mapped
    )


def union_sources(
    spark: SparkSession,
    contacts: OptionalSource,
    profiles: OptionalSource,
    rules: MergeRules = DEFAULT_RULES,
) -> DataFrame:
    """Union the conformed CRM and ERP rows, tagging each with its source."""
    return conform.union_by_name(
        conform.tag_source(conform_contacts(spark, contacts, rules), CRM),
        conform.tag_source(conform_profiles(spark, profiles, rules), ERP),
    )


def match_sources(
    spark: SparkSession,
    contacts: OptionalSource,
    profiles: OptionalSource,
    rules: MergeRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per ``email``, with each source's first row in a ``crm`` or ``erp`` struct (null if absent)."""
    crm = conform_contacts(spark, contacts, rules)
    erp = conform_profiles(spark, profiles, rules)
    crm_order = [name.lower() for name in rules.crm_order]
    erp_renames = {field.erp.lower(): field.name for field in rules.mapping}
    erp_order = [
        erp_renames.get(name.lower(), name.lower()) for name in rules.erp_order
    ]

    is_streaming = crm.isStreaming or erp.isStreaming
    crm_packed = _pack_side(
        "crm",
        crm.schema,
        _passthrough_columns(crm.drop(*crm_order), rules, "id"),
        crm_order,
        is_streaming,
    )
    erp_packed = _pack_side(
        "erp",
        erp.schema,
        _passthrough_columns(erp, rules, "customerid"),
        erp_order,
        is_streaming,
    )

    suppress = rules.suppress_opt_outs and "donotcall" in crm.columns
    crm_rows = (crm if suppress else conform.drop_opt_outs(crm)).selectExpr(
        "email",
        *crm_packed.columns,
        f"{'donotcall' if suppress else 'false'} AS opted_out",
    )
    erp_rows = erp.selectExpr("email", *erp_packed.columns)
    combined = conform.union_by_name(crm_rows, erp_rows)
    if rules.drop_blank_emails:
        combined = conform.drop_blank_keys(combined)

    matched = combined.groupBy("email").agg(
        crm_packed.first_row.alias("crm"),
        erp_packed.first_row.alias("erp"),
        F.expr("bool_or(opted_out) AS opted_out"),
    )
    return (matched.filter("NOT opted_out <=> true") if suppress else matched).drop(
        "opted_out"
    )


def surviving_value(field: str) -> Column:
    """Return the CRM value of a shared field, falling back to the ERP row, if any, when it is null or empty."""
    crm = f"crm.{quoted(field)}"
    erp = f"erp.{quoted(field)}"
    return F.expr(f"IF(erp IS NULL OR CAST({crm} AS string) != '', {crm}, {erp})")


def merge_matched(matched: DataFrame) -> DataFrame:
    """Flatten the output of ``match_sources`` into leads with source flags, label and ID."""
    crm_fields, erp_fields = (
        matched.schema[side].dataType.names for side in ("crm", "erp")
    )
    in_crm = F.isnotnull("crm")
    in_erp = F.isnotnull("erp")
    crm_id = "crm.id" if "id" in crm_fields else F.lit(None)
    customer_id = "erp.customerid" if "customerid" in erp_fields else F.lit(None)
    return matched.select(
        "email",
        *(
            surviving_value(name).alias(name)
            for name in crm_fields
            if name in erp_fields
        ),
        *(
            F.expr(f"crm.{quoted(name)}")
            for name in crm_fields
            if name not in erp_fields
        ),
        *(
            F.expr(f"erp.{quoted(name)}")
            for name in erp_fields
            if name not in crm_fields
        ),
        in_crm.alias(CRM_FLAG),
        in_erp.alias(ERP_FLAG),
        source_label(in_crm, in_erp).alias("source"),
        source_id(crm_id, customer_id).alias("sourceid"),
    )


def consolidate_leads(
    spark: SparkSession,
    contacts: OptionalSource,
    profiles: OptionalSource,
    rules: MergeRules = DEFAULT_RULES,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build one lead per email. A source that is missing or has no email column is treated as empty."""
    merged = merge_matched(match_sources(spark, contacts, profiles, rules))
    return conform.stamp_run_time(merged, run_time)


def source_count_aggregates() -> dict[str, Column]:
    """Return aggregate expressions that count leads in total and per source label."""
    label = F.col("source")
    return {
        "total_leads": F.count("*"),
        "both_leads": F.count_if(label == BOTH),
        "crm_leads": F.count_if(label == CRM),
        "erp_leads": F.count_if(label == ERP),
    }


def _prepare_keyed_source(
    spark: SparkSession,
    source: OptionalSource,
    schema: StructType,
    key_names: Sequence[str],
    source_name: str,
) -> DataFrame:
    keyed = conform.resolve_key(
        resolve_optional_source(spark, source, schema, source_name), key_names
    )
    if keyed is None:
        log.warning(
            "The %s source has no email column and counts as empty.", source_name
        )
        return conform.resolve_key(from_records(spark, [], schema), key_names)
    return conform.normalize_missing(keyed)


def _passthrough_columns(df: DataFrame, rules: MergeRules, id_column: str) -> list[str]:
    requested = df.columns if rules.fields is None else [*rules.fields, id_column]
    return [
        name
        for name in dict.fromkeys(requested)
        if name in df.columns and name not in _MERGE_GENERATED_COLUMNS
    ]


class _PackedSide(NamedTuple):
    """SQL expressions that pack one source's rows for the shuffle, and the aggregate that selects the first row."""

    columns: list[str]
    first_row: Column


def _pack_side(
    side: str,
    schema: StructType,
    payload_cols: Sequence[str],
    order_by: Sequence[str],
    is_streaming: bool,
) -> _PackedSide:
    """Pack one source's payload and sort key into structs, sorting by the payload if there are no sort columns.

    When the two overlap, a single struct with the sort columns first avoids shuffling any column twice.
    Streaming queries keep two structs to match the state schema in their checkpoints.
    """

    def struct_sql(names: Iterable[str]) -> str:
        return f"struct({', '.join(map(quoted, dict.fromkeys(names)))})"

    sort_cols = [name for name in order_by if name in schema.names] or payload_cols
    is_sortable = all(
        isinstance(schema[name].dataType, _SORTABLE_TYPES) for name in payload_cols
    )
    if is_streaming or not is_sortable or set(sort_cols).isdisjoint(payload_cols):
        columns = [
            f"{struct_sql(payload_cols)} AS {side}",
            f"{struct_sql(sort_cols)} AS {side}_order",
        ]
        return _PackedSide(columns, F.min_by(side, f"{side}_order"))
    first_row = F.min(side)
    payload = F.struct(*(first_row[name].alias(name) for name in payload_cols))
    return _PackedSide(
        [f"{struct_sql([*sort_cols, *payload_cols])} AS {side}"],
        F.when(first_row.isNotNull(), payload),
    )
