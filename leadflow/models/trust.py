"""Estimate a trust score for each source by field and record age.

There is no ground truth, so each source's accuracy is inferred from agreement between sources (Dawid
and Skene, 1979). Two auxiliary sources (``REFEREES``) supplement the CRM and ERP: the stored lead and the
latest other CRM version of the contact. Either may simply copy the CRM value, as the output of a CRM-first
merge does, so the model learns a copy probability for each and does not count copies as evidence.
"""

from datetime import date
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.numbers import double_array_literal
from leadflow.functions.text import (
    compact,
    is_not_blank,
    null_if_empty,
    phone_key,
    squeeze,
    street_key,
)
from leadflow.functions.times import crm_instant, days_until
from leadflow.operators.consolidate import MergeRules, conform_contacts, match_sources
from leadflow.operators.dedup import last_per_key
from leadflow.operators.profile import get_code_lookup, build_first_profiles
from leadflow.rules import ERP, LEAD_FIELDS, RUN_TIME
from leadflow.schemas import REAL, TEXT, schema
from leadflow.sinks.tables import StoredTable
from leadflow.sources.frames import from_records
from leadflow.sources.tables import ParquetTables, Tables
from leadflow.workspace import checkpoint, resolve_output_folder

SOURCES = ("crm", "erp")
REFEREES = ("stored", "revision")
EVIDENCE_SOURCES = (*SOURCES, *REFEREES)
AGE_BANDS = ("under 6 months", "under 1 year", "under 2 years", "older", "unknown")
_AGE_BAND_LIMIT_DAYS = (183, 365, 730)
# Assumed probability that two incorrect values agree by chance.
CHANCE_AGREEMENT = 0.01
START_TRUST, START_COPYING = 0.8, 0.5
# Pseudocount that shrinks each age band's trust towards the source's overall trust for that field.
SHRINKAGE = 20
TRUST_SCHEMA = schema(field=TEXT, source=TEXT, age=TEXT, trust=REAL)

_EM_STEPS = 400


class _LatentStates(NamedTuple):
    """Latent states consistent with each observed count row (``cell``); masks have one column per evidence source."""

    cell: np.ndarray
    copies: np.ndarray
    right: np.ndarray
    wrong: np.ndarray
    coincidences: np.ndarray


def _age_band(timestamp_col: Column | str, today: date) -> Column:
    age_days = days_until(today, timestamp_col)
    return F.coalesce(
        sum((age_days >= limit).cast("int") for limit in _AGE_BAND_LIMIT_DAYS),
        F.lit(len(AGE_BANDS) - 1),
    )


def build_source_observations(
    spark: SparkSession, tables: Tables, today: date
) -> DataFrame:
    """Return a struct per evidence source for each email in both CRM and ERP; those two include an ``age`` band."""
    contacts_df = tables["crm_contacts"].withColumn(
        "age", _age_band(crm_instant(), today)
    )
    profiles_df = build_first_profiles(tables).withColumn(
        "age", _age_band("modifieddate", today)
    )
    rules = MergeRules(
        fields=(*LEAD_FIELDS, "age", "lastmodifieddate"), drop_blank_emails=True
    )
    struct_sql = f"struct({', '.join(LEAD_FIELDS)})"
    # Exclude ERP-only leads, which are not independent evidence of the ERP's accuracy.
    stored_df = (
        tables["leads"]
        .filter(f"NOT source <=> '{ERP}'")
        .selectExpr("email", f"{struct_sql} AS stored")
    )
    latest_df = last_per_key(
        conform_contacts(spark, tables["crm_contacts"]), "email", [crm_instant(), "seq"]
    )
    is_same_version = F.expr(
        "id <=> crm.id AND lastmodifieddate <=> crm.lastmodifieddate"
    )
    return (
        match_sources(spark, contacts_df, profiles_df, rules)
        .filter("crm IS NOT NULL AND erp IS NOT NULL")
        .join(stored_df, "email", "left")
        .join(
            latest_df.selectExpr(
                "email", "id", "lastmodifieddate", f"{struct_sql} AS revision"
            ),
            "email",
        )
        .withColumn("revision", F.when(~is_same_version, F.col("revision")))
        .select("email", *EVIDENCE_SOURCES)
    )


def _explode_by_field(observations_df: DataFrame) -> DataFrame:
    """Unpivot to one row per email and field index, with each evidence source's value and the CRM and ERP age bands."""
    cols_by_field = (
        [f"{source}.{name}" for source in EVIDENCE_SOURCES] for name in LEAD_FIELDS
    )
    stack_args = ", ".join(
        f"{index}, {', '.join(cols)}" for index, cols in enumerate(cols_by_field)
    )
    value_aliases = ", ".join(f"{source}_value" for source in EVIDENCE_SOURCES)
    age_exprs = (f"{source}.age AS {source}_age" for source in SOURCES)
    return observations_df.selectExpr(
        "email",
        *age_exprs,
        f"stack({len(LEAD_FIELDS)}, {stack_args}) AS (field, {value_aliases})",
    )


def _canonicalize(value_col: str) -> Column:
    """Normalise a value for comparison by stripping formatting and middle names and resolving country codes."""
    name = squeeze(value_col)
    exprs_by_field = {
        "phone": phone_key(value_col),
        "fullname": F.concat(
            F.substring_index(name, " ", 1), F.substring_index(name, " ", -1)
        ),
        "address": street_key(value_col),
        "country": F.col("country_names")[compact(value_col)],
    }
    field_cases = (
        F.when(F.col("field") == LEAD_FIELDS.index(field), expr)
        for field, expr in exprs_by_field.items()
    )
    return F.coalesce(*field_cases, compact(value_col))


def agreement_counts(observations_df: DataFrame, lookups_df: DataFrame) -> np.ndarray:
    """Count observations by field, age bands and each source's agreement group, where CRM and ERP both have a value.

    An agreement group is the index of the first evidence source with the same value, or -1 if it is missing.
    There are at most a few thousand combinations, regardless of the number of leads.
    """
    countries_df = get_code_lookup(lookups_df, "country").filter(
        "countryregioncode IS NOT NULL"
    )
    country_names_df = countries_df.groupBy(compact("countryregioncode")).agg(
        F.min_by(compact("name"), "lookupid")
    )
    normalised_df = (
        _explode_by_field(observations_df)
        .withColumn(
            "country_names",
            country_names_df.agg(
                F.map_from_entries(F.collect_list(F.struct("*")))
            ).scalar(),
        )
        .withColumns(
            {source: _canonicalize(f"{source}_value") for source in EVIDENCE_SOURCES}
        )
        .withColumns({source: null_if_empty(source) for source in EVIDENCE_SOURCES})
    )
    group_exprs = (
        f"coalesce(array_position(array({', '.join(EVIDENCE_SOURCES)}), {source}), 0) - 1 AS {source}"
        for source in EVIDENCE_SOURCES
    )
    patterns_df = normalised_df.selectExpr(
        "field", *(f"{source}_age" for source in SOURCES), *group_exprs
    )
    counts = np.array(
        sorted(patterns_df.groupBy(*patterns_df.columns).count().collect()), np.int64
    ).reshape(-1, 8)
    return counts[(counts[:, 3:5] >= 0).all(axis=1)]


def _enumerate_latent_states(group_ids: np.ndarray) -> _LatentStates:
    state_options = [("right", "wrong")] * len(SOURCES) + [
        ("right", "wrong", "copy", "silent")
    ] * len(REFEREES)
    states = np.array(list(product(*state_options)))
    is_correct, is_incorrect, is_copy, is_missing = (
        states == state for state in state_options[-1]
    )
    agrees = (group_ids[:, :, None] == group_ids[:, None, :])[:, None]

    is_feasible = (is_missing == (group_ids < 0)[:, None]).all(axis=2) & (
        ~is_copy | (group_ids == 0)[:, None]
    ).all(axis=2)
    conflicts = is_correct[:, :, None] & (
        is_correct[:, None, :] & ~agrees | is_incorrect[:, None, :] & agrees
    )
    cell_idx, state_idx = np.nonzero(is_feasible & ~conflicts.any(axis=(2, 3)))
    chance_agreements = np.tril(
        is_incorrect[state_idx, :, None]
        & is_incorrect[state_idx, None, :]
        & agrees[cell_idx, 0],
        -1,
    ).any(axis=2)
    return _LatentStates(
        cell_idx,
        is_copy[state_idx],
        is_correct[state_idx],
        is_incorrect[state_idx],
        chance_agreements.sum(axis=1),
    )


def fit_trust(counts: np.ndarray) -> np.ndarray:
    """Estimate source accuracy by expectation-maximisation, indexed by field, source and age band."""
    states = _enumerate_latent_states(counts[:, 3:7])
    shape = (len(LEAD_FIELDS), len(EVIDENCE_SOURCES), len(AGE_BANDS))
    rows = counts[states.cell]
    age_bands = np.pad(rows[:, 1:3], ((0, 0), (0, len(REFEREES))))
    flat_idx = np.ravel_multi_index(
        (rows[:, :1], np.arange(len(EVIDENCE_SOURCES)), age_bands), shape
    )

    def compute_expected_counts(mask: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            flat_idx.ravel(), (mask * weights[:, None]).ravel(), np.prod(shape)
        ).reshape(shape)

    trust = np.full(shape, START_TRUST)
    copy_rates = np.full(shape, START_COPYING)
    for _ in range(_EM_STEPS):
        copy_rates[:, : len(SOURCES)] = 0
        p_correct = trust.take(flat_idx)
        p_copy = copy_rates.take(flat_idx)
        state_probs = [p_copy, (1 - p_copy) * p_correct, (1 - p_copy) * (1 - p_correct)]
        joint_probs = np.select(
            [states.copies, states.right, states.wrong], state_probs, 1
        ).prod(axis=1)
        joint_probs *= CHANCE_AGREEMENT**states.coincidences
        weights = (
            rows[:, 7]
            * joint_probs
            / np.bincount(states.cell, joint_probs)[states.cell]
        )

        n_copied, n_correct, n_incorrect = (
            compute_expected_counts(mask, weights)
            for mask in (states.copies, states.right, states.wrong)
        )
        overall_trust = (n_correct.sum(axis=2, keepdims=True) + START_TRUST) / (
            (n_correct + n_incorrect).sum(axis=2, keepdims=True) + 1
        )
        trust = (n_correct + SHRINKAGE * overall_trust) / (
            n_correct + n_incorrect + SHRINKAGE
        )
        copy_rates = (n_copied + START_COPYING) / (
            n_copied + n_correct + n_incorrect + 1
        )
    return trust[:, : len(SOURCES)]


def learned_survivorship(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    today: date = RUN_TIME.date(),
) -> DataFrame:
    """For leads in both CRM and ERP, select each field's value from the source with the higher trust score.

    Blank values are never selected, and ties go to the CRM. Trust scores are written to ``source_trust``.
    """
    tables = ParquetTables(spark, data_dir)
    observations_df = checkpoint(build_source_observations(spark, tables, today))
    trust = fit_trust(agreement_counts(observations_df, tables["erp_lookups"]))
    trust_records = [
        {
            "field": LEAD_FIELDS[field_idx],
            "source": SOURCES[source_idx],
            "age": AGE_BANDS[band_idx],
            "trust": score,
        }
        for (field_idx, source_idx, band_idx), score in np.ndenumerate(trust)
    ]
    StoredTable(spark, f"{resolve_output_folder(spark, out_dir)}/source_trust").publish(
        from_records(spark, trust_records, TRUST_SCHEMA).coalesce(1)
    )

    def get_trust_score(source: str) -> Column:
        trust_lookup = double_array_literal(trust[:, SOURCES.index(source)].ravel())
        flat_idx = F.expr(f"field * {len(AGE_BANDS)} + {source}_age")
        return F.when(is_not_blank(f"{source}_value"), F.get(trust_lookup, flat_idx))

    selected_source_sql = """CASE WHEN erp_trust > coalesce(crm_trust, 0) THEN 'erp'
                       WHEN crm_trust IS NOT NULL THEN 'crm' ELSE 'none' END"""
    return (
        _explode_by_field(observations_df)
        .withColumns(
            {"crm_trust": get_trust_score("crm"), "erp_trust": get_trust_score("erp")}
        )
        .withColumns(
            {
                "field": F.get(F.lit(list(LEAD_FIELDS)), "field"),
                "supplier": F.expr(selected_source_sql),
            }
        )
        .selectExpr(
            "email",
            "field",
            "crm_value",
            "erp_value",
            "crm_trust",
            "erp_trust",
            "supplier",
            "CASE supplier WHEN 'crm' THEN crm_value WHEN 'erp' THEN erp_value END AS merged_value",
        )
    )
