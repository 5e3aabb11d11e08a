"""Unsupervised record linkage (Fellegi and Sunter, 1969), with Winkler's household class.

The model is fitted to exact counts of every agreement pattern over all contact-person pairs, without
a cross join. Most emails, phones and addresses belong to only a few persons, so those pairs are
materialised. Names and hot keys can be shared by any number of persons, so they are counted per combination
instead. Inclusion-exclusion combines the two, and expectation-maximisation (EM) runs on the small result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.numbers import double_array_literal
from leadflow.functions.text import match_key, phone_key, street_key
from leadflow.operators.conform import union_by_name
from leadflow.operators.dedup import count_keys
from leadflow.operators.identity import IDENTIFIER_KEY
from leadflow.operators.joins import flag_members, lookup_join, tiled_join
from leadflow.operators.profile import PERSON_ID_COL, linked_addresses
from leadflow.schemas import REAL, TEXT, schema
from leadflow.sinks.tables import StoredTable
from leadflow.sources.frames import from_records
from leadflow.sources.tables import ParquetTables, Tables
from leadflow.workspace import checkpoint, run_concurrently, resolve_output_folder

CONTACT_POINTS = ("email", "phone", "address")
NAMES = ("initial", "firstname", "lastname")
FIELDS = (*CONTACT_POINTS, *NAMES)
# Initial EM agreement rates per field for each class: same person, same household and unrelated.
INITIAL_RATES = (
    (0.7, 0.7, 0.7, 0.9, 0.9, 0.9),
    (0.01, 0.2, 0.7, 0.05, 0.05, 0.5),
    (1e-5, 1e-5, 1e-4, 0.05, 0.02, 1e-3),
)
LINK_THRESHOLD = 0.5
# Values shared by more persons are hot keys, whose pairs are counted but not materialised. Counts are unaffected.
MAX_BLOCK_SIZE = 25
WEIGHTS_SCHEMA = schema(
    field=TEXT,
    match_rate=REAL,
    chance_rate=REAL,
    agreement_weight=REAL,
    disagreement_weight=REAL,
)

# A pattern is a set of fields encoded as a bitmask.
_FIELD_BIT = {name: 1 << index for index, name in enumerate(FIELDS)}
# Hot key agreement uses separate, higher bits until the counts are collapsed onto the field bits.
_HOT_KEY_BIT = {kind: _FIELD_BIT[kind] << len(FIELDS) for kind in CONTACT_POINTS}
_AGREES = (np.arange(2 ** len(FIELDS))[:, None] >> np.arange(len(FIELDS))) & 1
# First names are compared only where the initials agree, so that one difference is not counted twice.
_COMPARED = np.where(
    np.array(FIELDS) == "firstname", _AGREES[:, [FIELDS.index("initial")]], 1
)
_NAME_SETS = (
    (),
    ("initial",),
    ("initial", "firstname"),
    ("lastname",),
    ("initial", "lastname"),
    NAMES,
)
_EM_STEPS = 500


@dataclass(frozen=True)
class LinkageModel:
    """Class priors (``shares``) and per-field agreement ``rates`` for each class, with the match class first."""

    shares: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(cls, pattern_counts: np.ndarray, expected_matches: float) -> "LinkageModel":
        match_prior = min(expected_matches / max(pattern_counts.sum(), 1), 0.25)
        initial_rates = np.array(INITIAL_RATES)
        model = cls(
            np.array([match_prior, match_prior, 1 - 2 * match_prior]), initial_rates
        )
        for _ in range(_EM_STEPS):
            expected_counts = model.memberships() * pattern_counts[:, None]
            # One pseudocount per class, at the initial rates, keeps every rate away from 0 and 1.
            class_sizes = expected_counts.sum(axis=0) + 1
            model = cls(
                class_sizes / class_sizes.sum(),
                (expected_counts.T @ _AGREES + initial_rates)
                / (expected_counts.T @ _COMPARED + 1),
            )
        return model

    def memberships(self, non_null_mask: int = len(_AGREES) - 1) -> np.ndarray:
        """Return posterior class probabilities per pattern, using only the fields in ``non_null_mask``."""
        likelihoods = np.where(_AGREES[:, None, :], self.rates, 1 - self.rates)
        joint_probs = self.shares * (
            likelihoods ** (_COMPARED * _AGREES[non_null_mask])[:, None, :]
        ).prod(axis=2)
        return joint_probs / joint_probs.sum(axis=1, keepdims=True)

    def match_probabilities(self) -> np.ndarray:
        """Return match probabilities indexed by the contact's non-null field mask and the agreement pattern.

        Missing fields are ignored, and agreement on an additional field never lowers the probability.
        """
        is_superset = (_AGREES[:, None, :] >= _AGREES).all(axis=2)
        return np.array(
            [
                (is_superset * self.memberships(mask)[:, 0]).max(axis=1)
                for mask in range(len(_AGREES))
            ]
        )

    def weights(self) -> list[dict[str, object]]:
        """Return each field's m and u probabilities and its log2 agreement and disagreement weights."""
        chance_rates = np.average(self.rates[1:], axis=0, weights=self.shares[1:])
        return [
            dict(
                zip(
                    WEIGHTS_SCHEMA.names,
                    (field, m, u, np.log2(m / u), np.log2((1 - m) / (1 - u))),
                )
            )
            for field, m, u in zip(FIELDS, self.rates[0], chance_rates)
        ]


def exact_pattern_counts(
    total_pairs: int, agreement_totals: Mapping[int, int]
) -> list[int]:
    """Count the pairs that agree on exactly each pattern, given per-pattern totals from ``count_agreements``."""
    num_patterns = len(_AGREES)
    counts = [
        total_pairs,
        *(
            agreement_totals.get(pattern, 0)
            for pattern in range(1, num_patterns << len(CONTACT_POINTS))
        ),
    ]
    inclusive_patterns = [
        hot_key_mask + _pattern_mask(names)
        for hot_key_mask in range(0, len(counts), num_patterns)
        for names in _NAME_SETS
    ]
    for pattern in sorted(inclusive_patterns, reverse=True):
        counts[pattern] -= sum(
            n
            for superset, n in enumerate(counts)
            if superset != pattern and superset & pattern == pattern
        )

    collapsed_counts = [0] * num_patterns
    for pattern, pair_count in enumerate(counts):
        collapsed_counts[pattern % num_patterns | pattern // num_patterns] += pair_count
    return collapsed_counts


def _pattern_mask(fields: Sequence[str]) -> int:
    return sum(_FIELD_BIT[name] for name in fields)


def _name_columns() -> list[Column]:
    first_name = match_key("firstname")
    last_name = match_key("lastname")
    return [
        value.alias(name)
        for name, value in zip(
            NAMES, (F.substring(first_name, 1, 1), first_name, last_name)
        )
    ]


def _address_key(street_col: str, postal_code_col: str) -> Column:
    """Build a match key from the street and postal code; null if either is missing."""
    return F.concat(street_key(street_col), F.lit("\n"), match_key(postal_code_col))


def _person_contact_points(tables: Tables, max_block_size: int) -> DataFrame:
    """Return each person's distinct emails, phones and addresses, with hot keys flagged as ``crowded``."""
    sources = {
        "email": (tables["erp_emails"], match_key("emailaddress")),
        "phone": (tables["erp_phones"], phone_key("phonenumber")),
        "address": (
            linked_addresses(tables),
            _address_key("addressline1", "postalcode"),
        ),
    }
    values_df = union_by_name(
        *(
            df.select(PERSON_ID_COL, F.lit(kind), key).toDF(
                PERSON_ID_COL, *IDENTIFIER_KEY
            )
            for kind, (df, key) in sources.items()
        )
    )
    identifiers_df = values_df.filter("value IS NOT NULL").distinct()
    hot_keys_df = count_keys(identifiers_df, IDENTIFIER_KEY).filter(
        f"occurrences > {max_block_size}"
    )
    return checkpoint(
        flag_members(identifiers_df, hot_keys_df, IDENTIFIER_KEY, "crowded")
    )


def _candidate_pairs(
    contacts_df: DataFrame,
    persons_df: DataFrame,
    identifiers_df: DataFrame,
    hot_keys_by_kind: dict[str, DataFrame],
) -> DataFrame:
    """Return pairs sharing an email, phone or address that is not a hot key, each with its exact ``pattern``."""
    stack_args = ", ".join(f"'{kind}', {kind}" for kind in CONTACT_POINTS)
    unpivoted_df = contacts_df.selectExpr(
        "*",
        f"stack({len(CONTACT_POINTS)}, {stack_args}) AS ({', '.join(IDENTIFIER_KEY)})",
    )
    matches_df = lookup_join(
        unpivoted_df.filter("value IS NOT NULL"),
        identifiers_df.filter("NOT crowded"),
        IDENTIFIER_KEY,
        "inner",
    )
    for kind, hot_keys_df in hot_keys_by_kind.items():
        matches_df = flag_members(
            matches_df, hot_keys_df, [PERSON_ID_COL, kind], f"shares_{kind}"
        )

    condition_bits = {f"kind = '{kind}'": _FIELD_BIT[kind] for kind in CONTACT_POINTS}
    condition_bits |= {f"{name} = own.{name}": _FIELD_BIT[name] for name in NAMES}
    condition_bits |= {f"shares_{kind}": bit for kind, bit in _HOT_KEY_BIT.items()}
    return (
        matches_df.join(
            persons_df.selectExpr(PERSON_ID_COL, f"struct({', '.join(NAMES)}) AS own"),
            PERSON_ID_COL,
        )
        .groupBy("seq", "filled", PERSON_ID_COL)
        .agg(
            F.expr(
                f"bit_or({' + '.join(f'IF({condition}, {bit}, 0)' for condition, bit in condition_bits.items())}) AS pattern"
            )
        )
    )


def _explode_pattern_keys(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each row (one hot key combination) into a ``pattern`` and join ``key`` per fully populated name set."""
    stack_args = ", ".join(
        f"{_pattern_mask(names)}, array({', '.join(names)})::array<string>"
        for names in _NAME_SETS
    )
    hot_key_mask_sql = " + ".join(
        f"IF({kind} IS NULL, 0, {bit})" for kind, bit in _HOT_KEY_BIT.items()
    )
    return (
        df.selectExpr(
            "*", f"stack({len(_NAME_SETS)}, {stack_args}) AS (name_bits, names)"
        )
        .filter("size(array_compact(names)) = size(names)")
        .withColumn("key", F.concat("names", F.array(*CONTACT_POINTS)))
        .selectExpr(
            *passthrough_cols, f"name_bits + {hot_key_mask_sql} AS pattern", "key"
        )
        .filter("pattern > 0")
    )


def count_agreements(tables: Tables, max_block_size: int = MAX_BLOCK_SIZE) -> DataFrame:
    """Return the number of agreeing ``persons`` and their minimum ID per contact and ``pattern``.

    Patterns made up only of names and hot keys count persons who agree on at least those fields.
    All other patterns count persons who agree on exactly those fields.
    """
    contacts_df = tables["crm_contacts"].select(
        "seq",
        match_key("email").alias("email"),
        phone_key("phone").alias("phone"),
        _address_key("mailingstreet", "mailingpostalcode").alias("address"),
        *_name_columns(),
    )
    non_null_mask_sql = " + ".join(
        f"IF({name} IS NULL, 0, {bit})" for name, bit in _FIELD_BIT.items()
    )
    contacts_df = checkpoint(
        contacts_df.withColumn("filled", F.expr(non_null_mask_sql))
    )
    persons_df = tables["erp_persons"].select(PERSON_ID_COL, *_name_columns())
    identifiers_df = _person_contact_points(tables, max_block_size)
    hot_keys_by_kind = {
        kind: identifiers_df.filter(f"crowded AND kind = '{kind}'").selectExpr(
            PERSON_ID_COL, f"value AS {kind}"
        )
        for kind in CONTACT_POINTS
    }

    # For each kind, expand both sides to one row per hot key plus one row with a null key.
    expanded_contacts_df = contacts_df
    person_key_dfs = []
    for kind, hot_keys_df in hot_keys_by_kind.items():
        flagged_df = flag_members(expanded_contacts_df, hot_keys_df, kind, "crowded")
        exploded_key = F.expr(f"explode(IF(crowded, array({kind}, NULL), array(NULL)))")
        expanded_contacts_df = flagged_df.withColumn(kind, exploded_key).drop("crowded")
        person_key_dfs.append(
            union_by_name(hot_keys_df, hot_keys_df.select(PERSON_ID_COL).distinct())
        )
    expanded_persons_df = tiled_join(
        [persons_df, *person_key_dfs], PERSON_ID_COL, "left"
    )

    agg_exprs = (
        F.expr("count(*) AS persons"),
        F.expr(f"min({PERSON_ID_COL}) AS {PERSON_ID_COL}"),
    )
    person_counts_df = (
        _explode_pattern_keys(expanded_persons_df, PERSON_ID_COL)
        .groupBy("pattern", "key")
        .agg(*agg_exprs)
    )
    # Spark estimates an exploded DataFrame's size from its input; the hint prevents a broadcast based on that.
    contact_keys_df = _explode_pattern_keys(expanded_contacts_df, "seq", "filled").hint(
        "merge"
    )
    return union_by_name(
        _candidate_pairs(contacts_df, persons_df, identifiers_df, hot_keys_by_kind)
        .groupBy("seq", "filled", "pattern")
        .agg(*agg_exprs),
        lookup_join(
            contact_keys_df, person_counts_df, ["pattern", "key"], "inner"
        ).drop("key"),
    )


def unlabelled_linkage_weights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate per-field match weights and find the most probable ERP person for each contact.

    Returns one row per contact with the best candidate, the agreeing fields, the ``match_probability``
    (discounted when several persons tie) and ``linked``, which is true above ``LINK_THRESHOLD``. The
    weights are written to the ``linkage_weights`` table.
    """
    tables = ParquetTables(spark, data_dir)
    agreements_df, contact_count, person_count = run_concurrently(
        spark,
        lambda: checkpoint(count_agreements(tables)),
        tables["crm_contacts"].count,
        tables["erp_persons"].count,
    )
    # Sum as decimal because pair counts for billions of records overflow bigint.
    totals = (
        agreements_df.groupBy("pattern")
        .agg(F.expr("sum(CAST(persons AS decimal(38)))"))
        .collect()
    )
    pattern_counts = exact_pattern_counts(
        contact_count * person_count,
        {pattern: int(pair_count) for pattern, pair_count in totals},
    )
    model = LinkageModel.fit(
        np.array(pattern_counts, float),
        expected_matches=min(contact_count, person_count) / 2 + 1,
    )
    weights_df = from_records(spark, model.weights(), WEIGHTS_SCHEMA).coalesce(1)
    StoredTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/linkage_weights"
    ).publish(weights_df)

    agreements_df = agreements_df.withColumn(
        "pattern",
        F.expr(f"pattern % {len(_AGREES)} | shiftright(pattern, {len(FIELDS)})"),
    )
    probability = F.get(
        double_array_literal(model.match_probabilities().ravel()),
        F.expr(f"filled * {len(_AGREES)} + pattern"),
    )
    # Tied candidates are mutually exclusive: at most one of them is the true match.
    adjusted_probability = probability / (1 + (F.col("persons") - 1) * probability)
    candidate = F.struct(
        adjusted_probability.alias("probability"), "pattern", PERSON_ID_COL
    )
    best_matches_df = agreements_df.groupBy("seq").agg(F.max(candidate).alias("best"))
    field_names_sql = ", ".join(
        f"IF(bit_get(best.pattern, {index}) = 1, '{name}', NULL)"
        for index, name in enumerate(FIELDS)
    )
    return (
        tables["crm_contacts"]
        .join(best_matches_df, "seq", "left")
        .selectExpr(
            "seq",
            f"best.{PERSON_ID_COL}",
            f"concat_ws(',', {field_names_sql}) AS agreeing_fields",
            "zeroifnull(best.probability) AS match_probability",
            f"zeroifnull(best.probability) > {LINK_THRESHOLD} AS linked",
        )
    )
