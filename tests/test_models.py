"""Test that models beat simple baselines on held-out rows and recover the parameters of synthetic data."""

import random
from datetime import datetime
from itertools import product

import numpy as np
import pandas as pd
import pytest

from leadflow.functions.text_sql import key
from leadflow.models import linkage
from leadflow.models.country import missing_country_model
from leadflow.models.customers import customer_segments, repeat_order_propensity
from leadflow.models.matching import contact_match_model
from leadflow.models.trust import learned_survivorship
from leadflow.plans.campaigns_sql import order_metrics_sql
from leadflow.plans.load import leads_first_load
from leadflow.sinks.tables import StoredTable
from leadflow.sources.tables import ParquetTables
from tests.awkward import generate_edge_case_tables
from tests.support import to_row_multiset, keyed, add_row_numbers, run_sql

LABELLED_PAIRS = f"""
SELECT seq, businessentityid, bool_or({key("email")} = {key("emailaddress")}) AS same_email,
    businessentityid % 5 = 0 AS heldout, ({key("c.firstname")} = {key("p.firstname")}) IS TRUE AS same_name
FROM erp_persons p JOIN erp_address_links USING (businessentityid) JOIN erp_addresses USING (addressid)
JOIN crm_contacts c ON {key("c.lastname")} = {key("p.lastname")} AND {key("mailingpostalcode")} = {key("postalcode")}
LEFT JOIN erp_emails USING (businessentityid) GROUP BY ALL"""

OUTCOMES = f"""
SELECT customerid, frequency AS past_orders, recency_days,
    EXISTS (FROM erp_orders o WHERE o.customerid = h.customerid
            AND orderdate >= '2024-07-01' AND year(orderdate) = 2024)
FROM ({order_metrics_sql("2024-07-01")}) h"""

KNOWN_COUNTRIES = f"""
SELECT seq, (SELECT arg_min(l.name, lookupid) FROM erp_lookups l WHERE kind = 'country'
             AND {key("mailingcountry")} IN ({key("l.name")}, {key("countryregioncode")})) AS known_country,
    seq % 5 = 0 AS heldout, {key("mailingstate")} AS state
FROM crm_contacts WHERE coalesce({key("mailingcity")}, state, {key("mailingpostalcode")}) IS NOT NULL"""


@pytest.fixture(params=["ordinary", "awkward"])
def data(request, medium_data, data_with):
    return (
        medium_data
        if request.param == "ordinary"
        else data_with(**generate_edge_case_tables(seed=3))
    )


def area_under_curve(scores, labels):
    labels = np.asarray(labels, bool)
    ranks = pd.Series(np.asarray(scores, float)).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def read_rows_by_table(data_dir, *tables):
    return {table: run_sql(data_dir, f"FROM {table}").to_pylist() for table in tables}


def test_match_model_scores_every_pair(spark, data):
    scored = contact_match_model(spark, data).toArrow()

    assert to_row_multiset(scored.drop_columns("match_score")) == to_row_multiset(
        run_sql(data, LABELLED_PAIRS).drop_columns("same_name")
    )
    assert all(0 <= score <= 1 for score in scored["match_score"].to_pylist())


def test_match_model_beats_first_name_baseline(spark, medium_data):
    pairs = (
        contact_match_model(spark, medium_data)
        .toPandas()
        .merge(run_sql(medium_data, LABELLED_PAIRS).to_pandas())
    )
    holdout = pairs[pairs.heldout & pairs.same_email.notna()]
    labels = holdout.same_email

    assert area_under_curve(holdout.match_score, labels) >= area_under_curve(
        holdout.same_name, labels
    )


def test_propensity_scores_every_customer_with_prior_orders(spark, data):
    predictions = repeat_order_propensity(spark, data).toArrow()

    assert to_row_multiset(predictions.drop_columns("propensity")) == to_row_multiset(
        run_sql(data, OUTCOMES)
    )
    assert all(
        0 <= propensity <= 1 for propensity in predictions["propensity"].to_pylist()
    )


def test_propensity_beats_recency_and_constant_baselines(spark, medium_data):
    predictions = repeat_order_propensity(spark, medium_data).toPandas()
    labels = predictions.ordered_again

    assert area_under_curve(predictions.propensity, labels) >= area_under_curve(
        -predictions.recency_days, labels
    )
    assert ((predictions.propensity - labels) ** 2).mean() < labels.var(ddof=0)


def test_propensity_has_no_leakage_from_future_orders(spark, small_data, data_with):
    past_orders = run_sql(
        small_data, "FROM erp_orders WHERE orderdate < '2024-07-01' ORDER BY random()"
    ).to_pylist()
    truncated_data = data_with(
        **read_rows_by_table(small_data, "erp_customers"), erp_orders=past_orders
    )

    full_df, truncated_df = (
        repeat_order_propensity(spark, data_dir)
        for data_dir in (small_data, truncated_data)
    )
    assert keyed(full_df, "customerid", "propensity") == keyed(
        truncated_df, "customerid", "propensity"
    )


def assert_good_segments(customers):
    features = np.log1p(
        customers[["frequency", "recency_days", "tenure_days"]].astype(float)
    )
    features = (features - features.mean()) / features.std(ddof=0).clip(lower=1e-6)

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(customers.segment).mean()
    nearest = centroids.index[
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    ]
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (nearest == customers.segment).mean() >= 0.95
    for column in features:
        quintiles = (features[column].rank(method="first") - 1) * 5 // len(features)
        assert compute_inertia(customers.segment) <= compute_inertia(quintiles) + 1e-9


def test_segments_form_compact_clusters(spark, data):
    segmented = customer_segments(spark, data).toArrow()

    assert to_row_multiset(segmented.drop_columns("segment")) == to_row_multiset(
        run_sql(data, order_metrics_sql("2025-01-01"))
    )
    assert_good_segments(segmented.to_pandas())


def make_single_order_dataset(data_with, days):
    orders = [
        {"customerid": n, "orderdate": datetime(2024, 12, day)}
        for n, day in enumerate(days)
    ]
    return data_with(
        erp_customers=orders, erp_orders=add_row_numbers(*orders, column="salesorderid")
    )


def test_five_distinct_feature_vectors_produce_five_segments(spark, data_with):
    assert_good_segments(
        customer_segments(
            spark, make_single_order_dataset(data_with, [1] * 500 + [2, 3, 4, 30])
        ).toPandas()
    )


def test_customers_with_identical_features_share_a_segment(spark, data_with):
    segments = keyed(
        customer_segments(spark, make_single_order_dataset(data_with, [1, 1, 1])),
        "customerid",
        "segment",
    )
    assert segments == {0: 1, 1: 1, 2: 1}


def test_country_model_predicts_a_training_label_for_every_row(spark, data):
    predictions = missing_country_model(spark, data).toArrow()
    training_labels = {
        row["known_country"] for row in predictions.to_pylist() if not row["heldout"]
    } - {None}

    assert to_row_multiset(
        predictions.drop_columns("predicted_country")
    ) == to_row_multiset(run_sql(data, KNOWN_COUNTRIES).drop_columns("state"))
    assert set(predictions["predicted_country"].to_pylist()) <= training_labels


def test_country_model_beats_per_state_mode_baseline(spark, medium_data):
    contacts = missing_country_model(spark, medium_data).toPandas()
    labelled = contacts.merge(run_sql(medium_data, KNOWN_COUNTRIES).to_pandas()).dropna(
        subset="known_country"
    )
    train = labelled[~labelled.heldout]
    holdout = labelled[labelled.heldout]
    mode_by_state = train.groupby("state").known_country.agg(
        lambda countries: countries.mode()[0]
    )
    baseline = holdout.state.map(mode_by_state).fillna(train.known_country.mode()[0])

    assert (holdout.predicted_country == holdout.known_country).mean() >= (
        baseline == holdout.known_country
    ).mean()


@pytest.mark.parametrize(
    "n_persons",
    [20, 156, 6_000],
    ids=["listed", "around the limit", "a thousand holders"],
)
def test_agreement_pattern_counts_match_brute_force(spark, data_with, n_persons):
    rng = random.Random(4)

    def sample_nullable(values):
        return rng.choice([None, *values])

    def sample_names():
        return {
            "firstname": sample_nullable(["al", "ann", "bo"]),
            "lastname": sample_nullable("ab"),
        }

    pools = {
        "email": [f"{n}@x.test" for n in range(6)],
        "phone": [f"555000{n}" for n in range(6)],
    }
    contacts = add_row_numbers(
        *(
            sample_names()
            | {field: sample_nullable(pool) for field, pool in pools.items()}
            for _ in range(30)
        )
    )
    persons = add_row_numbers(
        *(sample_names() for _ in range(n_persons)), column="businessentityid"
    )
    identifiers = [
        {field: rng.sample(pool, rng.randint(0, 2)) for field, pool in pools.items()}
        for _ in persons
    ]
    data = data_with(
        crm_contacts=contacts,
        erp_persons=persons,
        erp_emails=[
            {**person, "emailaddress": e}
            for person, ids in zip(persons, identifiers)
            for e in ids["email"] * 2
        ],
        erp_phones=[
            {**person, "phonenumber": p}
            for person, ids in zip(persons, identifiers)
            for p in ids["phone"]
        ],
    )
    for record in contacts + persons:
        record["initial"] = record["firstname"] and record["firstname"][0]
    expected = [0] * 2 ** len(linkage.FIELDS)
    for contact, (person, ids) in product(contacts, zip(persons, identifiers)):
        matches = [
            contact.get(f) is not None and contact[f] in ids.get(f, [person.get(f)])
            for f in linkage.FIELDS
        ]
        expected[sum(is_match << bit for bit, is_match in enumerate(matches))] += 1

    pattern_counts = dict(
        linkage.count_agreements(ParquetTables(spark, data))
        .groupBy("pattern")
        .sum("persons")
        .collect()
    )
    assert linkage.exact_pattern_counts(30 * n_persons, pattern_counts) == expected


def test_linkage_recovers_email_matches_with_emails_withheld(
    spark, medium_data, data_with, tmp_path
):
    input_tables = (
        "crm_contacts",
        "erp_persons",
        "erp_phones",
        "erp_address_links",
        "erp_addresses",
    )
    data_without_emails = data_with(**read_rows_by_table(medium_data, *input_tables))
    ground_truth_sql = f"""SELECT seq, min(businessentityid) AS owner
        FROM erp_emails JOIN erp_persons USING (businessentityid)
        JOIN crm_contacts ON {key("email")} = {key("emailaddress")}
        GROUP BY seq HAVING count(DISTINCT businessentityid) = 1"""
    links = linkage.unlabelled_linkage_weights(
        spark, data_without_emails, str(tmp_path)
    ).toPandas()
    labelled = links.merge(run_sql(medium_data, ground_truth_sql).to_pandas())
    true_positives = labelled.linked & (labelled.businessentityid == labelled.owner)

    assert links.seq.is_unique and links.match_probability.between(0, 1).all()
    assert true_positives.sum() / labelled.linked.sum() > 0.97
    assert true_positives.mean() > 0.9
    weights_df = StoredTable(spark, tmp_path / "linkage_weights").read()
    weights = keyed(weights_df, "field", "agreement_weight", "disagreement_weight")
    assert all(
        weights[field][0] > 0 > weights[field][1]
        for field in ("phone", "address", "firstname", "lastname")
    )


def test_trust_scores_recover_simulated_source_accuracy(spark, data_with, tmp_path):
    rng = random.Random(5)

    def sample_city(person_id, accuracy):
        return (
            f"town {person_id}" if rng.random() < accuracy else f"wrong {rng.random()}"
        )

    recent_date = datetime(2024, 12, 1)
    people = [
        {"email": f"{n}@x.test", "businessentityid": n, "modifieddate": recent_date}
        for n in range(4000)
    ]
    cohorts = [
        ("2024-12-01T00:00:00.000+0000", 0.95),
        ("2020-01-01T00:00:00.000+0000", 0.4),
    ]
    data = data_with(
        crm_contacts=[
            {
                **p,
                "seq": n,
                "lastmodifieddate": cohorts[n % 2][0],
                "mailingcity": sample_city(n, cohorts[n % 2][1]),
            }
            for n, p in enumerate(people)
        ],
        erp_persons=people,
        erp_customers=[{"customerid": n, "personid": n} for n in range(len(people))],
        erp_emails=[{**p, "emailaddress": p["email"]} for p in people],
        erp_address_links=[{**p, "addressid": n} for n, p in enumerate(people)],
        erp_addresses=[
            {"addressid": n, "city": sample_city(n, 0.75)} for n in range(len(people))
        ],
        leads=[
            {**p, "leadid": n, "city": sample_city(n, 0.7)}
            for n, p in enumerate(people)
        ],
    )
    suppliers = keyed(
        learned_survivorship(spark, data, str(tmp_path)).where("field = 'city'"),
        "email",
        "supplier",
    )
    trust_df = StoredTable(spark, tmp_path / "source_trust").read()
    trust = {
        (row.source, row.age): row.trust
        for row in trust_df.where("field = 'city'").collect()
    }

    assert suppliers == {
        p["email"]: ("crm", "erp")[n % 2] for n, p in enumerate(people)
    }
    estimates = [
        trust["crm", "under 6 months"],
        trust["crm", "older"],
        trust["erp", "under 6 months"],
    ]
    assert estimates == pytest.approx([0.95, 0.4, 0.75], abs=0.04)


def test_address_agreement_requires_same_postal_code(spark, data_with):
    street = {"addressline1": "12 Main Street"}
    addresses = [
        {**street, "businessentityid": n, "addressid": n, "postalcode": f"{n}"}
        for n in range(26)
    ]
    contacts = add_row_numbers(
        {"mailingstreet": "12 Main St", "mailingpostalcode": "7"}
    )
    data = data_with(
        crm_contacts=contacts,
        erp_persons=addresses,
        erp_address_links=addresses,
        erp_addresses=addresses,
    )
    agreements = keyed(
        linkage.count_agreements(ParquetTables(spark, data)),
        "businessentityid",
        "pattern",
        "persons",
    )

    assert agreements == {7: (1 << linkage.FIELDS.index("address"), 1)}


def test_leads_derived_from_crm_do_not_inflate_crm_trust(spark, data_with, tmp_path):
    rng = random.Random(6)

    def sample_city(person_id, accuracy):
        return (
            f"town {person_id}" if rng.random() < accuracy else f"wrong {rng.random()}"
        )

    people = [
        {"email": f"{n}@x.test", "businessentityid": n, "addressid": n}
        for n in range(1500)
    ]
    versions = [
        {
            **p,
            "name": "Ann Lee",
            "mailingcountry": "FR",
            "mailingcity": sample_city(n, 0.6),
            "lastmodifieddate": ts,
        }
        for ts in ("2024-11-01T00:00:00.000+0000", "2024-12-01T00:00:00.000+0000")
        for n, p in enumerate(people)
    ]
    lookups = [{"kind": "state", "name": "Var"}, {"kind": "country", "name": "France"}]
    sources = {
        "crm_contacts": add_row_numbers(*versions),
        "erp_persons": [
            {**p, "firstname": "Ann", "middlename": "B.", "lastname": "Lee"}
            for p in people
        ],
        "erp_customers": [{"customerid": n, "personid": n} for n in range(len(people))],
        "erp_emails": [{**p, "emailaddress": p["email"]} for p in people],
        "erp_address_links": people,
        "erp_addresses": [
            {**p, "city": sample_city(n, 0.9), "stateprovinceid": 1}
            for n, p in enumerate(people)
        ],
        "erp_lookups": add_row_numbers(
            *lookups, column="lookupid", countryregioncode="FR"
        ),
    }
    merged_leads = leads_first_load(spark, data_with(**sources)).toArrow().to_pylist()
    by_field = (
        learned_survivorship(spark, data_with(**sources, leads=merged_leads))
        .toPandas()
        .groupby("field")
    )

    assert set(by_field.get_group("city").supplier) == {"erp"}
    assert [
        by_field.crm_trust.mean()["city"],
        by_field.erp_trust.mean()["city"],
    ] == pytest.approx([0.6, 0.9], abs=0.05)
    assert by_field.erp_trust.min()[["fullname", "country"]].min() > 0.99
