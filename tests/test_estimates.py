"""Test that approximate results stay within their error bounds relative to exact results."""

import random
import string
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from leadflow.functions.text_sql import phone_digits, key
from leadflow.operators.bloom import BloomFilter
from leadflow.operators.similarity import find_similar_pairs
from leadflow.plans import estimates
from leadflow.plans.consent import approx_suppression_screen
from leadflow.plans.matching import approx_similar_leads, similar_lead_groups
from leadflow.plans.matching_sql import ALL_SIMILAR_LEADS
from leadflow.sinks.tables import StoredTable
from tests.awkward import generate_edge_case_tables
from tests.support import to_row_multiset, keyed, run_sql


@pytest.fixture(params=["ordinary", "awkward"])
def data(request, medium_data, data_with):
    return (
        medium_data
        if request.param == "ordinary"
        else data_with(**generate_edge_case_tables(seed=2))
    )


def values(data_dir, sql):
    return [
        value
        for value in run_sql(data_dir, sql).column(0).to_pylist()
        if value is not None
    ]


def test_audience_sizes(spark, data):
    exact = run_sql(
        data,
        f"""SELECT ['state', 'country', '', 'total'][1 + grouping(mailingcountry, mailingstate)], mailingcountry,
                mailingstate, count(*), count(DISTINCT {key("email")})
            FROM crm_contacts WHERE donotcall IS NOT TRUE AND {key("email")} IS NOT NULL
            GROUP BY ROLLUP (mailingcountry, mailingstate)""",
    )
    expected = {row[:4]: row[4] for row in to_row_multiset(exact)}
    estimated = {
        row[:4]: row[4]
        for row in estimates.approx_audience_sizes(spark, data).collect()
    }

    assert estimated == {
        group: pytest.approx(email_count, rel=0.05, abs=2)
        for group, email_count in expected.items()
    }


def test_source_overlap(spark, data):
    emails = {
        table: set(values(data, f"SELECT {key(column)} FROM {table}"))
        for table, column in estimates.EMAIL_COLUMNS.items()
    }
    rows = estimates.approx_source_overlap(spark, data).collect()

    assert len(rows) == 3
    for table_a, table_b, *estimated in rows:
        a, b = emails[table_a], emails[table_b]
        assert table_a < table_b
        assert estimated == pytest.approx(
            [len(a), len(b), len(a | b), len(a & b)], abs=max(2, 0.04 * len(a | b))
        )


def test_source_overlap_when_cardinality_exceeds_sketch_size(spark, data_with):
    data_dir = data_with(
        crm_contacts=[{"seq": n, "email": f"{n}@x.test"} for n in range(200_000)],
        erp_emails=[
            {"businessentityid": n, "emailaddress": f"{n}@X.test"}
            for n in range(150_000, 300_000)
        ],
    )
    crm_erp_overlap = min(estimates.approx_source_overlap(spark, data_dir).collect())

    assert list(crm_erp_overlap[2:]) == pytest.approx(
        [200_000, 150_000, 300_000, 50_000], abs=0.02 * 300_000
    )


def assert_frequent_values_found(spark, data_dir):
    queries = {
        "email": f"SELECT {key('email')} FROM crm_contacts UNION ALL SELECT {key('emailaddress')} FROM erp_emails",
        "phone": f"SELECT {phone_digits('phone')} FROM crm_contacts UNION ALL SELECT {phone_digits('phonenumber')} FROM erp_phones",
    }
    rows = estimates.approx_placeholder_values(spark, data_dir).collect()
    for kind, sql in queries.items():
        counts = Counter(values(data_dir, sql))
        total = counts.total()
        reported = {row.value: row for row in rows if row.kind == kind}
        assert {
            value for value, n in counts.items() if n >= 0.002 * total
        } <= reported.keys()
        for value, row in reported.items():
            assert counts[value] >= 0.001 * total
            assert (row.rows_estimate, row.total_values) == (
                pytest.approx(counts[value], abs=0.001 * total),
                total,
            )


def test_placeholder_values(spark, data):
    assert_frequent_values_found(spark, data)


def test_rejects_min_share_below_sketch_resolution(spark, small_data):
    with pytest.raises(ValueError, match="cannot find every value"):
        estimates.approx_placeholder_values(spark, small_data, min_share=1e-5)


def test_placeholder_values_when_cardinality_exceeds_sketch_size(spark, data_with):
    emails = (
        [f"{n}@x.test" for n in range(99_700)]
        + ["common@x.test"] * 201
        + ["rare@x.test"] * 99
    )
    random.Random(0).shuffle(emails)
    assert_frequent_values_found(
        spark,
        data_with(crm_contacts=[{"seq": n, "email": e} for n, e in enumerate(emails)]),
    )


def test_order_gap_quantiles(spark, data):
    gaps = defaultdict(list)
    reference_sql = """SELECT territoryid, day - lag(day) OVER (PARTITION BY customerid ORDER BY day) AS gap
        FROM (SELECT DISTINCT customerid, orderdate::DATE AS day FROM erp_orders) JOIN erp_customers USING (customerid)
        QUALIFY gap IS NOT NULL"""
    for territory, gap in to_row_multiset(run_sql(data, reference_sql)).elements():
        gaps[territory].append(gap)
    rows = estimates.approx_order_gap_quantiles(spark, data).collect()

    assert Counter(row[:2] for row in rows) == Counter(
        (t, p) for t in gaps for p in (50, 90, 99)
    )
    for territory, percentile, count, estimate in rows:
        assert count == len(gaps[territory]) and estimate in gaps[territory]
        assert (
            100 * sum(gap < estimate for gap in gaps[territory])
            <= (percentile + 1) * count
        )
        assert (
            100 * sum(gap <= estimate for gap in gaps[territory])
            >= (percentile - 1) * count
        )


def test_suppression_screen_has_no_false_negatives(spark, data, tmp_path):
    opt_out_sql = f"SELECT DISTINCT {key('email')} FROM crm_contacts WHERE donotcall"
    expected_ids = set(
        values(
            data, f"SELECT leadid FROM leads WHERE {key('email')} IN ({opt_out_sql})"
        )
    )
    rows = approx_suppression_screen(spark, data, str(tmp_path)).collect()
    suppressed_ids = {row.leadid for row in rows if row.suppressed}

    assert sorted(row.leadid for row in rows if row.suppressed is not None) == values(
        data, "FROM leads ORDER BY 1"
    )
    assert expected_ids and expected_ids <= suppressed_ids
    assert len(suppressed_ids - expected_ids) <= max(
        3, 0.01 * (len(rows) - len(expected_ids))
    )

    stored_filter = BloomFilter.from_blocks(
        StoredTable(spark, tmp_path / "suppression_filter").read()
    )
    assert stored_filter.size_bytes <= 4 * len(values(data, opt_out_sql)) + 1024
    assert not any(
        b".test" in file.read_bytes() for file in Path(tmp_path).rglob("*.parquet")
    )


def test_bloom_filter_false_positive_rate(spark):
    keys = spark.range(120_000).selectExpr("id", "concat(id, '@x.test') AS email")
    screened_df = BloomFilter.build(keys.filter("id < 20000"), "email", 20_000).screen(
        keys, "email", "hit"
    )
    true_positives, false_positives = screened_df.selectExpr(
        "count_if(hit AND id < 20000)", "count_if(hit AND id >= 20000)"
    ).first()

    assert true_positives == 20_000
    assert false_positives < 100


def assert_high_pair_recall(actual_pairs, expected_pairs):
    assert not actual_pairs - expected_pairs
    assert all(similarity < 1 for *_, similarity in expected_pairs - actual_pairs)
    assert (expected_pairs - actual_pairs).total() <= max(
        1, 0.05 * expected_pairs.total()
    )


def test_similar_leads(spark, data):
    assert_high_pair_recall(
        to_row_multiset(approx_similar_leads(spark, data).toArrow()),
        to_row_multiset(run_sql(data, ALL_SIMILAR_LEADS)),
    )


def test_similar_lead_groups_are_connected_components_of_similar_pairs(spark, data):
    groups = {}
    for a, b, _ in approx_similar_leads(spark, data).collect():
        merged = groups.get(a, {a}) | groups.get(b, {b})
        groups |= dict.fromkeys(merged, merged)
    expected = {lead: (min(group), len(group)) for lead, group in groups.items()}

    assert (
        keyed(similar_lead_groups(spark, data), "leadid", "group_id", "group_size")
        == expected
    )


def test_heavily_duplicated_lead_forms_single_group(spark, data_with):
    duplicates = [
        {"leadid": n, "email": str(n), "fullname": "Walk In", "address": "1 Desk"}
        for n in range(100_000)
    ]
    groups = (
        similar_lead_groups(spark, data_with(leads=duplicates))
        .groupBy("group_id", "group_size")
        .count()
    )

    assert groups.collect() == [(0, 100_000, 100_000)]


def test_finds_near_threshold_pairs_with_shared_address_regardless_of_tile_size(spark):
    rng = random.Random(3)
    names = [
        "".join(rng.sample(string.ascii_uppercase + "é\U0001f600", k=21))
        for _ in range(300)
    ]
    texts = [
        f"{variant} 45 long shared road, big town"
        for name in names
        for variant in (name, "12345" + name[5:])
    ]
    trigrams = [{text[i : i + 3] for i in range(len(text) - 2)} for text in texts]
    expected_pairs = Counter(
        (a, b, round(similarity, 9))
        for b in range(len(texts))
        for a in range(b)
        if (
            similarity := len(trigrams[a] & trigrams[b])
            / len(trigrams[a] | trigrams[b])
        )
        >= 0.8
    )
    df = spark.createDataFrame(enumerate(texts), "id bigint, text string")
    actual_pairs, tiled_pairs = (
        to_row_multiset(find_similar_pairs(df, bucket_rows).toArrow())
        for bucket_rows in (2_000, 3)
    )

    assert expected_pairs.total() >= 290 and all(
        similarity < 0.83 for *_, similarity in expected_pairs
    )
    assert_high_pair_recall(actual_pairs, expected_pairs)
    assert tiled_pairs == actual_pairs
