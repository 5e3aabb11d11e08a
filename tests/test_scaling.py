"""Test that query plans handle skew (one key holding a third of the rows) and avoid unnecessary reads."""

import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from leadflow.operators import consent, history
from leadflow.operators.consent import orders_with_consent
from leadflow.operators.consolidate import consolidate_leads
from leadflow.operators.dedup import count_keys, first_per_key
from leadflow.operators.identity import build_identifier_index
from leadflow.operators.joins import lookup_join, tiled_join
from leadflow.operators.ordered import carry_forward, with_row_number
from leadflow.operators.profile import build_customer_profiles, build_first_profiles
from leadflow.operators.similarity import find_similar_pairs
from leadflow.operators.upsert import compare_tables
from leadflow.plans.campaigns import win_back_call_list
from leadflow.plans.consent import consent_at_order_time
from leadflow.plans.identity import identity_clusters
from leadflow.plans.matching import email_typo_matches
from leadflow.plans.merge import email_source_membership, unified_leads
from leadflow.plans.steps.merge import match_sources, provenance_label, source_id
from leadflow.sinks.warehouse import Warehouse
from leadflow.sources.tables import ParquetTables
from leadflow.workspace import checkpoint
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    to_row_multiset,
    get_executed_plan,
    keyed,
    add_row_numbers,
    get_reference_sql,
)

ROWS = 30_000
# Thresholds are scaled down to match the size of the test data.
LARGE_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(params=["7", "NULL"])
def skewed(request, session_with):
    df = session_with(LARGE_CLUSTER_CONF).range(0, ROWS, 1, 8)
    key_expr = f"IF(id % 3 = 0, {request.param}, 100 + id % 2000) AS key"
    return df.selectExpr(
        key_expr,
        "xxhash64(id) AS position",
        "IF(id % 4500 = 0 OR id % 3 = 1, id, NULL) AS value",
    )


def get_max_partition_size(df):
    return max(map(len, df.rdd.glom().collect()))


def test_lookup_join_splits_hot_key_when_joining_own_aggregate(skewed):
    assert (
        get_max_partition_size(skewed.join(count_keys(skewed, "key"), "key", "left"))
        >= ROWS / 3
    )
    assert (
        get_max_partition_size(lookup_join(skewed, count_keys(skewed, "key"), "key"))
        < ROWS / 10
    )


def test_ordered_operators_split_hot_key_and_match_native_window(skewed):
    window = Window.partitionBy("key").orderBy("position")
    last_value = F.last("value", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    filled_df = carry_forward(
        skewed, "key", ["position"], "value", "result", crowded_rows=100
    )
    numbered_df = with_row_number(
        skewed, "key", ["position"], "result", crowded_rows=100
    )

    for actual_df, expected_col in [
        (filled_df, last_value),
        (numbered_df, F.row_number().over(window)),
    ]:
        assert to_row_multiset(actual_df.toArrow()) == to_row_multiset(
            skewed.withColumn("result", expected_col).toArrow()
        )
        assert get_max_partition_size(actual_df) < ROWS / 10


def test_hot_key_splitting_does_not_change_job_results(spark, data_with):
    tables = ParquetTables(spark, data_with(**generate_edge_case_tables(seed=8)))
    contacts_df = tables["crm_contacts"]
    fields = ["email", "donotcall"]
    split_changes_df = history.get_field_changes(contacts_df, fields, crowded_rows=1)

    assert to_row_multiset(split_changes_df.toArrow()) == to_row_multiset(
        history.get_field_changes(contacts_df, fields).toArrow()
    )
    assert to_row_multiset(orders_with_consent(tables, 1).toArrow()) == to_row_multiset(
        orders_with_consent(tables).toArrow()
    )


def test_finds_typos_in_very_long_emails(spark, data_with):
    prefix, suffix = (
        "-".join(map(str, range(start, start + 20_000))) for start in (0, 50_000)
    )
    typos = {
        "aXb": "extra",
        "a": "missing",
        "aX": "replaced",
        "ba": "swapped",
        "XY": None,
    }
    data = data_with(
        erp_emails=[{"businessentityid": 1, "emailaddress": f"{prefix}ab{suffix}"}],
        crm_contacts=add_row_numbers(
            *({"email": f"{prefix}{typo}{suffix}"} for typo in typos)
        ),
    )
    matches = keyed(email_typo_matches(spark, data), "edit", "crm_email")

    assert matches == {
        edit: f"{prefix}{typo.lower()}{suffix}" for typo, edit in typos.items() if edit
    }


def test_iterative_job_survives_loss_of_shuffle_output_and_cache(spark, small_data):
    clusters_df = identity_clusters(spark, small_data)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)

    assert_matches_sql(
        clusters_df.toArrow(), small_data, get_reference_sql(identity_clusters)
    )


def test_partial_aggregates_and_window_limits_run_before_shuffle(spark, small_data):
    tables = ParquetTables(spark, small_data)

    assert "partial_min_by" in get_executed_plan(
        first_per_key(tables["crm_contacts"], "email", ["seq"])
    )
    assert "row_number(), 100, Partial" in get_executed_plan(
        win_back_call_list(spark, small_data)
    )
    assert "row_number(), 26, Partial" in get_executed_plan(
        build_identifier_index(tables)
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_data):
    plan = get_executed_plan(email_source_membership(spark, small_data))

    assert "ReadSchema: struct<email:string,donotcall:boolean>" in plan
    assert "PushedFilters: [Not(EqualNullSafe(donotcall,true))]" in plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_tiled_join_matches_native_join(spark, how):
    key_exprs = ["nullif(id % 5, 4)", "IF(id < 30, 0, nullif(id % 3, 2))", "id % 2 * 3"]
    a, b, c = (
        spark.range(40).selectExpr(f"{expr} AS key", f"id % 3 AS v{n}")
        for n, expr in enumerate(key_exprs)
    )
    expected_df = a.join(b, "key", how).join(c, "key", how)
    assert to_row_multiset(
        tiled_join([a, b, c], "key", how, tile_rows=4).toArrow()
    ) == to_row_multiset(expected_df.toArrow())


def test_single_key_join_fanout_is_spread_across_partitions(session_with, data_with):
    spark = session_with(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    data = data_with(
        erp_persons=[{"businessentityid": 1}],
        erp_customers=[{"customerid": 1, "personid": 1}],
        erp_emails=[
            {"businessentityid": 1, "emailaddress": f"{n}@x.test"} for n in range(1000)
        ],
        erp_phones=[
            {"businessentityid": 1, "phonenumber": str(n)} for n in range(1000)
        ],
    )
    pairs_df = find_similar_pairs(
        spark.createDataFrame(
            enumerate(["ann lee, 12 elm road"] * 3000), "id bigint, text string"
        )
    )

    for df, expected in [
        (build_customer_profiles(ParquetTables(spark, data)), 1000 * 1000),
        (pairs_df, 3000 * 2999 // 2),
    ]:
        partition_sizes = [
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == expected and max(partition_sizes) < expected / 4


def test_consent_lookup_and_replication_strategies_match(spark, data_with):
    tables = ParquetTables(spark, data_with(**generate_edge_case_tables(seed=8)))
    lookup_df, replicated_df = (
        orders_with_consent(tables, max_copied=limit) for limit in (0, 10**9)
    )
    assert to_row_multiset(lookup_df.toArrow()) == to_row_multiset(
        replicated_df.toArrow()
    )


def test_consent_join_avoids_fanout_for_person_with_many_orders_and_events(
    spark, data_with, monkeypatch
):
    emails = [f"{n}@x.test" for n in range(100)]
    row_counts = []
    orders = [{"orderdate": datetime(2024, 2, 2, microsecond=n)} for n in range(5000)]
    opt_out = {"donotcall": True, "lastmodifieddate": "2024-01-01T00:00:00.000+0000"}
    data = data_with(
        erp_customers=[{"customerid": 1, "personid": 1}],
        erp_emails=[{"businessentityid": 1, "emailaddress": email} for email in emails],
        erp_orders=add_row_numbers(*orders, column="salesorderid", customerid=1),
        crm_contacts=add_row_numbers(
            *({"email": email, **opt_out} for email in emails * 17)
        ),
    )

    def checkpoint_spy(df):
        row_counts.append((checkpointed_df := checkpoint(df)).count())
        return checkpointed_df

    monkeypatch.setattr(consent, "checkpoint", checkpoint_spy)
    assert keyed(consent_at_order_time(spark, data), "consent", "totalorders") == {
        "opted_out": 5000
    }
    assert max(row_counts) <= 5000


def count_scans_and_shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return Counter(re.findall(r"/(\w+)\.parquet", plan)), plan.count(
        "Exchange hashpartitioning"
    )


def test_profiles_scan_large_tables_once_and_id_jobs_skip_detail_tables(
    session_with, small_data
):
    spark = session_with(
        {**LARGE_CLUSTER_CONF, "spark.sql.maxMetadataStringLength": "1000"}
    )
    scans, exchanges = count_scans_and_shuffles(
        build_customer_profiles(ParquetTables(spark, small_data))
    )
    assert {count for table, count in scans.items() if table != "erp_lookups"} == {
        1
    } and exchanges <= 18

    for job in (match_sources, provenance_label, source_id):
        scans, exchanges = count_scans_and_shuffles(job(spark, small_data))
        assert scans == dict.fromkeys(
            ["crm_contacts", "erp_customers", "erp_persons", "erp_emails"], 1
        )
        assert exchanges <= 5


def test_compare_tables_scans_each_input_once(session_with, small_data):
    spark = session_with(
        {**LARGE_CLUSTER_CONF, "spark.sql.maxMetadataStringLength": "1000"}
    )
    leads_df = ParquetTables(spark, small_data)["leads"]
    scans, _ = count_scans_and_shuffles(
        compare_tables(leads_df.filter("leadid % 2 = 0"), leads_df)
    )
    assert scans == {"leads": 2}


def test_large_load_rewrites_table_with_single_scan(
    session_with, small_data, tmp_path, monkeypatch
):
    spark = session_with({"spark.sql.maxMetadataStringLength": "1000"})
    warehouse = Warehouse(
        spark, str(tmp_path), initial=ParquetTables(spark, small_data)["leads"]
    )
    scans_per_write = []
    original_publish = warehouse.table.publish

    def publish_spy(df):
        scans_per_write.append(count_scans_and_shuffles(df)[0])
        return original_publish(df)

    monkeypatch.setattr("leadflow.sinks.warehouse.MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(warehouse.table, "publish", publish_spy)
    warehouse.load(spark.sql("SELECT 'new@x.test' AS email"))
    assert scans_per_write == [{"leads": 1}]


def count_shuffled_fields(df):
    """Count the occurrences of each field name in each shuffle's schema, including nested fields."""

    def walk_plan(node):
        if node.nodeName() == "Exchange":
            yield Counter(re.findall(r'"name":"(\w+)"', node.schema().json()))
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    return list(walk_plan(df._jdf.queryExecution().executedPlan().initialPlan()))


def test_merge_shuffles_no_duplicate_sort_keys_or_unused_columns(
    session_with, small_data
):
    spark = session_with(LARGE_CLUSTER_CONF)
    shuffles = count_shuffled_fields(
        consolidate_leads(
            spark, None, build_first_profiles(ParquetTables(spark, small_data))
        )
    )

    for column in ("customerid", "addressline1"):
        assert max(field_counts[column] for field_counts in shuffles) == 1
    assert not any(
        field_counts["accountnumber"] or field_counts["addressline2"]
        for field_counts in shuffles
    )


def test_windowed_first_per_key_matches_aggregate_and_limits_before_shuffle(skewed):
    df = skewed.union(skewed)
    order_by = ["value", "position"]
    windowed_df = first_per_key(df, "key", order_by, by_window=True)

    assert "row_number(), 1, Partial" in get_executed_plan(windowed_df)
    assert to_row_multiset(windowed_df.toArrow()) == to_row_multiset(
        first_per_key(df, "key", order_by).toArrow()
    )
    assert first_per_key(df.limit(0), "key", order_by, by_window=True).isEmpty()
