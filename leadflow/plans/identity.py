"""Entity resolution: cluster records by person and accounts by buyer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators import graph, identity
from leadflow.operators.conform import union_by_name
from leadflow.operators.identity import IDENTIFIER_KEY, record_key_exprs
from leadflow.operators.joins import lookup_join
from leadflow.operators.orders import with_order_summary
from leadflow.operators.profile import PERSON_ID_COL
from leadflow.sinks.tables import StoredTable
from leadflow.sources.tables import ParquetTables
from leadflow.workspace import checkpoint, run_concurrently, resolve_output_folder


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster CRM and ERP records that are transitively connected by shared emails, phones or contact ids."""
    tables = ParquetTables(spark, data_dir)
    members = checkpoint(
        identity.cluster_members(tables, identity.build_identifier_index(tables))
    )
    cluster_sizes = members.groupBy("component").agg(F.expr("count(*) AS cluster_size"))
    return lookup_join(members, cluster_sizes, "component").selectExpr(
        *record_key_exprs("node"),
        *record_key_exprs("component", "cluster_"),
        "cluster_size",
    )


def identity_golden_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one golden record per identity and the mapping from source records to golden records."""
    tables = ParquetTables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    identifiers = checkpoint(identity.build_identifier_index(tables))
    members = StoredTable(spark, f"{folder}/record_map").publish(
        identity.cluster_members(tables, identifiers)
    )
    golden_records = identity.master_records(tables, identifiers, members)
    keyed_records = golden_records.selectExpr(
        *record_key_exprs("component", "cluster_"), "* EXCEPT (component)"
    )
    return StoredTable(spark, f"{folder}/master_records").publish(keyed_records)


def identity_cluster_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge a CRM batch into the stored identity clusters, and return the mapping from old to new clusters.

    If ``out_dir`` has no clusters yet, they are first bootstrapped from the stored contacts and the ERP.
    """
    tables = ParquetTables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    members = StoredTable(spark, f"{folder}/cluster_members", key=("node",))
    index = StoredTable(spark, f"{folder}/identifier_index", key=IDENTIFIER_KEY)

    def bootstrap_if_missing() -> None:
        if not (members.exists() and index.exists()):
            identifiers = checkpoint(identity.build_identifier_index(tables))
            run_concurrently(
                spark,
                lambda: members.publish(identity.cluster_members(tables, identifiers)),
                lambda: index.publish(identity.identifier_index(identifiers)),
            )

    _, incoming = run_concurrently(
        spark,
        bootstrap_if_missing,
        lambda: checkpoint(identity.extract_crm_nodes(tables["crm_responses"])),
    )
    update = identity.update_clusters(members.read(), index.read(), incoming)
    # Write members last: until they are committed, a retry reprocesses the whole batch.
    index.amend(update.identifiers)
    members.amend(update.members)

    merge_counts = update.merges.groupBy("component").agg(
        F.expr("count_if(NOT is_new) AS old_clusters"),
        F.expr("count_if(is_new) AS new_records"),
    )
    return lookup_join(
        update.merges.filter("NOT is_new"), merge_counts, "component"
    ).selectExpr(
        *record_key_exprs("node", "cluster_"),
        *record_key_exprs("component", "new_"),
        "old_clusters",
        "new_records",
    )


def opt_out_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record reachable from an opted-out contact, with its nearest opt-out and the hop count."""
    tables = ParquetTables(spark, data_dir)
    links = identity.filter_linking_identifiers(identity.build_identifier_index(tables))
    opt_outs = (
        tables["crm_contacts"]
        .filter("donotcall")
        .select(identity.record("crm", "seq"), F.expr("seq AS source"))
    )
    memberships = checkpoint(
        links.selectExpr("node", "struct(kind, value) AS group", "head")
    )
    reachable = graph.find_nearest_sources(memberships, opt_outs)
    return reachable.selectExpr(
        *record_key_exprs("node"), "hops", "source AS opt_out_seq"
    )


def account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts connected by shared persons, stores or addresses, and sum each group's orders."""
    tables = ParquetTables(spark, data_dir)
    customers = tables["erp_customers"]
    # A person's accounts are already connected, so address links need only one representative account.
    first_accounts = customers.groupBy(F.col("personid").alias(PERSON_ID_COL)).agg(
        F.expr("min(customerid) AS node")
    )
    account_addresses = lookup_join(
        tables["erp_address_links"].distinct(), first_accounts, PERSON_ID_COL, "inner"
    )
    links = union_by_name(
        customers.withColumnRenamed("customerid", "node").unpivot(
            "node", ["personid", "storeid"], "kind", "value"
        ),
        account_addresses.selectExpr(
            "node", "'addressid' AS kind", "addressid AS value"
        ),
    ).filter("value IS NOT NULL")
    edges = graph.build_star_edges(graph.with_group_heads(links, ["kind", "value"]))

    accounts = with_order_summary(customers, tables["erp_orders"]).selectExpr(
        "customerid AS node", "totalorders"
    )
    members = checkpoint(graph.label_nodes(accounts, edges))
    totals = members.groupBy("component").agg(
        F.expr("count(*) AS group_size"), F.expr("sum(totalorders) AS group_orders")
    )
    return lookup_join(members, totals, "component").selectExpr(
        "node AS customerid", "component AS group_id", "group_size", "group_orders"
    )
