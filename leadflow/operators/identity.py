"""Identity resolution: cluster records that are transitively connected by shared identifiers.

Each record is identified by a ``node`` struct of origin, record id and, for a record in a CRM response, its
position in that response. Origins sort as ``crm``, ``erp``, ``pull``, and a cluster's id is its minimum node.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import match_key, null_if_empty, phone_key, strip
from leadflow.operators.conform import union_by_name
from leadflow.operators.dedup import count_keys, top_n_per_group
from leadflow.operators.graph import label_nodes, build_star_edges
from leadflow.operators.joins import lookup_join
from leadflow.operators.profile import PERSON_ID_COL
from leadflow.sources.crm import extract_response_records
from leadflow.sources.tables import Tables
from leadflow.workspace import checkpoint

# Identifiers shared by more records than this are treated as placeholders or switchboard numbers and not matched on.
MAX_RECORDS_PER_IDENTIFIER = 25
IDENTIFIER_KEY = ("kind", "value")
VOTED_FIELDS = ("email", "phone", "firstname", "lastname")


class ClusterUpdate(NamedTuple):
    """Incremental changes to the stored identity clusters from one CRM pull.

    Attributes:
        merges: Every existing cluster and new record as a ``node``, with its ``component`` and ``is_new``.
        members: New or reassigned records, with their ``component``.
        identifiers: Previously unseen identifiers, as rows of the identifier index.
    """

    merges: DataFrame
    members: DataFrame
    identifiers: DataFrame


def record(origin: str, record_id_sql: str, record_number_sql: str = "0") -> Column:
    return F.expr(
        f"struct('{origin}' AS origin, {record_id_sql} AS recordid, {record_number_sql} AS recordno) AS node"
    )


def record_key_exprs(struct_col: str, prefix: str = "") -> list[str]:
    """Return SQL expressions that flatten a record struct into origin and record id columns."""
    return [
        f"{struct_col}.{field} AS {prefix}{field}" for field in ("origin", "recordid")
    ]


def records(tables: Tables) -> DataFrame:
    """Return all CRM contacts and ERP persons with their names and opt-out flag."""
    return union_by_name(
        tables["crm_contacts"].select(
            record("crm", "seq"), "firstname", "lastname", "donotcall"
        ),
        tables["erp_persons"].select(
            record("erp", PERSON_ID_COL), "firstname", "lastname"
        ),
    )


def extract_contact_identifiers(contacts: DataFrame) -> DataFrame:
    """Unpivot each contact's email, phone and id into ``kind`` and ``value`` rows. Requires a ``node`` column."""
    normalized = contacts.select(
        "node",
        match_key("email").alias("email"),
        phone_key("phone").alias("phone"),
        null_if_empty("id").alias("id"),
    )
    return normalized.unpivot("node", None, *IDENTIFIER_KEY).filter("value IS NOT NULL")


def with_identifier_stats(identifiers: DataFrame) -> DataFrame:
    """Add each identifier's minimum node (``head``) and record count (``holders``).

    Expects distinct rows of ``node``, ``kind`` and ``value``. At most ``MAX_RECORDS_PER_IDENTIFIER + 1`` rows
    are kept per identifier, which is enough to detect a placeholder and lets tasks drop the rest before the shuffle.
    """
    window_sql = "OVER (PARTITION BY value, kind)"
    return top_n_per_group(
        identifiers,
        ["value", "kind"],
        ["node"],
        MAX_RECORDS_PER_IDENTIFIER + 1,
        "place",
    ).selectExpr(
        "node",
        *IDENTIFIER_KEY,
        f"min(node) {window_sql} AS head",
        f"count(*) {window_sql} AS holders",
    )


def build_identifier_index(tables: Tables) -> DataFrame:
    """Return the identifiers of all CRM and ERP records, with the columns added by ``with_identifier_stats``."""
    erp_identifiers = union_by_name(
        tables["erp_emails"].select(
            PERSON_ID_COL,
            F.lit("email").alias("kind"),
            match_key("emailaddress").alias("value"),
        ),
        tables["erp_phones"].select(
            PERSON_ID_COL,
            F.lit("phone").alias("kind"),
            phone_key("phonenumber").alias("value"),
        ),
    )
    valid = (
        erp_identifiers.filter("value IS NOT NULL")
        .distinct()
        .join(tables["erp_persons"], PERSON_ID_COL, "left_semi")
    )
    identifiers = union_by_name(
        extract_contact_identifiers(
            tables["crm_contacts"].select(record("crm", "seq"), "*")
        ),
        valid.select(record("erp", PERSON_ID_COL), *IDENTIFIER_KEY),
    )
    return with_identifier_stats(identifiers)


def filter_linking_identifiers(identifiers: DataFrame) -> DataFrame:
    """Filter the output of ``build_identifier_index`` to shared identifiers that are not placeholders."""
    return identifiers.filter(f"holders BETWEEN 2 AND {MAX_RECORDS_PER_IDENTIFIER}")


def cluster_members(tables: Tables, identifiers: DataFrame) -> DataFrame:
    """Label every record with its connected ``component``."""
    return label_nodes(
        records(tables).select("node"),
        build_star_edges(filter_linking_identifiers(identifiers)),
    )


def identifier_index(identifiers: DataFrame) -> DataFrame:
    """Return one row per identifier with its minimum node as ``anchor``, or a null anchor for a placeholder."""
    return identifiers.filter("node = head").selectExpr(
        *IDENTIFIER_KEY,
        f"IF(holders <= {MAX_RECORDS_PER_IDENTIFIER}, head, NULL) AS anchor",
    )


def master_records(
    tables: Tables, identifiers: DataFrame, members: DataFrame
) -> DataFrame:
    """Build one master record per ``component`` with record counts, most frequent values and any opt-out."""
    record_attributes = records(tables).select(
        "node",
        F.col("node.origin"),
        null_if_empty(strip("firstname")).alias("firstname"),
        null_if_empty(strip("lastname")).alias("lastname"),
        F.expr("IF(donotcall, 'true', NULL) AS donotcall"),
    )
    attributes = union_by_name(
        record_attributes.unpivot("node", None, *IDENTIFIER_KEY).filter(
            "value IS NOT NULL"
        ),
        identifiers.filter(
            f"kind != 'id' AND holders <= {MAX_RECORDS_PER_IDENTIFIER}"
        ).select("node", *IDENTIFIER_KEY),
    )
    value_counts = count_keys(
        lookup_join(attributes, members, "node", "inner"),
        ["component", *IDENTIFIER_KEY],
    )
    return value_counts.groupBy("component").agg(
        *(
            F.expr(
                f"sum(IF(kind = 'origin' AND value = '{origin}', occurrences, 0)) AS {origin}_records"
            )
            for origin in ("crm", "erp")
        ),
        *(
            F.expr(
                f"min_by(value, IF(kind = '{field}', struct(-occurrences, value), NULL)) AS {field}"
            )
            for field in VOTED_FIELDS
        ),
        F.expr("bool_or(kind = 'donotcall') AS opted_out"),
    )


def extract_crm_nodes(responses: DataFrame) -> DataFrame:
    """Extract each record of a CRM pull as a ``node`` with its identifier columns."""
    crm_records = extract_response_records(responses, ("Id", "Email", "Phone"))
    return crm_records.select(
        record("pull", "responseno", "recordno"), "id", "email", "phone"
    )


def update_clusters(
    members: DataFrame, index: DataFrame, incoming: DataFrame
) -> ClusterUpdate:
    """Incrementally merge records from ``extract_crm_nodes`` into the stored identity clusters.

    Each existing cluster is contracted to a single node, so the graph size is bounded by the incoming batch.
    Known placeholders stay excluded; all other identifiers link records regardless of how many now share them.
    Records that are already members have no effect. ``incoming`` is read several times.
    """
    new_records = incoming.join(members, "node", "left_anti")
    identifiers = extract_contact_identifiers(incoming)
    anchors = checkpoint(
        identifiers.groupBy(*IDENTIFIER_KEY)
        .agg(F.expr("min(node) AS first_holder"))
        .join(index.withColumn("known", F.lit(True)), list(IDENTIFIER_KEY), "left")
        .filter("known IS NULL OR anchor IS NOT NULL")
        .withColumn("anchor", F.coalesce("anchor", "first_holder"))
        .join(members.withColumnRenamed("node", "anchor"), "anchor", "left")
        .selectExpr(*IDENTIFIER_KEY, "known", "coalesce(component, anchor) AS head")
    )
    nodes = union_by_name(
        members.filter("node = component").selectExpr("node", "false AS is_new"),
        new_records.selectExpr("node", "true AS is_new"),
    )
    merges = checkpoint(
        label_nodes(
            nodes,
            build_star_edges(
                lookup_join(identifiers, anchors, IDENTIFIER_KEY, "inner")
            ),
        )
    )

    component_map = merges.filter("NOT is_new AND node != component").selectExpr(
        "node AS component", "component AS heir"
    )
    reassigned = lookup_join(members, component_map, "component", "inner").selectExpr(
        "node", "heir AS component"
    )
    return ClusterUpdate(
        merges=merges,
        members=union_by_name(reassigned, merges.filter("is_new").drop("is_new")),
        identifiers=anchors.filter("known IS NULL").selectExpr(
            *IDENTIFIER_KEY, "head AS anchor"
        ),
    )
