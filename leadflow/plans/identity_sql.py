"""DuckDB reference queries for the identity jobs, using label propagation until convergence."""

from leadflow.functions.text_sql import phone_digits, render_for_each, key, strip
from leadflow.plans.extract_sql import CRM_RECORDS, CUSTOMER_ORDER_SUMMARY


def _connected_components_sql(nodes: str, links: str) -> str:
    """Return a recursive CTE that labels each ``node`` with the minimum node reachable via shared ``tie`` values."""
    return f"""
        labels(node, label) USING KEY (node) AS (
            SELECT node, node FROM {nodes}
            UNION ALL
            SELECT b.node, min(offer.label)
            FROM (SELECT tie, min(label) AS label FROM labels JOIN {links} USING (node) GROUP BY tie) offer
            JOIN {links} b USING (tie) JOIN recurring.labels known ON known.node = b.node
            WHERE offer.label < known.label GROUP BY b.node)"""


_CONTACT_IDENTIFIERS = f"unnest(['email:' || {key('email')}, 'phone:' || {phone_digits('phone')}, 'id:' || nullif(id, '')])"

_RECORDS = f"""
records AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY origin, recordid) AS node, *
    FROM (SELECT 'crm' AS origin, seq AS recordid, firstname, lastname, donotcall FROM crm_contacts
          UNION ALL SELECT 'erp', businessentityid, firstname, lastname, NULL FROM erp_persons)),
held AS MATERIALIZED (
    SELECT node, tie, count(*) OVER (PARTITION BY tie) > 25 AS is_placeholder
    FROM (SELECT 'crm' AS origin, seq AS recordid, {_CONTACT_IDENTIFIERS} AS tie FROM crm_contacts
          UNION SELECT 'erp', businessentityid, 'email:' || {key("emailaddress")} FROM erp_emails
          UNION SELECT 'erp', businessentityid, 'phone:' || {phone_digits("phonenumber")} FROM erp_phones)
    JOIN records USING (origin, recordid) WHERE tie IS NOT NULL),
links AS MATERIALIZED (SELECT node, tie FROM held WHERE NOT is_placeholder)"""

_CLUSTERS = (
    f"WITH RECURSIVE {_RECORDS}, {_connected_components_sql('records', 'links')}"
)

IDENTITY_CLUSTERS = f"""{_CLUSTERS}
SELECT r.origin, r.recordid, head.origin AS cluster_origin, head.recordid AS cluster_recordid,
    count(*) OVER (PARTITION BY label) AS cluster_size
FROM records r JOIN labels USING (node) JOIN records head ON head.node = label"""

IDENTITY_GOLDEN_RECORDS = f"""{_CLUSTERS},
votes AS (
    SELECT label, field, value, count(*) AS n
    FROM (SELECT node, left(tie, 5) AS field, substr(tie, 7) AS value FROM links
          UNION ALL SELECT node, 'firstname', {strip("firstname")} FROM records
          UNION ALL SELECT node, 'lastname', {strip("lastname")} FROM records)
    JOIN labels USING (node) WHERE value <> '' GROUP BY ALL),
clusters AS (
    SELECT label, count(*) FILTER (origin = 'crm') AS crm_records, count(*) FILTER (origin = 'erp') AS erp_records,
        bool_or(donotcall IS TRUE) AS opted_out
    FROM records JOIN labels USING (node) GROUP BY label)
SELECT origin AS cluster_origin, recordid AS cluster_recordid, crm_records, erp_records,
    {render_for_each("first(value ORDER BY n DESC, value) FILTER (field = '#') AS #",
          ("email", "phone", "firstname", "lastname"))},
    opted_out
FROM clusters JOIN records ON node = label LEFT JOIN votes USING (label)
GROUP BY origin, recordid, crm_records, erp_records, opted_out"""

IDENTITY_CLUSTER_UPDATE = f"""
WITH RECURSIVE {_RECORDS},
pulled AS MATERIALIZED (SELECT (SELECT count(*) FROM records) + row_number() OVER () AS node, * FROM ({CRM_RECORDS})),
all_nodes AS (SELECT node FROM records UNION ALL SELECT node FROM pulled),
all_links AS MATERIALIZED (
    FROM links UNION ALL
    FROM (SELECT node, {_CONTACT_IDENTIFIERS} AS tie FROM pulled)
    WHERE tie NOT IN (SELECT tie FROM held WHERE is_placeholder)),
{_connected_components_sql("all_nodes", "all_links")}
SELECT cluster_origin, cluster_recordid, head.origin AS new_origin, head.recordid AS new_recordid,
    count(*) OVER (PARTITION BY label) AS old_clusters, coalesce(arrivals, 0) AS new_records
FROM (SELECT DISTINCT cluster_origin, cluster_recordid FROM ({IDENTITY_CLUSTERS}))
JOIN records r ON r.origin = cluster_origin AND r.recordid = cluster_recordid
JOIN labels USING (node) JOIN records head ON head.node = label
LEFT JOIN (SELECT label, count(*) AS arrivals FROM pulled JOIN labels USING (node) GROUP BY label) USING (label)"""

OPT_OUT_REACH = f"""
WITH RECURSIVE {_RECORDS},
reached(node, hops, opt_out_seq) USING KEY (node) AS (
    SELECT node, 0, recordid FROM records WHERE donotcall
    UNION ALL
    SELECT b.node, min(hops) + 1, min(opt_out_seq) FROM reached JOIN links a USING (node) JOIN links b USING (tie)
    WHERE b.node NOT IN (SELECT node FROM recurring.reached) GROUP BY b.node)
SELECT origin, recordid, hops, opt_out_seq FROM reached JOIN records USING (node)"""

ACCOUNT_GROUPS = f"""
WITH RECURSIVE accounts AS (SELECT customerid AS node, * FROM ({CUSTOMER_ORDER_SUMMARY})),
links AS MATERIALIZED (
    SELECT node, unnest(['person:' || personid, 'store:' || storeid]) AS tie FROM accounts
    UNION SELECT node, 'address:' || addressid FROM accounts JOIN erp_address_links ON businessentityid = personid),
{_connected_components_sql("accounts", "links")}
SELECT customerid, label AS group_id, count(*) OVER same AS group_size,
    (sum(totalorders) OVER same)::BIGINT AS group_orders
FROM accounts JOIN labels USING (node) WINDOW same AS (PARTITION BY label)"""
