"""DuckDB reference queries for the campaign lists and metrics."""

from leadflow.functions.text_sql import (
    SOURCE_RANK,
    phone_digits,
    render_for_each,
    key,
    normalize_whitespace,
)
from leadflow.plans.consent_sql import CUSTOMER_EMAILS
from leadflow.plans.extract_sql import CUSTOMER_ORDER_SUMMARY

LEAD_ORDER_ACTIVITY = f"""
SELECT leadid, l.email, source, count(DISTINCT c.customerid) AS accounts, count(salesorderid) AS totalorders,
    count(*) FILTER (year(orderdate) = 2024) AS orders_2024, min(orderdate) AS firstorderdate,
    max(orderdate) AS lastorderdate
FROM leads l LEFT JOIN ({CUSTOMER_EMAILS}) c ON c.email = {key("l.email")}
LEFT JOIN erp_orders o ON o.customerid = c.customerid GROUP BY ALL"""

_REACH = f"""
SELECT customerid, bool_or(email IS NOT NULL) AS has_email,
    bool_or(email IN (SELECT {key("c.email")} FROM crm_contacts c)) IS TRUE AS known,
    bool_or(email IN (SELECT {key("c.email")} FROM crm_contacts c WHERE donotcall)) IS TRUE AS refused
FROM erp_customers LEFT JOIN ({CUSTOMER_EMAILS}) USING (customerid) GROUP BY customerid"""

TERRITORY_REACH_ROLLUP = f"""
SELECT CASE grouping(countryregioncode, name) WHEN 0 THEN 'territory' WHEN 1 THEN 'country' ELSE 'total' END AS level,
    countryregioncode, name AS territory, count(*) AS customers, count(*) FILTER (has_email) AS with_email,
    count(*) FILTER (known) AS in_crm, count(*) FILTER (refused) AS opted_out,
    coalesce(sum(totalorders), 0)::BIGINT AS totalorders
FROM erp_customers JOIN ({_REACH}) USING (customerid) JOIN ({CUSTOMER_ORDER_SUMMARY}) USING (customerid)
LEFT JOIN erp_lookups ON kind = 'territory' AND lookupid = territoryid
GROUP BY ROLLUP (countryregioncode, name)"""


def order_metrics_sql(cutoff: str) -> str:
    return f"""
        SELECT customerid, count(*) AS frequency, (DATE '{cutoff}' - max(orderdate)::DATE)::INT AS recency_days,
            (DATE '{cutoff}' - min(orderdate)::DATE)::INT AS tenure_days
        FROM erp_orders JOIN erp_customers USING (customerid) WHERE orderdate < DATE '{cutoff}' GROUP BY customerid"""


RECENCY_FREQUENCY_SCORES = f"""
SELECT customerid, recency_days, frequency,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS frequency_score
FROM ({order_metrics_sql("2025-01-01")})"""

WIN_BACK_CALL_LIST = f"""
SELECT territoryid,
    (row_number() OVER (PARTITION BY territoryid
                        ORDER BY totalorders DESC, lastorderdate DESC, customerid))::INT AS place,
    customerid, firstname, lastname, phonenumber, totalorders, lastorderdate
FROM erp_customers c JOIN ({_REACH}) USING (customerid) JOIN ({CUSTOMER_ORDER_SUMMARY}) USING (customerid)
JOIN erp_persons ON businessentityid = c.personid
JOIN (SELECT businessentityid, min(phonenumber) AS phonenumber FROM erp_phones
      WHERE {phone_digits("phonenumber")} IS NOT NULL GROUP BY 1) USING (businessentityid)
WHERE lastorderdate < DATE '2024-01-01' AND NOT refused QUALIFY place <= 100"""

COHORT_RETENTION = f"""
WITH orders AS (
    SELECT customerid, known AS in_crm, orderdate,
        date_trunc('month', min(orderdate) OVER (PARTITION BY customerid))::DATE AS cohort
    FROM erp_orders JOIN ({_REACH}) USING (customerid) WHERE orderdate IS NOT NULL),
sizes AS (SELECT cohort, in_crm, count(DISTINCT customerid) AS cohort_size FROM orders GROUP BY ALL)
SELECT cohort, in_crm, date_diff('month', cohort, orderdate)::INT AS months_since,
    count(DISTINCT customerid) AS active_customers, cohort_size, count(DISTINCT customerid) / cohort_size AS retention
FROM orders JOIN sizes USING (cohort, in_crm) GROUP BY cohort, in_crm, months_since, cohort_size"""

HOUSEHOLD_MAILING_LIST = f"""
SELECT address, postalcode, country, count(*) OVER household AS members, leadid, email, fullname, city
FROM (SELECT * REPLACE ({render_for_each(normalize_whitespace("#") + " AS #", ("address", "postalcode", "country"))}) FROM leads)
WHERE address <> '' AND postalcode <> ''
WINDOW household AS (PARTITION BY address, postalcode, country)
QUALIFY row_number() OVER (household ORDER BY {SOURCE_RANK}, leadid) = 1"""
