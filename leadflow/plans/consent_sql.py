"""DuckDB reference queries for the consent jobs."""

from leadflow.functions.text_sql import LAST_MODIFIED_TIMESTAMP, filled, key

CONSENT_EVENTS = f"""
SELECT {key("email")} AS email, donotcall, {LAST_MODIFIED_TIMESTAMP} AS decided_at, seq
FROM crm_contacts WHERE donotcall IS NOT NULL AND {filled("email")}"""

LATEST_CONSENT = f"""
SELECT *, bool_or(donotcall) OVER (PARTITION BY email) AS ever_opted_out FROM ({CONSENT_EVENTS})
QUALIFY row_number() OVER (PARTITION BY email ORDER BY decided_at DESC NULLS LAST, seq DESC) = 1"""

CUSTOMER_EMAILS = f"""
SELECT DISTINCT customerid, personid, {key("emailaddress")} AS email
FROM erp_customers JOIN erp_emails ON businessentityid = personid WHERE {filled("emailaddress")}"""

OPT_OUT_LEAKS = f"""
SELECT email, customerid, opt_out_rows, other_crm_rows,
    EXISTS (FROM erp_phones WHERE businessentityid = personid AND {filled("phonenumber")}) AS has_phone,
    EXISTS (FROM leads l WHERE {key("l.email")} = c.email) AS in_leads
FROM (SELECT {key("email")} AS email, count(*) FILTER (donotcall) AS opt_out_rows,
          count(*) FILTER (donotcall IS NOT TRUE) AS other_crm_rows FROM crm_contacts GROUP BY 1) c
JOIN ({CUSTOMER_EMAILS}) USING (email)
WHERE opt_out_rows > 0 AND personid IN (SELECT businessentityid FROM erp_persons)"""

PURGE_OPTED_OUT_LEADS = f"""
SELECT * FROM leads l WHERE NOT EXISTS (FROM ({LATEST_CONSENT}) c WHERE donotcall AND c.email = {key("l.email")})"""

CONSENT_AT_ORDER_TIME = f"""
WITH choices AS (
    SELECT customerid, decided_at, arg_max(donotcall, seq) AS donotcall
    FROM ({CONSENT_EVENTS}) JOIN ({CUSTOMER_EMAILS}) USING (email) WHERE decided_at IS NOT NULL GROUP BY ALL)
SELECT date_trunc('month', orderdate)::DATE AS order_month,
    CASE WHEN donotcall THEN 'opted_out' WHEN NOT donotcall THEN 'contactable' ELSE 'unknown' END AS consent,
    count(*) AS totalorders, count(DISTINCT o.customerid) AS customers
FROM erp_orders o ASOF LEFT JOIN choices c ON c.customerid = o.customerid AND c.decided_at <= o.orderdate
WHERE orderdate IS NOT NULL GROUP BY 1, 2"""
