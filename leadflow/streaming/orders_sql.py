"""DuckDB SQL for the expected output of the order streams after all input is processed."""

from leadflow.functions.text_sql import LAST_MODIFIED_TIMESTAMP, key

STREAM_ORDER_SUMMARY = """
SELECT customerid, count(*) AS totalorders, min(orderdate) AS firstorderdate, max(orderdate) AS lastorderdate,
    max(salesorderid) AS last_salesorderid
FROM erp_orders WHERE customerid IS NOT NULL GROUP BY customerid"""

STREAM_DAILY_TERRITORY_ORDERS = """
SELECT orderdate::DATE AS order_day, name AS territory, count(*) AS totalorders, count(DISTINCT customerid) AS customers
FROM erp_orders LEFT JOIN erp_customers USING (customerid)
LEFT JOIN erp_lookups ON kind = 'territory' AND lookupid = territoryid
WHERE orderdate IS NOT NULL GROUP BY 1, 2"""

STREAM_ORDERS_AFTER_CONTACT = f"""
SELECT seq, salesorderid, email, customerid, contacted_at, orderdate
FROM (SELECT seq, {key("email")} AS email, {LAST_MODIFIED_TIMESTAMP} AS contacted_at FROM crm_contacts WHERE donotcall IS NOT TRUE)
JOIN (SELECT {key("emailaddress")} AS email, min(businessentityid) AS personid FROM erp_emails
      GROUP BY 1 HAVING count(DISTINCT businessentityid) = 1) USING (email)
JOIN erp_customers USING (personid) JOIN erp_orders USING (customerid)
WHERE orderdate >= contacted_at AND orderdate < contacted_at + INTERVAL 168 HOURS"""
