"""DuckDB reference queries for the profile steps."""

from leadflow.plans.extract_sql import (
    ADDRESS_CHAIN,
    COMPLETENESS,
    CUSTOMER_ORDER_SUMMARY,
    CUSTOMER_PROFILE,
)

CUSTOMER_PERSON_JOIN = """
SELECT customerid, accountnumber, businessentityid, persontype, firstname, lastname
FROM erp_customers JOIN erp_persons ON businessentityid = personid"""

FULL_NAME = "SELECT businessentityid, concat(firstname, ' ', middlename, ' ', lastname) AS fullname FROM erp_persons"

CONTACT_POINTS_JOIN = f"SELECT DISTINCT customerid, emailaddress, phonenumber, phonetype FROM ({CUSTOMER_PROFILE})"

LOOKUP_JOIN = """
SELECT customerid, territoryid, name AS territory, countryregioncode
FROM erp_customers LEFT JOIN erp_lookups ON kind = 'territory' AND lookupid = territoryid"""

ADDRESS_CHAIN_JOIN = ADDRESS_CHAIN

ORDER_SUMMARY = """
SELECT customerid, min(orderdate) AS firstorderdate, max(orderdate) AS lastorderdate, count(*) AS totalorders
FROM erp_orders WHERE customerid IS NOT NULL GROUP BY customerid"""

CUSTOMER_ORDERS_JOIN = f"""
SELECT customerid, businessentityid, firstorderdate, lastorderdate, totalorders
FROM ({CUSTOMER_ORDER_SUMMARY}) JOIN erp_persons ON businessentityid = personid"""

COLLAPSE_PROFILE_ROWS = f"""
SELECT customerid, phonenumber, phonetype, addressline1, city, stateprovince, country, emailaddress, addressline2,
    postalcode
FROM ({CUSTOMER_PROFILE})"""

COMPLETENESS_COUNTS = (
    f"SELECT territory, {COMPLETENESS} FROM ({CUSTOMER_PROFILE}) GROUP BY territory"
)
