"""DuckDB reference queries for the extract jobs."""

from leadflow.functions.text_sql import clean, filled

USABLE_BODY = (
    "CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END"
)

CRM_RECORDS = f"""
WITH arrays AS (
    SELECT responseno, CASE WHEN {USABLE_BODY} THEN json_extract(body, '$.records[*]') END AS records
    FROM crm_responses WHERE statuscode = 200),
elements AS (SELECT responseno, generate_subscripts(records, 1) - 1 AS place, unnest(records) AS r FROM arrays)
SELECT responseno, place::INT AS recordno, r->>'Id' AS id, r->>'FirstName' AS firstname,
    r->>'LastName' AS lastname, r->>'Name' AS name, coalesce(r->>'Email', r->>'EmailAddress') AS email,
    r->>'Phone' AS phone, r->>'MailingStreet' AS mailingstreet, r->>'MailingCity' AS mailingcity,
    r->>'MailingState' AS mailingstate, r->>'MailingPostalCode' AS mailingpostalcode,
    r->>'MailingCountry' AS mailingcountry, r->>'Title' AS title, (r->>'DoNotCall')::BOOLEAN AS donotcall,
    r->>'LastModifiedDate' AS lastmodifieddate
FROM elements"""

CRM_EXTRACT = (
    f"SELECT *, true AS issalesforce FROM ({CRM_RECORDS}) WHERE donotcall IS NOT TRUE"
)

ADDRESS_CHAIN = """
SELECT l.businessentityid, a.addressid, addressline1, city, s.name AS stateprovince,
    (SELECT arg_min(c.name, c.lookupid) FROM erp_lookups c
     WHERE c.kind = 'country' AND c.countryregioncode = s.countryregioncode) AS country,
    addressline2, postalcode
FROM erp_address_links l
LEFT JOIN erp_addresses a ON a.addressid = l.addressid
LEFT JOIN erp_lookups s ON s.kind = 'state' AND s.lookupid = a.stateprovinceid"""

CUSTOMER_PROFILE = f"""
SELECT c.customerid, accountnumber, storeid, p.businessentityid, persontype, title, firstname, middlename,
    lastname, concat(firstname, ' ', middlename, ' ', lastname) AS fullname, emailaddress, phonenumber,
    y.name AS phonetype, addressline1, first(addressline2 ORDER BY addressid NULLS LAST) AS addressline2, city,
    first(postalcode ORDER BY addressid NULLS LAST) AS postalcode, stateprovince, country, territoryid,
    t.name AS territory, t.countryregioncode, max(orderdate) AS lastorderdate, min(orderdate) AS firstorderdate,
    count(salesorderid) AS totalorders, p.modifieddate, c.modifieddate AS customermodifieddate,
    true AS issaleslt, 'ERP' AS source, '2025-01-01 00:00:00' AS extracteddate
FROM erp_customers c
JOIN erp_persons p ON p.businessentityid = c.personid
LEFT JOIN erp_emails e ON e.businessentityid = c.personid
LEFT JOIN erp_phones h ON h.businessentityid = c.personid
LEFT JOIN erp_lookups y ON y.kind = 'phonetype' AND y.lookupid = h.phonenumbertypeid
LEFT JOIN ({ADDRESS_CHAIN}) a ON a.businessentityid = c.personid
LEFT JOIN erp_lookups t ON t.kind = 'territory' AND t.lookupid = c.territoryid
LEFT JOIN erp_orders o ON o.customerid = c.customerid
GROUP BY ALL"""

COMPLETENESS = """count(*) AS total_records, count(emailaddress) AS with_email, count(phonenumber) AS with_phone,
    count(addressline1) AS with_address"""

PROFILE_COMPLETENESS = f"SELECT {COMPLETENESS} FROM ({CUSTOMER_PROFILE})"

CUSTOMER_ORDER_SUMMARY = """
SELECT customerid, personid, storeid, min(orderdate) AS firstorderdate, max(orderdate) AS lastorderdate,
    count(salesorderid) AS totalorders
FROM erp_customers LEFT JOIN erp_orders USING (customerid) GROUP BY ALL"""

CUSTOMER_CONTACT_POINTS = f"""
SELECT customerid, p.businessentityid,
    (SELECT coalesce(list_sort(list(DISTINCT {clean("emailaddress")})), []) FROM erp_emails e
     WHERE e.businessentityid = personid AND {filled("emailaddress")}) AS emails,
    (SELECT coalesce(list_sort(list(DISTINCT phonenumber)), []) FROM erp_phones h
     WHERE h.businessentityid = personid AND {filled("phonenumber")}) AS phones,
    (SELECT coalesce(list_sort(list(DISTINCT concat(addressline1, '|', city, '|', postalcode))), [])
     FROM erp_address_links l JOIN erp_addresses USING (addressid)
     WHERE l.businessentityid = personid AND {filled("addressline1")}) AS addresses
FROM erp_customers JOIN erp_persons p ON p.businessentityid = personid"""
