"""Naive DuckDB reference queries for the matching jobs, intended for verification on small tables."""

from leadflow.functions.text_sql import phone_digits, filled, key, normalize_whitespace

FALLBACK_KEY_MATCHES = f"""
WITH found AS (
    SELECT seq, 1 AS place, 'email' AS rule, businessentityid
    FROM erp_emails JOIN erp_persons USING (businessentityid)
    JOIN crm_contacts ON {key("email")} = {key("emailaddress")}
    UNION SELECT seq, 2, 'phone', businessentityid
    FROM erp_phones JOIN erp_persons USING (businessentityid)
    JOIN crm_contacts ON {phone_digits("phone")} = {phone_digits("phonenumber")}
    UNION SELECT seq, 3, 'name_postal', businessentityid
    FROM erp_persons p JOIN erp_address_links USING (businessentityid) JOIN erp_addresses USING (addressid)
    JOIN crm_contacts c ON {key("c.firstname")} = {key("p.firstname")} AND {key("c.lastname")} = {key("p.lastname")}
        AND {key("mailingpostalcode")} = {key("postalcode")}),
sole AS (FROM found QUALIFY count(*) OVER (PARTITION BY seq, place) = 1)
SELECT seq, coalesce(arg_min(rule, place), if(seq IN (SELECT seq FROM found), 'ambiguous', 'none')) AS matched_by,
    arg_min(businessentityid, place) AS businessentityid
FROM crm_contacts LEFT JOIN sole USING (seq) GROUP BY seq"""

EMAIL_TYPO_MATCHES = f"""
WITH erp AS (SELECT DISTINCT {key("emailaddress")} AS e FROM erp_emails WHERE {filled("emailaddress")}),
crm AS (SELECT {key("email")} AS c FROM crm_contacts WHERE {filled("email")} EXCEPT FROM erp),
erp_places AS (SELECT e, unnest(range(1, length(e) + 1)) AS i FROM erp),
crm_places AS (SELECT c, unnest(range(1, length(c) + 1)) AS j FROM crm),
pairs AS (
    SELECT c, e, 'extra' AS edit FROM crm_places JOIN erp ON left(c, j - 1) || substr(c, j + 1) = e
    UNION SELECT c, e, 'missing' FROM crm JOIN erp_places ON left(e, i - 1) || substr(e, i + 1) = c
    UNION SELECT c, e, 'replaced' FROM crm_places JOIN erp_places
        ON left(c, j - 1) = left(e, i - 1) AND substr(c, j + 1) = substr(e, i + 1)
    UNION SELECT c, e, 'swapped' FROM crm_places JOIN erp
        ON left(c, j - 1) || substr(c, j + 1, 1) || substr(c, j, 1) || substr(c, j + 2) = e)
SELECT c AS crm_email, e AS erp_email, edit, count(*) OVER (PARTITION BY c) AS candidates FROM pairs"""

ALL_SIMILAR_LEADS = f"""
WITH texts AS (
    SELECT leadid, {normalize_whitespace("concat(fullname, ' ', address, ' ', city)")} AS text
    FROM leads WHERE {filled("fullname")} AND {filled("address")}),
grams AS (
    SELECT *, count(*) OVER (PARTITION BY leadid) AS size
    FROM (SELECT DISTINCT leadid, substr(text, unnest(range(1, length(text) - 1)), 3) AS gram FROM texts))
SELECT a.leadid AS leadid_a, b.leadid AS leadid_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams a JOIN grams b ON a.gram = b.gram AND a.leadid < b.leadid
GROUP BY a.leadid, b.leadid, a.size, b.size HAVING similarity >= 0.8"""
