-- Contactable rows per industry division in the tables with industry codes.
WITH firms AS (
    SELECT 'business_contacts' AS table_name, sic_code FROM business_contacts WHERE dnc = ''
    UNION ALL SELECT 'seniority_contacts', sic_code FROM seniority_contacts
    UNION ALL SELECT 'fax_contacts', sic_code FROM fax_contacts WHERE is_valid = 1 AND dnf = 0
), banded AS (
    SELECT table_name, count(*) OVER (PARTITION BY table_name) AS total,
        CASE WHEN NOT regexp_full_match(sic_code, '[0-9]{4}') THEN 'unknown'
            WHEN sic_code BETWEEN '0100' AND '0999' THEN 'agriculture'
            WHEN sic_code BETWEEN '1000' AND '1499' THEN 'mining'
            WHEN sic_code BETWEEN '1500' AND '1799' THEN 'construction'
            WHEN sic_code BETWEEN '2000' AND '3999' THEN 'manufacturing'
            WHEN sic_code BETWEEN '4000' AND '4999' THEN 'transport_and_utilities'
            WHEN sic_code BETWEEN '5000' AND '5199' THEN 'wholesale'
            WHEN sic_code BETWEEN '5200' AND '5999' THEN 'retail'
            WHEN sic_code BETWEEN '6000' AND '6799' THEN 'finance'
            WHEN sic_code BETWEEN '7000' AND '8999' THEN 'services'
            WHEN sic_code BETWEEN '9100' AND '9799' THEN 'public_administration'
            ELSE 'unknown' END AS division
    FROM firms
)
SELECT table_name, division, count(*) AS contact_rows,
    ((20000 * count(*) + max(total)) // nullif(2 * max(total), 0)) / 100 AS share_pct
FROM banded
GROUP BY table_name, division
