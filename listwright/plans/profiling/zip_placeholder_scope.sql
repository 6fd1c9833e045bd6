-- Placeholder ZIPs per state, and whether the firm has one known ZIP or several.
WITH firms AS (
    SELECT domain, count(DISTINCT zip5) AS zips
    FROM business_contacts
    WHERE domain <> '' AND regexp_full_match(zip5, '[0-9]{5}') AND zip5 <> '00000'
    GROUP BY domain
)
SELECT coalesce(state, '') AS state, count(*) AS total_rows,
    count(*) FILTER (zip5 = '00000') AS zero_zip_rows,
    ((20000 * zero_zip_rows + total_rows) // nullif(2 * total_rows, 0)) / 100 AS zero_zip_pct,
    count(*) FILTER (zip5 = '00000' AND zips = 1) AS repairable_rows,
    count(*) FILTER (zip5 = '00000' AND zips > 1) AS ambiguous_rows
FROM seniority_contacts LEFT JOIN firms USING (domain)
GROUP BY 1
