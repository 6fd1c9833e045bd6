-- Placeholder ZIPs replaced by the firm's only ZIP in the profile's state, or cleared.
WITH firms AS (
    SELECT domain, state, count(DISTINCT zip5) AS zips, min(zip5) AS firm_zip
    FROM business_contacts
    WHERE domain <> '' AND regexp_full_match(state, '[A-Z]{2}') AND regexp_full_match(zip5, '[0-9]{5}')
        AND zip5 <> '00000'
    GROUP BY domain, state
)
SELECT profile_id, domain, state,
    CASE WHEN s.zip5 IS DISTINCT FROM '00000' THEN s.zip5 WHEN zips = 1 THEN firm_zip ELSE '' END AS zip5,
    CASE WHEN s.zip5 IS DISTINCT FROM '00000' THEN 'kept' WHEN zips = 1 THEN 'repaired' ELSE 'cleared' END AS status
FROM seniority_contacts AS s LEFT JOIN firms USING (domain, state)
