-- Each list's states, ranked by match rate.
WITH lists AS (
    SELECT 'consumer_phones' AS table_name, first_name, last_name, zip5, state FROM consumer_phones
    UNION ALL SELECT 'consumer_emails_supp', first_name, last_name, zip5, state FROM consumer_emails_supp
    UNION ALL SELECT 'postal_consumers', first_name, last_name, zip5, state FROM postal_consumers
), contacts AS (
    SELECT *, lower(trim(first_name, ' ')) AS f, lower(trim(last_name, ' ')) AS l, trim(zip5, ' ') AS z
    FROM lists
), profiles AS (
    SELECT person_id, lower(trim(first_name, ' ')) AS f, lower(trim(last_name, ' ')) AS l, trim(zip5, ' ') AS z
    FROM enrichment_reference
    WHERE f <> '' AND l <> '' AND z NOT IN ('', '00000')
), rates AS (
    SELECT table_name, coalesce(state, '') AS state, count(*) AS total_records, count(person_id) AS matched_records,
        ((20000 * matched_records + total_records) // nullif(2 * total_records, 0)) / 100 AS match_rate_pct
    FROM contacts LEFT JOIN profiles USING (f, l, z)
    GROUP BY 1, 2
)
SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY match_rate_pct DESC, state)::INTEGER AS state_rank
FROM rates
