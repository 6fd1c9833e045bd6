-- Per list: match rates, best and worst states and projected profiles.
WITH listed AS (
    SELECT unnest(['consumer_phones', 'consumer_emails_supp', 'postal_consumers']) AS table_name
), lists AS (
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
), joined AS (
    FROM contacts LEFT JOIN profiles USING (f, l, z)
), pooled AS (
    SELECT table_name, count(*) AS total, count(person_id) AS matched FROM joined GROUP BY table_name
), sizes AS (
    SELECT table_name, count(*) AS table_rows FROM lists GROUP BY table_name
), states AS (
    SELECT table_name, state, 100 * count(person_id) / count(*) AS rate
    FROM joined
    WHERE regexp_full_match(state, '[A-Z]{2}')
    GROUP BY table_name, state
), extremes AS (
    SELECT table_name, avg(rate) AS mean_state_rate_pct,
        array_to_string(list(state ORDER BY rate DESC, state)[1:3], ',') AS best_states,
        array_to_string(list(state ORDER BY rate, state)[1:3], ',') AS worst_states
    FROM states
    GROUP BY table_name
)
SELECT table_name, 100 * matched / total AS pooled_rate_pct, mean_state_rate_pct, best_states, worst_states,
    (2 * table_rows * matched + total) // (2 * total) AS projected_profiles
FROM listed LEFT JOIN pooled USING (table_name) LEFT JOIN sizes USING (table_name) LEFT JOIN extremes USING (table_name)
