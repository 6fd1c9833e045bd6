-- The share of phone contacts with a profile, by joined rows and by contacts.
WITH contacts AS (
    SELECT row_number() OVER () AS n,
        lower(trim(first_name, ' ')) AS f, lower(trim(last_name, ' ')) AS l, trim(zip5, ' ') AS z
    FROM consumer_phones
), profiles AS (
    SELECT person_id, lower(trim(first_name, ' ')) AS f, lower(trim(last_name, ' ')) AS l, trim(zip5, ' ') AS z
    FROM enrichment_reference
    WHERE f <> '' AND l <> '' AND z NOT IN ('', '00000')
)
SELECT count(*) AS total_records, count(person_id) AS matched_records,
    ((20000 * matched_records + total_records) // nullif(2 * total_records, 0)) / 100 AS match_rate_pct,
    count(DISTINCT n) AS contact_rows, count(DISTINCT n) FILTER (person_id IS NOT NULL) AS matched_contacts,
    ((20000 * matched_contacts + contact_rows) // nullif(2 * contact_rows, 0)) / 100 AS contact_rate_pct
FROM contacts LEFT JOIN profiles USING (f, l, z)
