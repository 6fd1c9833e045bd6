-- Defects per column of the main email list, and the remedy they call for.
WITH counted AS (
    SELECT
        count(*) FILTER (regexp_full_match(state, '[0-9]+')) AS state,
        count(*) FILTER (regexp_full_match(first_name, '[0-9]+')) AS first_name,
        count(*) FILTER (regexp_full_match(last_name, '[0-9]+')) AS last_name,
        count(*) FILTER (lower(city) = 'city') AS city,
        count(*) FILTER (lower(address) = 'address') AS address,
        count(*) FILTER (lower(county) = 'county') AS county,
        count(*) FILTER (date_of_birth = DATE '1970-01-01') AS date_of_birth,
        count(*) FILTER (registration_date > DATE '2026-06-01') AS registration_date,
        count(*) FILTER (NOT regexp_full_match(phone_number, '|[0-9]{10}')) AS phone_number
    FROM consumer_emails
), defects AS (
    FROM counted UNPIVOT (found FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, column_name IN ('state', 'city', 'date_of_birth') AS in_sort_key, coalesce(found, 0) AS defect_rows,
    CASE WHEN defect_rows = 0 THEN 'none' WHEN in_sort_key THEN 'rebuild' ELSE 'update' END AS remedy
FROM (DESCRIBE consumer_emails) LEFT JOIN defects USING (column_name)
