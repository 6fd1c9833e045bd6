-- Each repeated id as a copy, an update or a collision of people.
WITH records AS (
    SELECT 'consumer_emails' AS table_name, * FROM consumer_emails
    UNION ALL BY NAME SELECT 'consumer_emails_supp' AS table_name, * FROM consumer_emails_supp
), named AS (
    SELECT *, lower(trim(first_name, ' ')) AS f, lower(trim(last_name, ' ')) AS l FROM records
)
SELECT table_name, record_id, count(*) AS occurrences, count(DISTINCT named) AS distinct_rows,
    count(DISTINCT [f, l]) FILTER (f <> '' AND l <> '') AS distinct_names,
    CASE WHEN distinct_rows = 1 THEN 'copy' WHEN distinct_names > 1 THEN 'collision' ELSE 'update' END AS kind,
    count(DISTINCT dnc IS NOT DISTINCT FROM '') = 2 AS dnc_conflict
FROM named
GROUP BY table_name, record_id
HAVING count(*) > 1
