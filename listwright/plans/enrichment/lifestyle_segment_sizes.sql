-- Postal rows whose profile has each lifestyle interest.
WITH contacts AS (
    SELECT *, lower(trim(first_name, ' ')) AS f, lower(trim(last_name, ' ')) AS l, trim(zip5, ' ') AS z
    FROM postal_consumers
), profiles AS (
    SELECT *, lower(trim(first_name, ' ')) AS f, lower(trim(last_name, ' ')) AS l, trim(zip5, ' ') AS z
    FROM enrichment_reference
    WHERE f <> '' AND l <> '' AND z NOT IN ('', '00000')
), listed AS (
    SELECT column_name AS interest FROM (DESCRIBE enrichment_reference) WHERE column_name LIKE 'interest%'
), interests AS (
    SELECT DISTINCT f, l, z, interest
    FROM profiles UNPIVOT (flag FOR interest IN (COLUMNS('^interest_')))
    WHERE flag = 'Y'
), audiences AS (
    SELECT interest, count(postal_id) AS contact_rows,
        count(*) FILTER (email_address <> '' AND donotcall = 'False' AND dnc = '') AS marketable_rows,
        (SELECT count(*) FROM contacts SEMI JOIN profiles USING (f, l, z)) AS matched
    FROM listed LEFT JOIN (interests JOIN contacts USING (f, l, z)) USING (interest)
    GROUP BY interest
)
SELECT * EXCLUDE (matched), ((20000 * contact_rows + matched) // nullif(2 * matched, 0)) / 100 AS share_pct
FROM audiences
