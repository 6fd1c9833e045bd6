-- Phone contacts per state by why they do or do not find a profile.
WITH contacts AS (
    SELECT *, lower(trim(first_name, ' ')) AS f, lower(trim(last_name, ' ')) AS l, trim(zip5, ' ') AS z
    FROM consumer_phones
), profiles AS (
    SELECT person_id, lower(trim(first_name, ' ')) AS f, lower(trim(last_name, ' ')) AS l, trim(zip5, ' ') AS z
    FROM enrichment_reference
    WHERE f <> '' AND l <> '' AND z NOT IN ('', '00000')
), judged AS (
    SELECT coalesce(state, '') AS state,
        CASE WHEN NOT coalesce(f <> '' AND l <> '' AND z NOT IN ('', '00000'), false) THEN 'incomplete'
            WHEN [f, l, z] IN (SELECT [f, l, z] FROM profiles) THEN 'matched'
            WHEN [f, l] IN (SELECT [f, l] FROM profiles) THEN 'other_zip'
            WHEN z NOT IN (SELECT z FROM profiles) THEN 'zip_not_covered'
            ELSE 'name_not_found' END AS reason
    FROM contacts
)
SELECT *, count(*) AS contact_rows FROM judged GROUP BY ALL
