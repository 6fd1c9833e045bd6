-- Profiles one typo away from an unmatched contact, by trying every pair and position within a ZIP.
WITH contacts AS (
    SELECT *, lower(trim(first_name, ' ')) AS f, lower(trim(last_name, ' ')) AS l, trim(zip5, ' ') AS z
    FROM consumer_phones
    WHERE f <> '' AND l <> '' AND z NOT IN ('', '00000')
), profiles AS (
    SELECT person_id, lower(trim(first_name, ' ')) AS f, lower(trim(last_name, ' ')) AS l, trim(zip5, ' ') AS z
    FROM enrichment_reference
    WHERE f <> '' AND l <> '' AND z NOT IN ('', '00000')
), pairs AS (
    SELECT phone_id, person_id, if(c.f = p.f, 'last_name', 'first_name') AS differing_part,
        if(c.f = p.f, c.l, c.f) AS a, if(c.f = p.f, p.l, p.f) AS b
    FROM (FROM contacts ANTI JOIN profiles USING (f, l, z)) AS c
    JOIN profiles AS p ON c.z = p.z AND (c.f = p.f) <> (c.l = p.l)
), positions AS (
    SELECT *, unnest(range(1, length(a) + 2)) AS i FROM pairs
)
SELECT DISTINCT phone_id, person_id, differing_part
FROM positions
WHERE left(a, i - 1) = left(b, i - 1)
    AND (substr(a, i + 1) = substr(b, i + 1) OR substr(a, i + 1) = substr(b, i) OR substr(a, i) = substr(b, i + 1))
