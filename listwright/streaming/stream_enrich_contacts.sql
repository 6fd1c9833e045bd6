-- Each sign-up with its least profile, once all have arrived.
WITH contacts AS (
    SELECT *, lower(trim(first_name, ' ')) AS f, lower(trim(last_name, ' ')) AS l, trim(zip5, ' ') AS z
    FROM consumer_emails
), profiles AS (
    SELECT *, lower(trim(first_name, ' ')) AS f, lower(trim(last_name, ' ')) AS l, trim(zip5, ' ') AS z
    FROM enrichment_reference
    WHERE f <> '' AND l <> '' AND z NOT IN ('', '00000')
), best AS (
    FROM profiles
    QUALIFY row_number() OVER (
        PARTITION BY f, l, z
        ORDER BY person_id, net_worth_segment NULLS FIRST, credit_rating NULLS FIRST, home_owner_flag NULLS FIRST
    ) = 1
)
SELECT record_id, loaded_at, person_id, net_worth_segment, credit_rating, home_owner_flag
FROM contacts LEFT JOIN best USING (f, l, z)
