-- Each supplemental sign-up with its least profile by identity or, failing that, by phone.
WITH contacts AS (
    SELECT *, lower(trim(first_name, ' ')) AS f, lower(trim(last_name, ' ')) AS l, trim(zip5, ' ') AS z
    FROM consumer_emails_supp
), profiles AS (
    SELECT *, lower(trim(first_name, ' ')) AS f, lower(trim(last_name, ' ')) AS l, trim(zip5, ' ') AS z
    FROM enrichment_reference
    WHERE f <> '' AND l <> '' AND z NOT IN ('', '00000')
), by_identity AS (
    SELECT f, l, z, person_id, net_worth_segment
    FROM profiles
    QUALIFY row_number() OVER (PARTITION BY f, l, z ORDER BY person_id, net_worth_segment NULLS FIRST) = 1
), by_phone AS (
    SELECT phone_number, person_id, net_worth_segment
    FROM enrichment_reference
    WHERE regexp_full_match(phone_number, '[0-9]{10}')
        AND phone_number NOT IN ('2147483647', repeat(left(phone_number, 1), 10))
    QUALIFY row_number() OVER (PARTITION BY phone_number ORDER BY person_id, net_worth_segment NULLS FIRST) = 1
)
SELECT record_id,
    CASE WHEN i.person_id IS NOT NULL THEN 'identity' WHEN p.person_id IS NOT NULL THEN 'phone' ELSE 'none' END
        AS match_type,
    coalesce(i.person_id, p.person_id) AS person_id,
    if(match_type = 'identity', i.net_worth_segment, p.net_worth_segment) AS net_worth_segment
FROM contacts LEFT JOIN by_identity AS i USING (f, l, z) LEFT JOIN by_phone AS p USING (phone_number)
