-- Every pair of a phone contact and a profile of equal identity.
WITH contacts AS (
    SELECT *, lower(trim(first_name, ' ')) AS f, lower(trim(last_name, ' ')) AS l, trim(zip5, ' ') AS z
    FROM consumer_phones
), profiles AS (
    SELECT *, lower(trim(first_name, ' ')) AS f, lower(trim(last_name, ' ')) AS l, trim(zip5, ' ') AS z
    FROM enrichment_reference
    WHERE f <> '' AND l <> '' AND z NOT IN ('', '00000')
)
SELECT phone_id, email_address, contacts.state, person_id, net_worth_segment, credit_rating, home_owner_flag
FROM contacts JOIN profiles USING (f, l, z)
