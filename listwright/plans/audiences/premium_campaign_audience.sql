-- Each callable number once per premium segment.
WITH contacts AS (
    SELECT *, lower(trim(first_name, ' ')) AS f, lower(trim(last_name, ' ')) AS l, trim(zip5, ' ') AS z
    FROM postal_consumers
    ANTI JOIN (FROM postal_consumers WHERE donotcall IS DISTINCT FROM 'False' OR dnc IS DISTINCT FROM '')
        USING (phone_number)
    WHERE regexp_full_match(phone_number, '[0-9]{10}') AND phone_number NOT IN ('0000000000', '2147483647')
), profiles AS (
    SELECT *, lower(trim(first_name, ' ')) AS f, lower(trim(last_name, ' ')) AS l, trim(zip5, ' ') AS z
    FROM enrichment_reference
    WHERE f <> '' AND l <> '' AND z NOT IN ('', '00000')
), members AS (
    SELECT postal_id, contacts.phone_number, unnest([
        if(net_worth_segment IN ('G', 'H', 'I'), 'high_net_worth', NULL),
        if(credit_card = 'Y', 'card_holder', NULL),
        if(profiles.home_owner_flag = 'H', 'home_owner', NULL)
    ]) AS segment
    FROM contacts JOIN profiles USING (f, l, z)
)
SELECT segment, phone_number, min(postal_id) AS postal_id FROM members WHERE segment IS NOT NULL GROUP BY ALL
