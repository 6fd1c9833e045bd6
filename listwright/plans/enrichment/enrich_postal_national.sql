-- Each postal contact with its least profile, if any.
WITH contacts AS (
    SELECT *, lower(trim(first_name, ' ')) AS f, lower(trim(last_name, ' ')) AS l, trim(zip5, ' ') AS z
    FROM postal_consumers
), profiles AS (
    SELECT *, len(list_filter([*COLUMNS('^interest_[0-9]+$')], lambda flag: flag = 'Y'))::INTEGER AS interest_count,
        lower(trim(first_name, ' ')) AS f, lower(trim(last_name, ' ')) AS l, trim(zip5, ' ') AS z
    FROM enrichment_reference
    WHERE f <> '' AND l <> '' AND z NOT IN ('', '00000')
), best AS (
    FROM profiles
    QUALIFY row_number() OVER (
        PARTITION BY f, l, z
        ORDER BY person_id NULLS FIRST, net_worth_segment NULLS FIRST, credit_rating NULLS FIRST, hhincome NULLS FIRST,
            interest_count
    ) = 1
)
SELECT postal_id, contacts.state, best.f IS NOT NULL AS matched,
    person_id, net_worth_segment, credit_rating, hhincome, interest_count
FROM contacts LEFT JOIN best USING (f, l, z)
