-- The bought profiles that remain after cleaning, in the columns that the rules look at.
SELECT person_id, first_name, last_name, gender,
    if(lower(city) = 'city', '', city) AS city,
    if(NOT regexp_full_match(zip5, ' *[0-9]{5} *'), '', zip5) AS zip5,
    if(lower(phone_number) IN ('0000000000', 'phone'), '', phone_number) AS phone_number,
    if(lower(net_worth_segment) = 'net_worth', '', net_worth_segment) AS net_worth_segment,
    if(lower(ethnic_code) = 'ethnic_code', '', ethnic_code) AS ethnic_code,
    if(latitude < 0, NULL, latitude) AS latitude
FROM enrichment_reference
WHERE lower(first_name) IS DISTINCT FROM 'first_name' AND coalesce(gender, '') IN ('F', 'M', '')
