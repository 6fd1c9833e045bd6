-- Both versions of the phone list after cleaning.
WITH lines AS (
    SELECT 'current' AS list_version, * FROM consumer_phones
    UNION ALL SELECT 'old', * FROM consumer_phones_v0
)
SELECT * REPLACE (
    if(lower(trim(email_address, ' ')) = 'noemail@signup.example'
        OR NOT regexp_full_match(lower(trim(email_address, ' ')), '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}'),
        '', email_address) AS email_address,
    if(gender NOT IN ('F', 'M'), '', gender) AS gender,
    if(ownrent NOT IN ('O', 'R'), '', ownrent) AS ownrent,
    if(trim(first_name, ' ') IN ('-', 'NA', 'null', 'NULL'), '', first_name) AS first_name,
    if(trim(last_name, ' ') IN ('-', 'NA', 'null', 'NULL'), '', last_name) AS last_name,
    if(trim(address, ' ') IN ('-', 'NA', 'null', 'NULL'), '', address) AS address,
    if(trim(city, ' ') IN ('-', 'NA', 'null', 'NULL'), '', city) AS city,
    if(list_version = 'old' AND NOT regexp_full_match(phone_number, '[0-9]{10}'),
        '', phone_number) AS phone_number,
    if(uploaded_date = DATE '1970-01-01' OR uploaded_date > DATE '2026-06-01',
        NULL, uploaded_date) AS uploaded_date,
    if(hhincome IN (2147483647, -2147483648), 0, hhincome) AS hhincome
)
FROM lines
