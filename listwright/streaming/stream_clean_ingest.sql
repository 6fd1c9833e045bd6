-- Accepted rows cleaned and quarantined rows raw, once all have arrived.
WITH screened AS (
    SELECT *, lower(trim(email_address, ' ')) AS email,
        CASE WHEN lower(address) = 'address' OR lower(city) = 'city' OR lower(county) = 'county' THEN 'header_leak'
            WHEN email <> 'noemail@signup.example' AND regexp_full_match(email, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}')
                THEN 'accepted'
            ELSE 'bad_email' END AS status
    FROM consumer_emails
)
SELECT record_id, loaded_at, email_address, phone_number, date_of_birth, registration_date, status
FROM screened
WHERE status <> 'accepted'
UNION ALL
SELECT record_id, loaded_at, email,
    if(regexp_full_match(phone_number, '[0-9]{10}') AND phone_number NOT IN ('0000000000', '2147483647'),
        phone_number, ''),
    if(date_of_birth <= DATE '2026-06-01', nullif(date_of_birth, DATE '1970-01-01'), NULL),
    if(registration_date <= DATE '2026-06-01', nullif(registration_date, DATE '1970-01-01'), NULL),
    status
FROM screened
WHERE status = 'accepted'
