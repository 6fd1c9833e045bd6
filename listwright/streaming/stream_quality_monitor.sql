-- Defect counts and alerts per vendor and capture day, once all rows have arrived.
SELECT coalesce(source, '') AS source,
    if(sourced_at IS NULL OR sourced_at::DATE = DATE '1970-01-01' OR sourced_at > loaded_at, loaded_at, sourced_at)::DATE
        AS capture_day,
    count(*) AS total_rows,
    count(*) FILTER (coalesce(email_address, '') = '') AS blank_email_rows,
    count(*) FILTER (phone_number <> '' AND NOT (
        regexp_full_match(phone_number, '[0-9]{10}') AND phone_number NOT IN ('0000000000', '2147483647')
    )) AS bad_phone_rows,
    count(*) FILTER (date_of_birth = DATE '1970-01-01') AS epoch_birth_rows,
    count(*) FILTER (registration_date > DATE '2026-06-01') AS future_rows,
    count(*) FILTER (lower(city) = 'city') AS header_rows,
    total_rows >= 5 AND 4 * bad_phone_rows > total_rows AS alert
FROM consumer_emails
GROUP BY 1, 2
