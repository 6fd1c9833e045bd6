-- The main email list with clean ordering columns.
SELECT * REPLACE (
    if(regexp_full_match(state, '[0-9]+'), '', state) AS state,
    if(lower(city) = 'city', '', city) AS city,
    if(date_of_birth = DATE '1970-01-01', NULL, date_of_birth) AS date_of_birth
)
FROM consumer_emails
