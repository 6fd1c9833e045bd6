-- The main email list after cleaning.
SELECT * REPLACE (
    if(regexp_full_match(first_name, ' *[0-9]+ *'), '', first_name) AS first_name,
    if(regexp_full_match(last_name, ' *[0-9]+ *'), '', last_name) AS last_name,
    if(NOT regexp_full_match(phone_number, '[0-9]{10}'), '', phone_number) AS phone_number,
    if(regexp_full_match(address, ' *[0-9]{1,5} *'), '', address) AS address,
    if(trim(county, ' ') IN ('-', 'NA', 'null', 'NULL'), '', county) AS county,
    if(registration_date > DATE '2026-06-01', NULL, registration_date) AS registration_date
)
FROM consumer_emails
