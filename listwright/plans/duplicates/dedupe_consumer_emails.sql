-- The latest registration of each id. Ties go to the row that is least by its columns in table order.
WITH records AS (
    SELECT 'consumer_emails' AS table_name, * FROM consumer_emails
    UNION ALL BY NAME SELECT 'consumer_emails_supp' AS table_name, * FROM consumer_emails_supp
)
SELECT table_name, record_id, registration_date, email_address, first_name, last_name, phone_number,
    count(*) OVER id AS occurrences, bool_or(dnc IS DISTINCT FROM '') OVER id AS suppressed
FROM records
WINDOW id AS (PARTITION BY table_name, record_id)
QUALIFY row_number() OVER (
    id ORDER BY registration_date DESC NULLS LAST, email_address NULLS FIRST, first_name NULLS FIRST,
        last_name NULLS FIRST, address NULLS FIRST, city NULLS FIRST, county NULLS FIRST, state NULLS FIRST,
        zip5 NULLS FIRST, phone_number NULLS FIRST
) = 1
