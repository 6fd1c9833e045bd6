-- One surviving record per address over both email lists.
WITH records AS (
    SELECT 'consumer_emails' AS table_name, * FROM consumer_emails
    UNION ALL BY NAME SELECT 'consumer_emails_supp' AS table_name, * FROM consumer_emails_supp
), addressed AS (
    SELECT *, lower(trim(email_address, ' ')) AS email FROM records WHERE email <> ''
)
SELECT email, table_name, record_id, registration_date,
    count(*) FILTER (table_name = 'consumer_emails') OVER same AS main_rows,
    count(*) FILTER (table_name = 'consumer_emails_supp') OVER same AS supp_rows,
    bool_or(dnc IS DISTINCT FROM '') OVER same AS suppressed
FROM addressed
WINDOW same AS (PARTITION BY email)
QUALIFY row_number() OVER (same ORDER BY table_name, registration_date DESC NULLS LAST, record_id) = 1
