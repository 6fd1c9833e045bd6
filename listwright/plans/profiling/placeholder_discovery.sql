-- Values that fill at least 10 rows and 0.1% of a nearly unique column.
WITH cells (table_name, column_name, v) AS (
    SELECT 'consumer_emails', 'email_address', email_address FROM consumer_emails
    UNION ALL SELECT 'consumer_emails', 'phone_number', phone_number FROM consumer_emails
    UNION ALL SELECT 'consumer_emails', 'address', address FROM consumer_emails
    UNION ALL SELECT 'consumer_emails', 'date_of_birth', date_of_birth::VARCHAR FROM consumer_emails
    UNION ALL SELECT 'consumer_emails_supp', 'email_address', email_address FROM consumer_emails_supp
    UNION ALL SELECT 'consumer_emails_supp', 'phone_number', phone_number FROM consumer_emails_supp
    UNION ALL SELECT 'consumer_emails_supp', 'address', address FROM consumer_emails_supp
    UNION ALL SELECT 'consumer_emails_supp', 'date_of_birth', date_of_birth::VARCHAR FROM consumer_emails_supp
    UNION ALL SELECT 'consumer_phones', 'email_address', email_address FROM consumer_phones
    UNION ALL SELECT 'consumer_phones', 'phone_number', phone_number FROM consumer_phones
    UNION ALL SELECT 'consumer_phones', 'address', address FROM consumer_phones
    UNION ALL SELECT 'postal_consumers', 'email_address', email_address FROM postal_consumers
    UNION ALL SELECT 'postal_consumers', 'phone_number', phone_number FROM postal_consumers
    UNION ALL SELECT 'postal_consumers', 'address', address FROM postal_consumers
    UNION ALL SELECT 'enrichment_reference', 'phone_number', phone_number FROM enrichment_reference
    UNION ALL SELECT 'enrichment_reference', 'address', address FROM enrichment_reference
    UNION ALL SELECT 'enrichment_reference', 'date_of_birth', date_of_birth::VARCHAR FROM enrichment_reference
), counted AS (
    SELECT table_name, column_name, lower(trim(v, ' ')) AS value, count(*) AS row_count,
        sum(count(*)) OVER (PARTITION BY table_name, column_name) AS total
    FROM cells
    GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (total), ((20000 * row_count + total) // nullif(2 * total, 0)) / 100 AS share_pct
FROM counted
WHERE value <> '' AND row_count >= 10 AND row_count * 1000 >= total
