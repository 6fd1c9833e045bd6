-- Fresh, stale, future and undated records per table.
WITH listed (table_name, column_name) AS (
    VALUES ('consumer_emails', 'sourced_at'),
        ('consumer_emails_supp', 'last_verified_at'),
        ('business_contacts_supp', 'last_verified_at'),
        ('fax_contacts', 'validated_date'),
        ('verified_domains', 'last_verified_at')
), days (table_name, dt) AS (
    SELECT 'consumer_emails' AS table_name, sourced_at::DATE FROM consumer_emails
    UNION ALL SELECT 'consumer_emails_supp', last_verified_at::DATE FROM consumer_emails_supp
    UNION ALL SELECT 'business_contacts_supp', last_verified_at::DATE FROM business_contacts_supp
    UNION ALL SELECT 'fax_contacts', validated_date::DATE FROM fax_contacts
    UNION ALL SELECT 'verified_domains', last_verified_at::DATE FROM verified_domains
)
SELECT table_name, column_name, count(days.table_name) AS total_rows,
    count(*) FILTER (dt BETWEEN DATE '2026-03-03' AND DATE '2026-06-01') AS fresh_rows,
    count(*) FILTER (dt < DATE '2026-03-03' AND dt <> DATE '1970-01-01') AS stale_rows,
    count(*) FILTER (dt > DATE '2026-06-01') AS future_rows,
    count(days.table_name) FILTER (dt IS NULL OR dt = DATE '1970-01-01') AS unknown_rows,
    ((20000 * fresh_rows + total_rows) // nullif(2 * total_rows, 0)) / 100 AS fresh_pct
FROM listed LEFT JOIN days USING (table_name)
GROUP BY table_name, column_name
