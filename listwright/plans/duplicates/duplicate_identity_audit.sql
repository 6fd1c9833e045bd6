-- Exact counts of repeated record ids per table.
WITH listed AS (
    SELECT unnest([
        'consumer_emails', 'consumer_emails_supp', 'business_contacts_supp', 'fax_contacts'
    ]) AS table_name
), records AS (
    SELECT 'consumer_emails' AS table_name, record_id FROM consumer_emails
    UNION ALL SELECT 'consumer_emails_supp', record_id FROM consumer_emails_supp
    UNION ALL SELECT 'business_contacts_supp', record_id FROM business_contacts_supp
    UNION ALL SELECT 'fax_contacts', record_id FROM fax_contacts
), ids AS (
    SELECT *, count(*) AS n FROM records GROUP BY ALL
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS total_rows, count(n) AS unique_ids,
    total_rows - unique_ids AS duplicate_rows,
    ((20000 * duplicate_rows + total_rows) // nullif(2 * total_rows, 0)) / 100 AS duplicate_pct,
    count(*) FILTER (n > 1) AS repeated_ids, coalesce(max(n), 0) AS max_occurrences
FROM listed LEFT JOIN ids USING (table_name)
GROUP BY table_name
