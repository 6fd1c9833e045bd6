-- Counts before and after removing one placeholder from each of three tables.
WITH counted (rule_name, table_name, total, affected, blank) AS (
    SELECT 'overflow_phone', 'business_contacts_supp', count(*),
        count(*) FILTER (phone_number = '2147483647'), count(*) FILTER (coalesce(phone_number, '') = '')
    FROM business_contacts_supp
    UNION ALL
    SELECT 'epoch_birth', 'consumer_emails_supp', count(*),
        count(*) FILTER (date_of_birth = DATE '1970-01-01'), count(*) FILTER (date_of_birth IS NULL)
    FROM consumer_emails_supp
    UNION ALL
    SELECT 'zero_phone', 'enrichment_reference', count(*),
        count(*) FILTER (phone_number = '0000000000'), count(*) FILTER (coalesce(phone_number, '') = '')
    FROM enrichment_reference
)
SELECT rule_name, table_name, total AS rows_before, affected AS affected_before,
    ((20000 * affected + total) // nullif(2 * total, 0)) / 100 AS affected_pct,
    total AS rows_after, 0::BIGINT AS affected_after, affected + blank AS blank_after
FROM counted
