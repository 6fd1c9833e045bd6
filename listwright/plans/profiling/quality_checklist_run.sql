-- Rows that fail each check of the standing checklist.
WITH results (check_name, table_name, total_rows, failed_rows) AS (
    SELECT 'empty_phone', 'consumer_emails', count(*),
        count(*) FILTER (coalesce(phone_number, '') = '')
    FROM consumer_emails
    UNION ALL
    SELECT 'phone_length', 'consumer_emails', count(*),
        count(*) FILTER (length(phone_number) NOT IN (0, 10))
    FROM consumer_emails
    UNION ALL
    SELECT 'epoch_birth', 'consumer_emails', count(*),
        count(*) FILTER (date_of_birth = DATE '1970-01-01')
    FROM consumer_emails
    UNION ALL
    SELECT 'future_registration', 'consumer_emails', count(*),
        count(*) FILTER (registration_date > DATE '2026-06-01')
    FROM consumer_emails
    UNION ALL
    SELECT 'city_header', 'consumer_emails', count(*),
        count(*) FILTER (lower(city) = 'city')
    FROM consumer_emails
    UNION ALL
    SELECT 'sic_format', 'business_contacts', count(*),
        count(*) FILTER (NOT regexp_full_match(sic_code, '|[0-9]{4}'))
    FROM business_contacts
    UNION ALL
    SELECT 'int_overflow', 'business_contacts', count(*),
        count(*) FILTER (list_has_any([annual_revenue, employee_count], [2147483647, -2147483648]))
    FROM business_contacts
    UNION ALL
    SELECT 'coordinate_range', 'consumer_phones', count(*),
        count(*) FILTER (latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180)
    FROM consumer_phones
    UNION ALL
    SELECT 'zero_phone', 'enrichment_reference', count(*),
        count(*) FILTER (phone_number = '0000000000')
    FROM enrichment_reference
    UNION ALL
    SELECT 'negative_latitude', 'enrichment_reference', count(*),
        count(*) FILTER (latitude < 0)
    FROM enrichment_reference
    UNION ALL
    SELECT 'net_worth_header', 'enrichment_reference', count(*),
        count(*) FILTER (lower(net_worth_segment) = 'net_worth')
    FROM enrichment_reference
)
SELECT *, ((20000 * failed_rows + total_rows) // nullif(2 * total_rows, 0)) / 100 AS failed_pct
FROM results
