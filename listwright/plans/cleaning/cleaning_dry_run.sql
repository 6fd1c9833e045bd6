-- The rows that each of six ordered rules would see and touch.
WITH kept AS (
    FROM business_contacts WHERE email_address <> ''
)
SELECT 1 AS rule_no, 'drop_no_email' AS label, 'delete' AS action, count(*) AS rows_seen,
    count(*) FILTER (coalesce(email_address, '') = '') AS affected_rows
FROM business_contacts
UNION ALL
SELECT 2, 'revenue_overflow', 'update', count(*),
    count(*) FILTER (annual_revenue IN (2147483647, -2147483648) OR annual_revenue > 1000000000000)
FROM kept
UNION ALL
SELECT 3, 'revenue_placeholder', 'update', count(*), count(*) FILTER (annual_revenue = 1) FROM kept
UNION ALL
SELECT 4, 'employee_overflow', 'update', count(*),
    count(*) FILTER (employee_count = -2147483648 OR employee_count > 1000000)
FROM kept
UNION ALL
SELECT 5, 'sic_header', 'update', count(*), count(*) FILTER (lower(sic_code) = 'sic_code') FROM kept
UNION ALL
SELECT 6, 'sic_format', 'update', count(*),
    count(*) FILTER (NOT regexp_full_match(lower(sic_code), '|sic_code|[0-9]{4}'))
FROM kept
