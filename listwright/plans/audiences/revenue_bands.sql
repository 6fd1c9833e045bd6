-- Rows per company band in both business tables.
WITH firms AS (
    SELECT 'business_contacts' AS table_name, annual_revenue, employee_count FROM business_contacts
    UNION ALL SELECT 'business_contacts_supp', annual_revenue, employee_count FROM business_contacts_supp
), banded AS (
    SELECT table_name, count(*) OVER (PARTITION BY table_name) AS total,
        CASE WHEN coalesce(annual_revenue, 0) NOT BETWEEN 2 AND 1000000000000 OR annual_revenue = 2147483647
                THEN 'unknown'
            WHEN annual_revenue < 1000000 THEN 'small'
            WHEN annual_revenue <= 100000000 THEN 'mid_market'
            WHEN annual_revenue > 1000000000 AND employee_count BETWEEN 1000 AND 1000000 THEN 'enterprise'
            ELSE 'large' END AS band
    FROM firms
)
SELECT table_name, band, count(*) AS contact_rows,
    ((20000 * count(*) + max(total)) // nullif(2 * max(total), 0)) / 100 AS share_pct
FROM banded
GROUP BY table_name, band
