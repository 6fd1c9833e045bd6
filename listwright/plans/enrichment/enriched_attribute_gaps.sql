-- How often each financial attribute is empty or a placeholder among matched postal contacts.
WITH contacts AS (
    SELECT *, lower(trim(first_name, ' ')) AS f, lower(trim(last_name, ' ')) AS l, trim(zip5, ' ') AS z
    FROM postal_consumers
), profiles AS (
    SELECT *, lower(trim(first_name, ' ')) AS f, lower(trim(last_name, ' ')) AS l, trim(zip5, ' ') AS z
    FROM enrichment_reference
    WHERE f <> '' AND l <> '' AND z NOT IN ('', '00000')
), best AS (
    SELECT f, l, z, net_worth_segment, credit_rating, hhincome, credit_card, mortgage_amount, mortgage_date,
        education, occupation
    FROM profiles
    QUALIFY row_number() OVER (
        PARTITION BY f, l, z
        ORDER BY person_id, net_worth_segment NULLS FIRST, credit_rating NULLS FIRST, hhincome NULLS FIRST,
            credit_card NULLS FIRST, mortgage_amount NULLS FIRST, mortgage_date NULLS FIRST, education NULLS FIRST,
            occupation NULLS FIRST
    ) = 1
), attributes AS (
    SELECT best.* EXCLUDE (f, l, z) FROM contacts JOIN best USING (f, l, z)
), cells AS (
    SELECT unnest(['net_worth_segment', 'credit_rating', 'hhincome', 'credit_card', 'mortgage_amount', 'mortgage_date',
            'education', 'occupation']) AS column_name,
        unnest([net_worth_segment, credit_rating, hhincome::VARCHAR, credit_card, mortgage_amount::VARCHAR,
            mortgage_date::VARCHAR, education, occupation]) AS cell,
        matched
    FROM (SELECT 1) LEFT JOIN (SELECT *, true AS matched FROM attributes) ON true
)
SELECT column_name, count(matched) AS total_rows, count(matched) FILTER (coalesce(cell, '') = '') AS empty_rows,
    count(*) FILTER (cell <> '' AND CASE
        WHEN column_name IN ('hhincome', 'mortgage_amount') THEN cell IN ('0', '2147483647') OR cell LIKE '-%'
        WHEN column_name = 'mortgage_date' THEN cell = '1970-01-01' OR cell > '2026-06-01'
        ELSE trim(cell, ' ') IN ('', '-', 'NA', 'null', 'NULL')
            OR lower(cell) IN (column_name, replace(column_name, '_segment', '')) END) AS placeholder_rows,
    empty_rows + placeholder_rows AS unknown_rows,
    ((20000 * unknown_rows + total_rows) // nullif(2 * total_rows, 0)) / 100 AS unknown_pct
FROM cells
GROUP BY column_name
