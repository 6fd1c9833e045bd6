-- Rows per household income bracket in the tables with incomes.
WITH households AS (
    SELECT 'consumer_phones' AS table_name, hhincome FROM consumer_phones
    UNION ALL SELECT 'enrichment_reference', hhincome FROM enrichment_reference
), banded AS (
    SELECT table_name, count(*) OVER (PARTITION BY table_name) AS total,
        CASE WHEN coalesce(hhincome, 0) NOT BETWEEN 1 AND 2147483646 THEN 'unknown'
            WHEN hhincome < 35000 THEN 'under_35k'
            WHEN hhincome < 75000 THEN '35k_to_75k'
            WHEN hhincome < 150000 THEN '75k_to_150k'
            ELSE '150k_and_over' END AS bracket
    FROM households
)
SELECT table_name, bracket, count(*) AS contact_rows,
    ((20000 * count(*) + max(total)) // nullif(2 * max(total), 0)) / 100 AS share_pct
FROM banded
GROUP BY table_name, bracket
