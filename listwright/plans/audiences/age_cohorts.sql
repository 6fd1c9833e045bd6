-- Rows per generation in the tables with birth dates.
WITH people AS (
    SELECT 'consumer_emails' AS table_name, date_of_birth FROM consumer_emails
    UNION ALL SELECT 'consumer_emails_supp', date_of_birth FROM consumer_emails_supp
    UNION ALL SELECT 'enrichment_reference', date_of_birth FROM enrichment_reference
), banded AS (
    SELECT table_name, count(*) OVER (PARTITION BY table_name) AS total,
        CASE WHEN date_of_birth IS NULL OR date_of_birth = DATE '1970-01-01' OR date_of_birth > DATE '2026-06-01'
                THEN 'unknown'
            WHEN date_of_birth < DATE '1965-01-01' THEN 'senior'
            WHEN date_of_birth < DATE '1981-01-01' THEN 'gen_x'
            WHEN date_of_birth < DATE '1997-01-01' THEN 'millennial'
            ELSE 'younger' END AS cohort
    FROM people
)
SELECT table_name, cohort, count(*) AS contact_rows,
    ((20000 * count(*) + max(total)) // nullif(2 * max(total), 0)) / 100 AS share_pct
FROM banded
GROUP BY table_name, cohort
