-- The ten most frequent values of seven columns.
WITH cells (table_name, column_name, value) AS (
    SELECT 'consumer_emails', 'state', state FROM consumer_emails
    UNION ALL SELECT 'consumer_phones', 'carrier', carrier FROM consumer_phones
    UNION ALL SELECT 'seniority_contacts', 'industry', industry FROM seniority_contacts
    UNION ALL SELECT 'seniority_contacts', 'mail_provider', mail_provider FROM seniority_contacts
    UNION ALL SELECT 'business_contacts_supp', 'industry', industry FROM business_contacts_supp
    UNION ALL SELECT 'business_contacts_supp', 'mail_provider', mail_provider FROM business_contacts_supp
    UNION ALL SELECT 'business_contacts_supp', 'mxcheck', mxcheck::VARCHAR FROM business_contacts_supp
), counted AS (
    SELECT *, count(*) AS row_count, sum(count(*)) OVER (PARTITION BY table_name, column_name) AS total
    FROM cells
    GROUP BY table_name, column_name, value
)
SELECT table_name, column_name,
    row_number() OVER (PARTITION BY table_name, column_name ORDER BY row_count DESC, value)::INTEGER AS value_rank,
    value, row_count, ((20000 * row_count + total) // nullif(2 * total, 0)) / 100 AS share_pct
FROM counted
WHERE value <> ''
QUALIFY value_rank <= 10
