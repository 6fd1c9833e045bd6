-- Rows and columns of each table and of all together.
WITH sizes (table_name, row_count, column_count) AS (
    SELECT 'consumer_emails', count(*), (SELECT count(*) FROM (DESCRIBE consumer_emails))
        FROM consumer_emails
    UNION ALL SELECT 'consumer_emails_supp', count(*), (SELECT count(*) FROM (DESCRIBE consumer_emails_supp))
        FROM consumer_emails_supp
    UNION ALL SELECT 'consumer_phones', count(*), (SELECT count(*) FROM (DESCRIBE consumer_phones))
        FROM consumer_phones
    UNION ALL SELECT 'consumer_phones_v0', count(*), (SELECT count(*) FROM (DESCRIBE consumer_phones_v0))
        FROM consumer_phones_v0
    UNION ALL SELECT 'postal_consumers', count(*), (SELECT count(*) FROM (DESCRIBE postal_consumers))
        FROM postal_consumers
    UNION ALL SELECT 'enrichment_reference', count(*), (SELECT count(*) FROM (DESCRIBE enrichment_reference))
        FROM enrichment_reference
    UNION ALL SELECT 'business_contacts', count(*), (SELECT count(*) FROM (DESCRIBE business_contacts))
        FROM business_contacts
    UNION ALL SELECT 'business_contacts_supp', count(*), (SELECT count(*) FROM (DESCRIBE business_contacts_supp))
        FROM business_contacts_supp
    UNION ALL SELECT 'seniority_contacts', count(*), (SELECT count(*) FROM (DESCRIBE seniority_contacts))
        FROM seniority_contacts
    UNION ALL SELECT 'fax_contacts', count(*), (SELECT count(*) FROM (DESCRIBE fax_contacts))
        FROM fax_contacts
    UNION ALL SELECT 'verified_domains', count(*), (SELECT count(*) FROM (DESCRIBE verified_domains))
        FROM verified_domains
    UNION ALL SELECT 'crm_customers', count(*), (SELECT count(*) FROM (DESCRIBE crm_customers))
        FROM crm_customers
), listed AS (
    FROM sizes UNION ALL SELECT 'all', sum(row_count)::BIGINT, sum(column_count) FROM sizes
)
SELECT table_name, row_count, column_count::INTEGER AS column_count,
    ((20000 * row_count + max(row_count) OVER ()) // nullif(2 * max(row_count) OVER (), 0)) / 100 AS share_pct,
    row_count = 0 AS is_empty
FROM listed
