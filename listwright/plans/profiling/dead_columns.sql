-- Columns that are wholly empty, wholly placeholder or constant.
WITH fields (table_name, column_name, column_type) AS (
    SELECT 'consumer_emails', column_name, column_type FROM (DESCRIBE consumer_emails)
    UNION ALL SELECT 'consumer_emails_supp', column_name, column_type FROM (DESCRIBE consumer_emails_supp)
    UNION ALL SELECT 'consumer_phones', column_name, column_type FROM (DESCRIBE consumer_phones)
    UNION ALL SELECT 'consumer_phones_v0', column_name, column_type FROM (DESCRIBE consumer_phones_v0)
    UNION ALL SELECT 'postal_consumers', column_name, column_type FROM (DESCRIBE postal_consumers)
    UNION ALL SELECT 'enrichment_reference', column_name, column_type FROM (DESCRIBE enrichment_reference)
    UNION ALL SELECT 'business_contacts', column_name, column_type FROM (DESCRIBE business_contacts)
    UNION ALL SELECT 'business_contacts_supp', column_name, column_type FROM (DESCRIBE business_contacts_supp)
    UNION ALL SELECT 'seniority_contacts', column_name, column_type FROM (DESCRIBE seniority_contacts)
    UNION ALL SELECT 'fax_contacts', column_name, column_type FROM (DESCRIBE fax_contacts)
    UNION ALL SELECT 'verified_domains', column_name, column_type FROM (DESCRIBE verified_domains)
    UNION ALL SELECT 'crm_customers', column_name, column_type FROM (DESCRIBE crm_customers)
), raw_cells (table_name, column_name, v) AS (
    SELECT 'consumer_emails', * FROM (SELECT COLUMNS(*)::VARCHAR FROM consumer_emails)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))
    UNION ALL SELECT 'consumer_emails_supp', * FROM (SELECT COLUMNS(*)::VARCHAR FROM consumer_emails_supp)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))
    UNION ALL SELECT 'consumer_phones', * FROM (SELECT COLUMNS(*)::VARCHAR FROM consumer_phones)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))
    UNION ALL SELECT 'consumer_phones_v0', * FROM (SELECT COLUMNS(*)::VARCHAR FROM consumer_phones_v0)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))
    UNION ALL SELECT 'postal_consumers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM postal_consumers)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))
    UNION ALL SELECT 'enrichment_reference', * FROM (SELECT COLUMNS(*)::VARCHAR FROM enrichment_reference)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))
    UNION ALL SELECT 'business_contacts', * FROM (SELECT COLUMNS(*)::VARCHAR FROM business_contacts)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))
    UNION ALL SELECT 'business_contacts_supp', * FROM (SELECT COLUMNS(*)::VARCHAR FROM business_contacts_supp)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))
    UNION ALL SELECT 'seniority_contacts', * FROM (SELECT COLUMNS(*)::VARCHAR FROM seniority_contacts)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))
    UNION ALL SELECT 'fax_contacts', * FROM (SELECT COLUMNS(*)::VARCHAR FROM fax_contacts)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))
    UNION ALL SELECT 'verified_domains', * FROM (SELECT COLUMNS(*)::VARCHAR FROM verified_domains)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))
    UNION ALL SELECT 'crm_customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM crm_customers)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))
), cells AS (
    SELECT table_name, column_name, v, true AS present,
        if(column_type = 'VARCHAR', nullif(v, ''), NULL) AS txt,
        CASE WHEN column_type = 'FLOAT' THEN try_cast(v AS FLOAT)::DOUBLE
            WHEN column_type IN ('INTEGER', 'BIGINT', 'DOUBLE') THEN try_cast(v AS DOUBLE) END AS num,
        if(column_type IN ('DATE', 'TIMESTAMP'), try_cast(v AS TIMESTAMP)::DATE, NULL) AS dt,
        txt IN ('0000000000', '00000', '2147483647') OR num IN (2147483647, -2147483648)
            OR dt = DATE '1970-01-01' AS placeholder
    FROM raw_cells JOIN fields USING (table_name, column_name)
)
SELECT table_name, column_name,
    CASE WHEN bool_and(coalesce(v, '') = '') THEN 'empty'
        WHEN bool_and(coalesce(v, '') = '' OR coalesce(placeholder, false)) THEN 'placeholder'
        WHEN count(v) = count(*) AND min(v) = max(v) THEN 'constant' END AS reason,
    count(*) AS total_rows
FROM cells
GROUP BY table_name, column_name
HAVING reason IS NOT NULL
