-- Four shared defects per table and pooled.
WITH per_table AS (
    SELECT 'consumer_emails' AS table_name, count(*) AS total_rows,
        count(*) FILTER (date_of_birth = DATE '1970-01-01') AS epoch_birth,
        count(*) FILTER (zip5 = '00000') AS zero_zip,
        count(*) FILTER (phone_number IN ('0000000000', '2147483647')) AS placeholder_phone,
        count(*) FILTER (regexp_full_match(state, '[0-9]+')) AS numeric_state
    FROM consumer_emails
    UNION ALL BY NAME
    SELECT 'consumer_emails_supp' AS table_name, count(*) AS total_rows,
        count(*) FILTER (date_of_birth = DATE '1970-01-01') AS epoch_birth,
        count(*) FILTER (zip5 = '00000') AS zero_zip,
        count(*) FILTER (phone_number IN ('0000000000', '2147483647')) AS placeholder_phone,
        count(*) FILTER (regexp_full_match(state, '[0-9]+')) AS numeric_state
    FROM consumer_emails_supp
    UNION ALL BY NAME
    SELECT 'consumer_phones' AS table_name, count(*) AS total_rows,
        count(*) FILTER (zip5 = '00000') AS zero_zip,
        count(*) FILTER (phone_number IN ('0000000000', '2147483647')) AS placeholder_phone,
        count(*) FILTER (regexp_full_match(state, '[0-9]+')) AS numeric_state
    FROM consumer_phones
    UNION ALL BY NAME
    SELECT 'postal_consumers' AS table_name, count(*) AS total_rows,
        count(*) FILTER (zip5 = '00000') AS zero_zip,
        count(*) FILTER (phone_number IN ('0000000000', '2147483647')) AS placeholder_phone,
        count(*) FILTER (regexp_full_match(state, '[0-9]+')) AS numeric_state
    FROM postal_consumers
    UNION ALL BY NAME
    SELECT 'enrichment_reference' AS table_name, count(*) AS total_rows,
        count(*) FILTER (date_of_birth = DATE '1970-01-01') AS epoch_birth,
        count(*) FILTER (zip5 = '00000') AS zero_zip,
        count(*) FILTER (phone_number IN ('0000000000', '2147483647')) AS placeholder_phone,
        count(*) FILTER (regexp_full_match(state, '[0-9]+')) AS numeric_state
    FROM enrichment_reference
    UNION ALL BY NAME
    SELECT 'business_contacts' AS table_name, count(*) AS total_rows,
        count(*) FILTER (zip5 = '00000') AS zero_zip,
        count(*) FILTER (phone_number IN ('0000000000', '2147483647')) AS placeholder_phone,
        count(*) FILTER (regexp_full_match(state, '[0-9]+')) AS numeric_state
    FROM business_contacts
    UNION ALL BY NAME
    SELECT 'business_contacts_supp' AS table_name, count(*) AS total_rows,
        count(*) FILTER (phone_number IN ('0000000000', '2147483647')) AS placeholder_phone,
        count(*) FILTER (regexp_full_match(state, '[0-9]+')) AS numeric_state
    FROM business_contacts_supp
    UNION ALL BY NAME
    SELECT 'seniority_contacts' AS table_name, count(*) AS total_rows,
        count(*) FILTER (zip5 = '00000') AS zero_zip,
        count(*) FILTER (phone_number IN ('0000000000', '2147483647')) AS placeholder_phone,
        count(*) FILTER (regexp_full_match(state, '[0-9]+')) AS numeric_state
    FROM seniority_contacts
    UNION ALL BY NAME
    SELECT 'fax_contacts' AS table_name, count(*) AS total_rows,
        count(*) FILTER (phone_number IN ('0000000000', '2147483647')) AS placeholder_phone,
        count(*) FILTER (regexp_full_match(state, '[0-9]+')) AS numeric_state
    FROM fax_contacts
), rates AS (
    SELECT check_name, table_name, total_rows, defect_rows,
        ((20000 * defect_rows + total_rows) // nullif(2 * total_rows, 0)) / 100 AS defect_pct
    FROM per_table UNPIVOT (defect_rows FOR check_name IN (epoch_birth, zero_zip, placeholder_phone, numeric_state))
)
SELECT *, NULL::DOUBLE AS min_pct, NULL::DOUBLE AS max_pct FROM rates
UNION ALL
SELECT check_name, 'all', sum(total_rows)::BIGINT, sum(defect_rows)::BIGINT,
    ((20000 * sum(defect_rows) + sum(total_rows)) // nullif(2 * sum(total_rows), 0)) / 100,
    min(defect_pct), max(defect_pct)
FROM rates
GROUP BY check_name
