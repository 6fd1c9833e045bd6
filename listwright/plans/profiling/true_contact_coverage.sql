-- Filled against usable phones and addresses per table.
WITH listed AS (
    SELECT unnest([
        'consumer_emails', 'consumer_emails_supp', 'consumer_phones', 'postal_consumers', 'business_contacts',
        'business_contacts_supp', 'seniority_contacts'
    ]) AS table_name
), contacts AS (
    SELECT 'consumer_emails' AS table_name, phone_number, email_address FROM consumer_emails
    UNION ALL SELECT 'consumer_emails_supp', phone_number, email_address FROM consumer_emails_supp
    UNION ALL SELECT 'consumer_phones', phone_number, email_address FROM consumer_phones
    UNION ALL SELECT 'postal_consumers', phone_number, email_address FROM postal_consumers
    UNION ALL SELECT 'business_contacts', phone_number, email_address FROM business_contacts
    UNION ALL SELECT 'business_contacts_supp', phone_number, email_address FROM business_contacts_supp
    UNION ALL SELECT 'seniority_contacts', phone_number, email_address FROM seniority_contacts
)
SELECT table_name, count(contacts.table_name) AS total_rows,
    count(*) FILTER (phone_number <> '') AS phone_filled,
    count(*) FILTER (regexp_full_match(phone_number, '[0-9]{10}')
        AND phone_number NOT IN ('0000000000', '2147483647')) AS phone_usable,
    ((20000 * (phone_filled - phone_usable) + total_rows) // nullif(2 * total_rows, 0)) / 100 AS phone_inflation_pct,
    count(*) FILTER (email_address <> '') AS email_filled,
    count(*) FILTER (regexp_full_match(lower(trim(email_address, ' ')), '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}')
        AND lower(trim(email_address, ' ')) <> 'noemail@signup.example') AS email_usable,
    ((20000 * (email_filled - email_usable) + total_rows) // nullif(2 * total_rows, 0)) / 100 AS email_inflation_pct
FROM listed LEFT JOIN contacts USING (table_name)
GROUP BY table_name
