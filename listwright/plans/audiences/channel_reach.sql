-- Suppressed rows and the rows that each channel may reach, per table and in all.
WITH listed AS (
    SELECT unnest([
        'consumer_emails', 'consumer_emails_supp', 'consumer_phones', 'postal_consumers', 'business_contacts',
        'business_contacts_supp', 'seniority_contacts', 'fax_contacts'
    ]) AS table_name
), contacts (table_name, allowed, email, phone, post, fax) AS (
    SELECT 'consumer_emails' AS table_name, dnc = '', email_address, phone_number, '', '' FROM consumer_emails
    UNION ALL SELECT 'consumer_emails_supp', dnc = '', email_address, phone_number, '', '' FROM consumer_emails_supp
    UNION ALL SELECT 'consumer_phones', dnc = '', email_address, phone_number, '', '' FROM consumer_phones
    UNION ALL SELECT 'postal_consumers', dnc = '' AND donotcall = 'False', email_address, phone_number, address, ''
        FROM postal_consumers
    UNION ALL SELECT 'business_contacts', dnc = '', email_address, phone_number, '', '' FROM business_contacts
    UNION ALL SELECT 'business_contacts_supp', dnc = '', email_address, phone_number, '', '' FROM business_contacts_supp
    UNION ALL SELECT 'seniority_contacts', true, email_address, phone_number, '', '' FROM seniority_contacts
    UNION ALL SELECT 'fax_contacts', is_valid = 1 AND dnf = 0, '', phone_number, '', fax_number FROM fax_contacts
)
SELECT coalesce(listed.table_name, 'all') AS table_name, count(contacts.table_name) AS total_rows,
    total_rows - count(*) FILTER (allowed) AS suppressed_rows,
    count(*) FILTER (allowed AND email <> '') AS email_rows,
    count(*) FILTER (allowed AND phone <> '') AS phone_rows,
    count(*) FILTER (allowed AND email <> '' AND phone <> '') AS dual_rows,
    count(*) FILTER (allowed AND post <> '') AS post_rows,
    count(*) FILTER (allowed AND fax <> '') AS fax_rows,
    ((20000 * email_rows + total_rows) // nullif(2 * total_rows, 0)) / 100 AS email_pct,
    ((20000 * phone_rows + total_rows) // nullif(2 * total_rows, 0)) / 100 AS phone_pct
FROM listed LEFT JOIN contacts ON listed.table_name = contacts.table_name
GROUP BY ROLLUP (listed.table_name)
