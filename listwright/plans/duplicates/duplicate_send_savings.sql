-- Sends before and after deduplication by id and by address.
WITH listed AS (
    SELECT unnest(['consumer_emails', 'consumer_emails_supp', 'all']) AS table_name
), records AS (
    SELECT 'consumer_emails' AS table_name, record_id, email_address, dnc FROM consumer_emails
    UNION ALL SELECT 'consumer_emails_supp', record_id, email_address, dnc FROM consumer_emails_supp
), sends AS (
    SELECT unnest([table_name, 'all']) AS table_name, record_id, lower(trim(email_address, ' ')) AS email
    FROM records
    WHERE email <> '' AND dnc = ''
)
SELECT table_name, count(email) AS raw_sends,
    count(DISTINCT record_id) AS sends_by_id, count(DISTINCT email) AS sends_by_address,
    ((20000 * (raw_sends - sends_by_id) + raw_sends) // nullif(2 * raw_sends, 0)) / 100 AS saved_by_id_pct,
    ((20000 * (raw_sends - sends_by_address) + raw_sends) // nullif(2 * raw_sends, 0)) / 100 AS saved_by_address_pct
FROM listed LEFT JOIN sends USING (table_name)
GROUP BY table_name
