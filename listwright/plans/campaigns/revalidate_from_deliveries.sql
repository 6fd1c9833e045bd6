-- The last test and the delivery status of every email and fax contact.
WITH contacts AS (
    SELECT 'consumer_emails' AS table_name, record_id, 'email' AS channel, email_address AS given FROM consumer_emails
    UNION ALL SELECT 'consumer_emails_supp', record_id, 'email', email_address FROM consumer_emails_supp
    UNION ALL SELECT 'fax_contacts', record_id, 'fax', fax_number FROM fax_contacts
), tests AS (
    SELECT channel, lower(trim(destination, ' ')) AS address, sent_date, outcome,
        max(sent_date) OVER (PARTITION BY channel, address) AS last_tested
    FROM campaign_sends
    WHERE outcome IN ('delivered', 'complaint', 'bounced') AND sent_date BETWEEN '1970-01-02' AND '2026-06-01'
        AND address NOT IN ('', 'noemail@signup.example', '0000000000', '2147483647')
), results AS (
    SELECT channel, address, last_tested, CASE
        WHEN bool_or(outcome = 'complaint') THEN 'complained'
        WHEN bool_and(outcome = 'bounced') FILTER (sent_date = last_tested) THEN 'dead'
        WHEN last_tested >= '2026-03-03' THEN 'live'
        ELSE 'stale' END AS result
    FROM tests
    GROUP BY channel, address, last_tested
)
SELECT table_name, record_id, coalesce(lower(trim(given, ' ')), '') AS destination, last_tested,
    coalesce(result, 'untested') AS status
FROM contacts LEFT JOIN results ON results.channel = contacts.channel AND address = lower(trim(given, ' '))
