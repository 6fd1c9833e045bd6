-- Sends to destinations that any list has barred for their channel, per campaign and channel.
WITH consumers AS (
    SELECT email_address, phone_number, dnc, 'False' AS donotcall FROM consumer_emails
    UNION ALL SELECT email_address, phone_number, dnc, 'False' FROM consumer_emails_supp
    UNION ALL SELECT email_address, phone_number, dnc, 'False' FROM consumer_phones
    UNION ALL SELECT email_address, phone_number, dnc, donotcall FROM postal_consumers
), bars AS (
    SELECT 'email' AS channel, email_address AS barred FROM consumers WHERE dnc IS DISTINCT FROM ''
    UNION ALL
    SELECT unnest(['phone', 'sms']), phone_number FROM consumers
    WHERE dnc IS DISTINCT FROM '' OR donotcall IS DISTINCT FROM 'False'
    UNION ALL
    SELECT 'fax', fax_number FROM fax_contacts WHERE dnf IS DISTINCT FROM 0
), sends AS (
    SELECT campaign_id, coalesce(channel, '') AS channel, lower(trim(destination, ' ')) AS address FROM campaign_sends
), judged AS (
    SELECT *, address NOT IN ('', 'noemail@signup.example', '0000000000', '2147483647')
        AND EXISTS (FROM bars WHERE bars.channel = sends.channel AND lower(trim(barred, ' ')) = address) AS violation
    FROM sends
)
SELECT campaign_id, channel, count(*) AS sends, count(*) FILTER (violation) AS violations,
    count(DISTINCT address) FILTER (violation) AS barred_destinations,
    if(channel IN ('phone', 'sms'), 500 * violations, 0) AS min_penalty, 3 * min_penalty AS max_penalty
FROM judged
GROUP BY campaign_id, channel
