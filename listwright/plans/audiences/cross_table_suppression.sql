-- Whether any consumer list forbids emailing or calling each row of the main email list.
WITH flags AS (
    SELECT email_address, phone_number, dnc, donotcall FROM postal_consumers
    UNION ALL SELECT email_address, phone_number, dnc, 'False' FROM consumer_emails
    UNION ALL SELECT email_address, phone_number, dnc, 'False' FROM consumer_emails_supp
    UNION ALL SELECT email_address, phone_number, dnc, 'False' FROM consumer_phones
), no_email AS (
    SELECT lower(trim(email_address, ' ')) AS barred FROM flags WHERE dnc IS DISTINCT FROM '' AND barred IS NOT NULL
), no_call AS (
    SELECT phone_number AS barred
    FROM flags
    WHERE (dnc IS DISTINCT FROM '' OR donotcall IS DISTINCT FROM 'False') AND barred IS NOT NULL
)
SELECT record_id, email_address, phone_number,
    coalesce(trim(email_address, ' ') <> '' AND lower(trim(email_address, ' ')) NOT IN (FROM no_email), false)
        AS may_email,
    coalesce(regexp_full_match(phone_number, '[0-9]{10}') AND phone_number NOT IN ('0000000000', '2147483647')
        AND phone_number NOT IN (FROM no_call), false) AS may_call
FROM consumer_emails
