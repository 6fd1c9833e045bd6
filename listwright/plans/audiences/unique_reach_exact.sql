-- The true numbers that unique_reach_approx estimates.
WITH contacts AS (
    SELECT state, email_address, phone_number FROM consumer_emails WHERE dnc = ''
    UNION ALL SELECT state, email_address, phone_number FROM consumer_emails_supp WHERE dnc = ''
    UNION ALL SELECT state, email_address, phone_number FROM consumer_phones WHERE dnc = ''
    UNION ALL SELECT state, email_address, phone_number FROM postal_consumers WHERE dnc = '' AND donotcall = 'False'
), coded AS (
    SELECT *, if(regexp_full_match(state, '[A-Z]{2}'), state, 'unknown') AS code FROM contacts
)
SELECT coalesce(code, 'all') AS state, count(*) AS contact_rows,
    count(DISTINCT nullif(lower(trim(email_address, ' ')), '')) AS unique_emails,
    count(DISTINCT phone_number) FILTER (
        regexp_full_match(phone_number, '[0-9]{10}') AND phone_number NOT IN ('0000000000', '2147483647')
    ) AS unique_phones
FROM coded
GROUP BY ROLLUP (code)
