-- Record ids connected by chains of shared addresses and numbers.
WITH RECURSIVE records AS (
    SELECT record_id, lower(trim(email_address, ' ')) AS email, phone_number FROM consumer_emails
    UNION SELECT record_id, lower(trim(email_address, ' ')), phone_number FROM consumer_emails_supp
), holdings AS (
    SELECT record_id, email AS held FROM records
    WHERE regexp_full_match(email, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}') AND email <> 'noemail@signup.example'
    UNION
    SELECT record_id, phone_number FROM records
    WHERE regexp_full_match(phone_number, '[0-9]{10}')
        AND phone_number NOT IN ('2147483647', repeat(left(phone_number, 1), 10))
), reached (record_id, other_id) AS (
    SELECT record_id, record_id FROM records
    UNION
    SELECT reached.record_id, far.record_id
    FROM reached
    JOIN holdings AS near ON near.record_id = reached.other_id
    JOIN holdings AS far ON far.held = near.held
)
SELECT record_id, min(other_id) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY record_id
