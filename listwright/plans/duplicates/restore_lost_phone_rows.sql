-- The current phone list with the distinct lost rows of the old one.
SELECT *, false AS restored FROM consumer_phones
UNION ALL
SELECT DISTINCT *, true
FROM consumer_phones_v0 ANTI JOIN consumer_phones USING (phone_number)
WHERE regexp_full_match(phone_number, '[0-9]{10}') AND phone_number NOT IN ('0000000000', '2147483647')
