-- Per state, the old version's rows with a usable number that the current version lacks.
SELECT if(regexp_full_match(state, '[A-Z]{2}'), state, 'unknown') AS state, count(*) AS total_rows,
    count(*) FILTER (kept IS NULL) AS lost_rows,
    ((20000 * lost_rows + total_rows) // nullif(2 * total_rows, 0)) / 100 AS lost_pct
FROM consumer_phones_v0
LEFT JOIN (SELECT DISTINCT phone_number, true AS kept FROM consumer_phones) USING (phone_number)
WHERE regexp_full_match(phone_number, '[0-9]{10}') AND phone_number NOT IN ('0000000000', '2147483647')
GROUP BY 1
