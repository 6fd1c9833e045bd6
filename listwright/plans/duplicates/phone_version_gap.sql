-- Rows whose number the other version of the phone list lacks.
SELECT 'only_in_old' AS direction, count(*) AS total_rows,
    count(*) FILTER (other.phone_number IS NULL) AS missing_rows,
    count(DISTINCT examined.phone_number) FILTER (other.phone_number IS NULL) AS missing_numbers,
    count(*) FILTER (examined.phone_number IS NULL) AS null_rows
FROM consumer_phones_v0 AS examined
LEFT JOIN (SELECT DISTINCT phone_number FROM consumer_phones) AS other USING (phone_number)
UNION ALL
SELECT 'only_in_current' AS direction, count(*) AS total_rows,
    count(*) FILTER (other.phone_number IS NULL) AS missing_rows,
    count(DISTINCT examined.phone_number) FILTER (other.phone_number IS NULL) AS missing_numbers,
    count(*) FILTER (examined.phone_number IS NULL) AS null_rows
FROM consumer_phones AS examined
LEFT JOIN (SELECT DISTINCT phone_number FROM consumer_phones_v0) AS other USING (phone_number)
