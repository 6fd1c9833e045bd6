-- Each fax number with a valid listing and no do-not-fax flag.
SELECT fax_number, count(*) AS listings, max(nullif(validated_date, DATE '1970-01-01')) AS last_validated,
    coalesce(min(phone_number) FILTER (
        regexp_full_match(phone_number, '[0-9]{10}') AND phone_number NOT IN ('0000000000', '2147483647')
    ), '') AS phone_number
FROM fax_contacts ANTI JOIN (FROM fax_contacts WHERE dnf IS DISTINCT FROM 0) USING (fax_number)
WHERE is_valid = 1 AND regexp_full_match(fax_number, '[0-9]{10}') AND fax_number NOT IN ('0000000000', '2147483647')
GROUP BY fax_number
