-- One record per business address, each field from the first table with a good value.
WITH records AS (
    SELECT true AS is_main, * FROM business_contacts
    UNION ALL BY NAME SELECT false AS is_main, * FROM business_contacts_supp
), good AS (
    SELECT is_main, lower(trim(email_address, ' ')) AS email,
        if(regexp_full_match(phone_number, '[0-9]{10}') AND phone_number NOT IN ('0000000000', '2147483647'),
            phone_number, NULL) AS p,
        if(trim(company_name, ' ') NOT IN ('', '-', 'NA', 'null', 'NULL'), company_name, NULL) AS c,
        if(trim(industry, ' ') NOT IN ('', '-', 'NA', 'null', 'NULL'), industry, NULL) AS i
    FROM records
    WHERE regexp_full_match(email, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}')
)
SELECT email,
    coalesce(min(p) FILTER (is_main), min(p), '') AS phone_number,
    coalesce(min(c) FILTER (is_main), min(c), '') AS company_name,
    coalesce(min(i) FILTER (is_main), min(i), '') AS industry,
    count(*) FILTER (is_main) AS main_rows, count(*) FILTER (NOT is_main) AS supp_rows
FROM good
GROUP BY email
