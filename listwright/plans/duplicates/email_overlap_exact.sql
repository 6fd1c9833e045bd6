-- Addresses and row pairs that each supplemental list shares with its main list.
WITH records (pair_name, is_main, email_address) AS (
    SELECT 'consumer', true, email_address FROM consumer_emails
    UNION ALL SELECT 'consumer', false, email_address FROM consumer_emails_supp
    UNION ALL SELECT 'business', true, email_address FROM business_contacts
    UNION ALL SELECT 'business', false, email_address FROM business_contacts_supp
), addresses AS (
    SELECT pair_name, lower(trim(email_address, ' ')) AS email,
        count(*) FILTER (is_main) AS m, count(*) FILTER (NOT is_main) AS s
    FROM records
    WHERE email <> ''
    GROUP BY ALL
)
SELECT pair_name, count(*) FILTER (m > 0) AS main_addresses, count(*) FILTER (s > 0) AS supp_addresses,
    count(*) FILTER (m * s > 0) AS shared_addresses, coalesce(sum(m * s), 0)::BIGINT AS row_pairs,
    ((20000 * shared_addresses + supp_addresses) // nullif(2 * supp_addresses, 0)) / 100 AS overlap_pct
FROM (SELECT unnest(['consumer', 'business']) AS pair_name) LEFT JOIN addresses USING (pair_name)
GROUP BY pair_name
