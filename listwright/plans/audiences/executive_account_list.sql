-- Verified domains with reachable top executives, and their size.
WITH accounts AS (
    SELECT domain, count(DISTINCT lower(trim(email_address, ' '))) AS executives
    FROM seniority_contacts
    WHERE title_level = 'C-Level' AND trim(email_address, ' ') <> ''
        AND regexp_full_match(phone_number, '[0-9]{10}') AND phone_number NOT IN ('0000000000', '2147483647')
        AND domain IN (
            SELECT domain
            FROM verified_domains
            WHERE mx_valid = 1 AND confidence_score >= 0.5 AND NOT isnan(confidence_score) AND domain <> ''
        )
    GROUP BY domain
)
SELECT domain, executives, count(contact_id) AS business_rows,
    max(annual_revenue) FILTER (annual_revenue BETWEEN 2 AND 1000000000000 AND annual_revenue <> 2147483647)
        AS annual_revenue
FROM accounts LEFT JOIN business_contacts USING (domain)
GROUP BY domain, executives
