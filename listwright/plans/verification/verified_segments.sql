-- The members of the three verified audiences.
WITH lookup AS (
    FROM verified_domains
    WHERE confidence_score >= 0.5 AND NOT isnan(confidence_score) AND domain <> ''
    QUALIFY row_number() OVER (
        PARTITION BY domain
        ORDER BY confidence_score DESC NULLS LAST, last_verified_at DESC NULLS LAST, mx_valid DESC NULLS LAST,
            normalized_name DESC NULLS LAST, city DESC NULLS LAST, phone DESC NULLS LAST
    ) = 1
), verified AS (
    FROM business_contacts JOIN lookup USING (domain)
)
SELECT 'mail_server' AS segment, contact_id, email_address, domain FROM verified WHERE mx_valid = 1
UNION ALL
SELECT 'high_confidence', contact_id, email_address, domain
FROM verified
WHERE normalized_name <> '' AND confidence_score >= 0.8::FLOAT
UNION ALL
SELECT 'premium', contact_id, email_address, domain
FROM verified
WHERE mx_valid = 1 AND confidence_score >= 0.8::FLOAT AND last_verified_at >= TIMESTAMP '2026-03-03 00:00:00'
