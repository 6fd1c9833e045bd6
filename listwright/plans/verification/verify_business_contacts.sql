-- Business contacts with their verification columns, or the defaults.
WITH lookup AS (
    FROM verified_domains
    WHERE confidence_score >= 0.5 AND NOT isnan(confidence_score) AND domain <> ''
    QUALIFY row_number() OVER (
        PARTITION BY domain
        ORDER BY confidence_score DESC NULLS LAST, last_verified_at DESC NULLS LAST, mx_valid DESC NULLS LAST,
            normalized_name DESC NULLS LAST, city DESC NULLS LAST, phone DESC NULLS LAST
    ) = 1
)
SELECT contact_id, domain, normalized_name AS verified_name, lookup.city AS verified_city, phone AS verified_phone,
    mx_valid AS is_verified, confidence_score, last_verified_at
FROM business_contacts JOIN lookup USING (domain)
UNION ALL
SELECT contact_id, domain, '', '', '', 0, 0::FLOAT, NULL
FROM business_contacts ANTI JOIN lookup USING (domain)
