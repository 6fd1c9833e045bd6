-- The most confident check of each domain.
WITH lookup AS (
    FROM verified_domains
    WHERE confidence_score >= 0.5 AND NOT isnan(confidence_score) AND domain <> ''
    QUALIFY row_number() OVER (
        PARTITION BY domain
        ORDER BY confidence_score DESC NULLS LAST, last_verified_at DESC NULLS LAST, mx_valid DESC NULLS LAST,
            normalized_name DESC NULLS LAST, city DESC NULLS LAST, phone DESC NULLS LAST
    ) = 1
)
SELECT domain AS lookup_key, normalized_name AS verified_name, city AS verified_city, phone AS verified_phone,
    mx_valid AS is_verified, confidence_score, last_verified_at
FROM lookup
