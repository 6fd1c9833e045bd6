-- Business contacts that the lookup matches, names, verifies and scores highly.
WITH lookup AS (
    FROM verified_domains
    WHERE confidence_score >= 0.5 AND NOT isnan(confidence_score) AND domain <> ''
    QUALIFY row_number() OVER (
        PARTITION BY domain
        ORDER BY confidence_score DESC NULLS LAST, last_verified_at DESC NULLS LAST, mx_valid DESC NULLS LAST,
            normalized_name DESC NULLS LAST, city DESC NULLS LAST, phone DESC NULLS LAST
    ) = 1
)
SELECT count(*) AS total_rows, count(lookup.domain) AS matched_rows,
    count(*) FILTER (normalized_name <> '') AS has_verified_name,
    count(*) FILTER (mx_valid = 1) AS is_verified_count,
    count(*) FILTER (confidence_score >= 0.8::FLOAT) AS high_confidence
FROM business_contacts LEFT JOIN lookup USING (domain)
