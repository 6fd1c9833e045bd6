-- The lookup after the checks since March replaced the earlier ones.
WITH checks AS (
    SELECT *, coalesce(last_verified_at >= TIMESTAMP '2026-03-01 00:00:00', false) AS is_new
    FROM verified_domains
    WHERE confidence_score >= 0.5 AND NOT isnan(confidence_score) AND domain <> ''
), lookup AS (
    SELECT *, CASE WHEN NOT is_new THEN 'kept'
        WHEN bool_and(is_new) OVER (PARTITION BY domain) THEN 'inserted' ELSE 'updated' END AS action
    FROM checks
    QUALIFY row_number() OVER (
        PARTITION BY domain
        ORDER BY is_new DESC NULLS LAST, confidence_score DESC NULLS LAST, last_verified_at DESC NULLS LAST,
            mx_valid DESC NULLS LAST, normalized_name DESC NULLS LAST
    ) = 1
)
SELECT domain AS lookup_key, normalized_name AS verified_name, mx_valid AS is_verified, confidence_score,
    last_verified_at, action,
    (SELECT count(*) FROM business_contacts AS b WHERE b.domain = lookup.domain AND is_new) AS contacts_refreshed
FROM lookup
