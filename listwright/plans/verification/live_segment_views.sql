-- The size of each verified segment at three readings, and the contact rows gained and lost between them.
WITH readings(as_of, checked_before) AS (
    VALUES (DATE '2026-03-01', DATE '2026-03-01'), ('2026-06-01', '2026-06-01'), ('2026-08-01', '2026-06-01')
), newest AS (
    SELECT as_of, verified_domains.* FROM readings JOIN verified_domains ON last_verified_at < checked_before
    WHERE domain <> '' AND confidence_score >= 0.5 AND NOT isnan(confidence_score)
    QUALIFY row_number() OVER (
        PARTITION BY as_of, domain
        ORDER BY last_verified_at DESC, confidence_score DESC, mx_valid DESC NULLS LAST, normalized_name DESC NULLS LAST
    ) = 1
), lines AS (
    SELECT as_of, unnest(['mail_server', 'high_confidence', 'premium']) AS segment FROM readings
), judged AS (
    SELECT lines.*, contact, coalesce(CASE segment
        WHEN 'mail_server' THEN mx_valid = 1
        WHEN 'high_confidence' THEN normalized_name <> '' AND confidence_score >= 0.8::FLOAT
        ELSE mx_valid = 1 AND confidence_score >= 0.8::FLOAT AND last_verified_at >= lines.as_of - 90 END, false) AS inside
    FROM lines
    LEFT JOIN (SELECT row_number() OVER () AS contact, domain FROM business_contacts) AS contacts ON true
    LEFT JOIN newest ON newest.as_of = lines.as_of AND newest.domain = contacts.domain
)
SELECT as_of, segment, count(*) FILTER (inside) AS contact_rows,
    count(*) FILTER (inside AND NOT was_inside) AS entered_rows, count(*) FILTER (was_inside AND NOT inside) AS left_rows
FROM (SELECT *, lag(inside, 1, false) OVER (PARTITION BY segment, contact ORDER BY as_of) AS was_inside FROM judged)
GROUP BY as_of, segment
