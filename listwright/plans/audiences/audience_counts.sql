-- Rows and distinct recipients for every combination of three dimensions, with subtotals.
WITH records AS (
    FROM consumer_emails UNION ALL BY NAME FROM consumer_emails_supp
), sends AS (
    SELECT lower(trim(email_address, ' ')) AS email, if(regexp_full_match(state, '[A-Z]{2}'), state, 'unknown') AS s,
        CASE WHEN date_of_birth IS NULL OR date_of_birth = DATE '1970-01-01' OR date_of_birth > DATE '2026-06-01'
                THEN 'unknown'
            WHEN date_of_birth < DATE '1965-01-01' THEN 'senior'
            WHEN date_of_birth < DATE '1981-01-01' THEN 'gen_x'
            WHEN date_of_birth < DATE '1997-01-01' THEN 'millennial'
            ELSE 'younger' END AS c,
        CASE WHEN lower(trim(ownrent, ' ')) IN ('o', 'h', 'own', 'owner') THEN 'own'
            WHEN lower(trim(ownrent, ' ')) IN ('r', 'rent', 'renter') THEN 'rent' ELSE 'unknown' END AS t
    FROM records
    WHERE email <> '' AND dnc = ''
)
SELECT coalesce(s, 'all') AS state, coalesce(c, 'all') AS cohort, coalesce(t, 'all') AS tenure,
    count(*) AS contact_rows, count(DISTINCT email) AS recipients
FROM sends
GROUP BY CUBE (s, c, t)
