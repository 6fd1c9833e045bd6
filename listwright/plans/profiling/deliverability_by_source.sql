-- Unusable, unchecked, doubtful and deliverable addresses per vendor of business contacts.
WITH addresses AS (
    SELECT coalesce(source, '') AS source, mxcheck, coalesce(lower(trim(email_address, ' ')), '') AS email,
        regexp_full_match(email, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}')
            AND email <> 'noemail@signup.example' AS usable
    FROM business_contacts_supp
)
SELECT source, count(*) AS total_rows,
    count(*) FILTER (NOT usable) AS unusable_rows,
    count(*) FILTER (usable AND coalesce(mxcheck, 0) NOT IN (1, 6)) AS unchecked_rows,
    count(*) FILTER (usable AND mxcheck = 6) AS doubtful_rows,
    count(*) FILTER (usable AND mxcheck = 1) AS deliverable_rows,
    ((20000 * deliverable_rows + total_rows) // (2 * total_rows)) / 100 AS deliverable_pct
FROM addresses
GROUP BY source
