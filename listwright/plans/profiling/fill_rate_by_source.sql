-- How completely each vendor fills three columns.
SELECT coalesce(source, '') AS source, count(*) AS total_records,
    ((20000 * count(nullif(phone_number, '')) + count(*)) // nullif(2 * count(*), 0)) / 100 AS phone_fill_pct,
    ((20000 * count(nullif(company_name, '')) + count(*)) // nullif(2 * count(*), 0)) / 100 AS company_name_fill_pct,
    ((20000 * count(nullif(industry, '')) + count(*)) // nullif(2 * count(*), 0)) / 100 AS industry_fill_pct
FROM business_contacts_supp
GROUP BY 1
ORDER BY total_records DESC, source
