-- Usable rows and defects of each fax list and of both.
SELECT coalesce(f.fax_list, 'all') AS fax_list, count(*) AS total_rows,
    count(*) FILTER (is_valid = 1 AND dnf = 0) AS usable_rows,
    count(*) FILTER (regexp_full_match(sic_code, '[0-9]{4}')) AS sic_coded_rows,
    count(*) FILTER (phone_number <> '') AS phone_rows,
    count(*) FILTER (coalesce(company_name, '') = '') AS empty_company_rows,
    count(*) FILTER (regexp_matches(company_name, '[0\\]x[[:xdigit:]]{2}')) AS hex_rows,
    count(*) - count(DISTINCT record_id) AS duplicate_rows,
    count(*) FILTER (latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180) AS bad_coordinate_rows
FROM fax_contacts AS f
GROUP BY ROLLUP (f.fax_list)
