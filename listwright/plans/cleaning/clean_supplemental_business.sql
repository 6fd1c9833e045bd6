-- The multi-vendor business table after cleaning.
SELECT * REPLACE (
    if(phone_number = '2147483647', '', phone_number) AS phone_number,
    if(annual_revenue IN (2147483647, -2147483648) OR annual_revenue > 1000000000000,
        0, annual_revenue) AS annual_revenue,
    if(employee_count = -2147483648 OR employee_count > 1000000, 0, employee_count) AS employee_count,
    if(trim(company_name, ' ') IN ('-', 'NA', 'null', 'NULL'), '', company_name) AS company_name,
    if(trim(first_name, ' ') IN ('-', 'NA', 'null', 'NULL'), '', first_name) AS first_name,
    if(trim(last_name, ' ') IN ('-', 'NA', 'null', 'NULL'), '', last_name) AS last_name,
    if(trim(title, ' ') IN ('-', 'NA', 'null', 'NULL'), '', title) AS title,
    if(trim(dnc, ' ') IN ('-', 'NA', 'null', 'NULL'), '', dnc) AS dnc,
    if(regexp_full_match(translate(contact_name, ' ()+.-', ''), '[0-9]{10,11}'),
        '', contact_name) AS contact_name,
    if(regexp_full_match(translate(address, ' ()+.-', ''), '[0-9]{10,11}'), '', address) AS address
)
FROM business_contacts_supp
