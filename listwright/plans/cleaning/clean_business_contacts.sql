-- The main business table after cleaning.
SELECT * REPLACE (
    if(annual_revenue IN (1, 2147483647, -2147483648) OR annual_revenue > 1000000000000,
        0, annual_revenue) AS annual_revenue,
    if(employee_count = -2147483648 OR employee_count > 1000000, 0, employee_count) AS employee_count,
    if(NOT regexp_full_match(sic_code, '[0-9]{4}'), '', sic_code) AS sic_code
)
FROM business_contacts
