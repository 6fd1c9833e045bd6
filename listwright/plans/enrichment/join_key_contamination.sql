-- Rows with each placeholder on both sides of a join, and the pairs they would make.
WITH suspects (column_name, placeholder) AS (
    VALUES ('phone_number', '0000000000'), ('phone_number', '2147483647'), ('phone_number', ''),
        ('zip5', '00000'), ('zip5', '')
), counted AS (
    SELECT *,
        (SELECT count(*) FROM enrichment_reference) AS total,
        (SELECT count(*) FROM enrichment_reference WHERE if(column_name = 'zip5', zip5, phone_number) = placeholder)
            AS reference_rows,
        (SELECT count(*) FROM consumer_emails WHERE if(column_name = 'zip5', zip5, phone_number) = placeholder)
            AS contact_rows
    FROM suspects
)
SELECT column_name, placeholder, reference_rows,
    ((20000 * reference_rows + total) // nullif(2 * total, 0)) / 100 AS reference_pct,
    contact_rows, reference_rows * contact_rows AS false_pairs
FROM counted
