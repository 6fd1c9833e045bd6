-- The seven profiling questions for every column of the bought profiles.
WITH fields (table_name, column_name, column_type) AS (
    SELECT 'enrichment_reference', column_name, column_type FROM (DESCRIBE enrichment_reference)
), raw_cells (table_name, column_name, v) AS (
    SELECT 'enrichment_reference', * FROM (SELECT COLUMNS(*)::VARCHAR FROM enrichment_reference)
        UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))
), cells AS (
    SELECT table_name, column_name, v, true AS present,
        if(column_type = 'VARCHAR', nullif(v, ''), NULL) AS txt,
        CASE WHEN column_type = 'FLOAT' THEN try_cast(v AS FLOAT)::DOUBLE
            WHEN column_type IN ('INTEGER', 'BIGINT', 'DOUBLE') THEN try_cast(v AS DOUBLE) END AS num,
        if(column_type IN ('DATE', 'TIMESTAMP'), try_cast(v AS TIMESTAMP)::DATE, NULL) AS dt,
        txt IN ('0000000000', '00000', '2147483647') OR num IN (2147483647, -2147483648)
            OR dt = DATE '1970-01-01' AS placeholder
    FROM raw_cells JOIN fields USING (table_name, column_name)
)
SELECT column_name,
    count(present) AS total_rows,
    count(present) FILTER (coalesce(v, '') = '') AS empty_count,
    count(*) FILTER (CASE
        WHEN column_name IN ('phone_number', 'fax_number', 'phone') THEN NOT regexp_full_match(txt, '[0-9]{10}')
        WHEN column_name = 'zip5' THEN NOT regexp_full_match(txt, '[0-9]{5}')
        WHEN column_name = 'sic_code' THEN NOT regexp_full_match(txt, '[0-9]{4}')
    END) AS bad_format_count,
    min(num) FILTER (NOT isnan(num)) AS min_number,
    max(num) FILTER (NOT isnan(num)) AS max_number,
    min(dt) AS min_date,
    max(dt) AS max_date,
    min(length(txt))::INTEGER AS min_length,
    max(length(txt))::INTEGER AS max_length,
    count(*) FILTER (placeholder) AS placeholder_count,
    count(*) FILTER (num < 0) AS negative_count,
    count(*) FILTER (dt > DATE '2026-06-01') AS future_count,
    count(*) FILTER (lower(txt) = column_name
        OR column_name = 'phone_number' AND lower(txt) = 'phone'
        OR column_name = 'net_worth_segment' AND lower(txt) = 'net_worth') AS header_count
FROM fields LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
