-- Extreme, impossible, missing and suspect coordinates per table.
WITH listed AS (
    SELECT unnest([
        'consumer_phones', 'consumer_phones_v0', 'enrichment_reference', 'fax_contacts'
    ]) AS table_name
), points AS (
    SELECT 'consumer_phones' AS table_name, latitude, longitude FROM consumer_phones
    UNION ALL SELECT 'consumer_phones_v0', latitude, longitude FROM consumer_phones_v0
    UNION ALL SELECT 'enrichment_reference', latitude, longitude FROM enrichment_reference
    UNION ALL SELECT 'fax_contacts', latitude, longitude FROM fax_contacts
)
SELECT table_name, count(points.table_name) AS total_rows,
    min(latitude) FILTER (NOT isnan(latitude)) AS min_lat,
    max(latitude) FILTER (NOT isnan(latitude)) AS max_lat,
    min(longitude) FILTER (NOT isnan(longitude)) AS min_lon,
    max(longitude) FILTER (NOT isnan(longitude)) AS max_lon,
    count(*) FILTER (latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180) AS out_of_range_rows,
    count(points.table_name) FILTER (latitude IS NULL OR longitude IS NULL) AS missing_rows,
    count(*) FILTER (latitude < 0) AS negative_latitude_rows,
    count(*) FILTER (latitude = 0 AND longitude = 0) AS zero_rows
FROM listed LEFT JOIN points USING (table_name)
GROUP BY table_name
