-- Coordinates kept, replaced by their ZIP's medians, or cleared.
WITH lines AS (
    SELECT *, if(regexp_full_match(zip5, ' *[0-9]{5} *'), nullif(trim(zip5, ' '), '00000'), NULL) AS zip,
        coalesce(latitude BETWEEN 0 AND 90 AND longitude BETWEEN -180 AND 180
            AND (latitude <> 0 OR longitude <> 0), false) AS sound
    FROM consumer_phones
), centres AS (
    SELECT zip, median(latitude) AS mid_lat, median(longitude) AS mid_lon FROM lines WHERE sound GROUP BY zip
)
SELECT phone_id, zip5, if(sound, latitude, mid_lat) AS latitude, if(sound, longitude, mid_lon) AS longitude,
    CASE WHEN sound THEN 'kept' WHEN mid_lat IS NOT NULL THEN 'repaired' ELSE 'cleared' END AS status
FROM lines LEFT JOIN centres USING (zip)
