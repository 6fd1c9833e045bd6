-- Unbarred numbers within 250 km of each campaign centre.
WITH located AS (
    SELECT phone_number, latitude, longitude,
        unnest(['west', 'east', 'capital']) AS fence, unnest([36, 41, 39]) AS lat, unnest([-119, -75, -77]) AS lon
    FROM consumer_phones ANTI JOIN (FROM consumer_phones WHERE dnc IS DISTINCT FROM '') USING (phone_number)
    WHERE isfinite(latitude) AND isfinite(longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
        AND regexp_full_match(phone_number, '[0-9]{10}') AND phone_number NOT IN ('0000000000', '2147483647')
)
SELECT fence, phone_number,
    min(2 * 6371 * asin(sqrt(least(1, sin(radians(latitude - lat) / 2) ^ 2
        + cos(radians(latitude)) * cos(radians(lat)) * sin(radians(longitude - lon) / 2) ^ 2)))) AS distance_km
FROM located
GROUP BY fence, phone_number
HAVING distance_km <= 250
