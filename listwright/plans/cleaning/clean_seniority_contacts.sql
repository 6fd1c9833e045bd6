-- The professional profiles after cleaning.
SELECT * REPLACE (
    if(title_level ILIKE 'http://%' OR title_level ILIKE 'https://%' OR title_level ILIKE 'www.%',
        '', title_level) AS title_level,
    if(NOT regexp_full_match(lower(profile_url), 'https?://(www\.)?profiles\.example/in/[!-~]+'),
        '', profile_url) AS profile_url,
    if(regexp_full_match(county_name, '[0-9]+'), '', county_name) AS county_name,
    if(regexp_matches(sic_code, '[^0-9]'), '', sic_code) AS sic_code
)
FROM seniority_contacts
