-- Birth date, gender and home ownership of all consumer tables in one coding.
WITH people (table_name, source_id, born, sex, tenure) AS (
    SELECT 'consumer_emails', record_id, date_of_birth, gender, ownrent FROM consumer_emails
    UNION ALL SELECT 'consumer_emails_supp', record_id, date_of_birth, gender, ownrent FROM consumer_emails_supp
    UNION ALL SELECT 'consumer_phones', phone_id::VARCHAR, NULL, gender, ownrent FROM consumer_phones
    UNION ALL SELECT 'postal_consumers', postal_id::VARCHAR, NULL, NULL, home_owner_flag FROM postal_consumers
    UNION ALL SELECT 'enrichment_reference', person_id::VARCHAR, date_of_birth, gender, home_owner_flag
        FROM enrichment_reference
)
SELECT table_name, source_id,
    if(born <> DATE '1970-01-01' AND born <= DATE '2026-06-01', born, NULL) AS date_of_birth,
    CASE WHEN lower(trim(sex, ' ')) IN ('f', 'female') THEN 'F'
        WHEN lower(trim(sex, ' ')) IN ('m', 'male') THEN 'M' ELSE '' END AS gender,
    CASE WHEN lower(trim(tenure, ' ')) IN ('o', 'h', 'own', 'owner') THEN 'O'
        WHEN lower(trim(tenure, ' ')) IN ('r', 'rent', 'renter') THEN 'R' ELSE '' END AS ownrent
FROM people
