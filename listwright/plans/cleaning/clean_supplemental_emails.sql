-- The supplemental email list after cleaning.
SELECT * REPLACE (
    if(date_of_birth = DATE '1970-01-01', NULL, date_of_birth) AS date_of_birth,
    if(gender NOT IN ('F', 'M'), '', gender) AS gender,
    if(ownrent NOT IN ('O', 'R'), '', ownrent) AS ownrent,
    if(lower(address) = 'address', '', address) AS address
)
FROM consumer_emails_supp
