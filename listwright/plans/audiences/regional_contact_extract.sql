-- Contactable email sign-ups in the ten top states.
SELECT record_id, email_address, first_name, last_name, city, state, zip5
FROM consumer_emails
WHERE state IN ('CA', 'FL', 'TX', 'NY', 'IL', 'PA', 'OH', 'MI', 'GA', 'NJ') AND dnc = ''
