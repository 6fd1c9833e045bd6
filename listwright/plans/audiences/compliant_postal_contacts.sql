-- Postal contacts whose own flags allow contact.
SELECT postal_id, first_name, last_name, state, phone_number, email_address,
    coalesce(email_address, '') <> '' AS has_email
FROM postal_consumers
WHERE donotcall = 'False' AND dnc = ''
