-- The widened main email list with the supplemental list appended.
SELECT *, '' AS main_interest, NULL::TIMESTAMP AS last_verified_at FROM consumer_emails
UNION ALL BY NAME
SELECT * EXCLUDE (interest_ids, sub_interest), 'supplemental' AS source, TIMESTAMP '2026-06-01 00:00:00' AS loaded_at
FROM consumer_emails_supp
