-- The twenty most repeated record ids of the main email list.
SELECT record_id, count(*) AS occurrences, row_number() OVER (ORDER BY count(*) DESC, record_id)::INTEGER AS id_rank
FROM consumer_emails
GROUP BY record_id
HAVING count(*) > 1
QUALIFY id_rank <= 20
