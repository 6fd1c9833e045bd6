-- The counts that both the source and a faithful copy must show.
SELECT unnest(['source', 'target']) AS side, count(*) AS row_count, count(DISTINCT record_id) AS unique_ids,
    row_count - unique_ids AS duplicate_rows, count(DISTINCT consumer_emails) AS distinct_rows
FROM consumer_emails
