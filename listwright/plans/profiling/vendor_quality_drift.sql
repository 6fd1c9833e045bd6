-- Each vendor's monthly share of bad phones beside its earlier months.
WITH months AS (
    SELECT coalesce(source, '') AS source, date_trunc('month', loaded_at)::DATE AS load_month, count(*) AS total_rows,
        count(*) FILTER (phone_number <> '' AND NOT (
            regexp_full_match(phone_number, '[0-9]{10}') AND phone_number NOT IN ('0000000000', '2147483647')
        )) AS bad_phone_rows
    FROM consumer_emails
    GROUP BY 1, 2
), history AS (
    SELECT m.*, sum(earlier.total_rows) AS past_rows, sum(earlier.bad_phone_rows) AS past_bad
    FROM months AS m LEFT JOIN months AS earlier ON m.source = earlier.source AND earlier.load_month < m.load_month
    GROUP BY ALL
)
SELECT source, load_month, total_rows, bad_phone_rows,
    ((20000 * bad_phone_rows + total_rows) // nullif(2 * total_rows, 0)) / 100 AS bad_phone_pct,
    ((20000 * past_bad + past_rows) // nullif(2 * past_rows, 0)) / 100 AS baseline_pct,
    coalesce(total_rows >= 20 AND past_rows >= 20
        AND 5 * (bad_phone_rows * past_rows - past_bad * total_rows) > total_rows * past_rows, false) AS drifted
FROM history
