-- Lines that were removed, added or changed between the versions of the phone list.
WITH lines AS (
    SELECT true AS is_old, * FROM consumer_phones_v0
    UNION ALL SELECT false, * FROM consumer_phones
), texts AS (
    SELECT is_old, phone_id, COLUMNS(* EXCLUDE (is_old, phone_id))::VARCHAR
    FROM (
        SELECT * REPLACE (if(latitude = 0, 0, latitude) AS latitude, if(longitude = 0, 0, longitude) AS longitude)
        FROM lines
    )
), one_sided AS (
    SELECT DISTINCT phone_id, column_name
    FROM texts UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (is_old, phone_id))))
    GROUP BY phone_id, column_name, v
    HAVING count(DISTINCT is_old) = 1
), changes AS (
    SELECT phone_id, string_agg(column_name, ',' ORDER BY column_name) AS names FROM one_sided GROUP BY phone_id
), sizes AS (
    SELECT phone_id, count(*) FILTER (is_old) AS old_rows, count(*) FILTER (NOT is_old) AS new_rows
    FROM lines
    GROUP BY phone_id
)
SELECT phone_id,
    CASE WHEN new_rows = 0 THEN 'removed' WHEN old_rows = 0 THEN 'added' ELSE 'changed' END AS change_type,
    if(change_type = 'changed', names, '') AS changed_columns, old_rows, new_rows
FROM sizes JOIN changes USING (phone_id)
