-- Total and reachable contacts by seniority and by home ownership.
WITH contacts (attribute, segment, reachable, total) AS (
    SELECT 'seniority', if(title_level IN ('C-Level', 'VP', 'Director', 'Manager', 'Staff'), title_level, 'unknown'),
        email_address <> '' AND phone_number <> '', count(*) OVER ()
    FROM seniority_contacts
    UNION ALL
    SELECT 'home_ownership', if(home_owner_flag IN ('H', 'R'), home_owner_flag, 'unknown'),
        email_address <> '' AND phone_number <> '' AND donotcall = 'False' AND dnc = '', count(*) OVER ()
    FROM postal_consumers
)
SELECT attribute, segment, count(*) AS total_rows, count(*) FILTER (reachable) AS reachable_rows,
    ((20000 * count(*) + max(total)) // nullif(2 * max(total), 0)) / 100 AS share_pct
FROM contacts
GROUP BY attribute, segment
