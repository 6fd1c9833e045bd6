-- Cost and credited revenue per segment and channel; a sale goes to the last send that reached its buyer within 30 days.
WITH sends AS (
    SELECT *, nullif(trim(channel, ' '), '') AS medium, nullif(trim(segment, ' '), '') AS audience FROM campaign_sends
), sales AS (
    SELECT row_number() OVER () AS sale, *
    FROM (SELECT DISTINCT * FROM campaign_sales WHERE amount_cents NOT IN (2147483647, -2147483648))
), credited AS (
    SELECT amount_cents, send_id, audience, medium
    FROM sales LEFT JOIN sends ON sends.recipient_id = sales.recipient_id
        AND sale_date - sent_date BETWEEN 0 AND 30 AND sale_date <= '2026-06-01'
        AND sale_date <> '1970-01-01' AND sent_date <> '1970-01-01' AND outcome IS DISTINCT FROM 'bounced'
        AND lower(trim(destination, ' ')) NOT IN ('', 'noemail@signup.example', '0000000000', '2147483647')
    QUALIFY row_number() OVER (
        PARTITION BY sale ORDER BY sent_date DESC, campaign_id DESC, medium DESC NULLS LAST, audience DESC NULLS LAST
    ) = 1
), entries AS (
    SELECT audience, medium, 1 AS sent, if(cost_cents BETWEEN 0 AND 2147483646, cost_cents, 0) AS cost, 0 AS amount
    FROM sends
    UNION ALL
    SELECT if(send_id IS NULL, 'unattributed', audience), if(send_id IS NULL, 'unattributed', medium), 0, 0, amount_cents
    FROM credited
)
SELECT coalesce(audience, 'unknown') AS segment, coalesce(medium, 'unknown') AS channel,
    sum(sent)::BIGINT AS sends, sum(cost)::BIGINT AS cost_cents,
    count(*) FILTER (amount > 0) AS sales, sum(amount)::BIGINT AS revenue_cents,
    ((20000 * sales + sends) // nullif(2 * sends, 0)) / 100 AS conversion_pct,
    sign(revenue_cents - cost_cents)
        * ((20000 * abs(revenue_cents - cost_cents) + cost_cents) // nullif(2 * cost_cents, 0)) / 100 AS roi_pct
FROM entries
GROUP BY 1, 2
