-- Activity, churn and value of each first-purchase cohort in every month since.
WITH sales AS (
    SELECT DISTINCT *, date_trunc('month', sale_date)::DATE AS month FROM campaign_sales
    WHERE recipient_id IS NOT NULL AND sale_date BETWEEN '1970-01-02' AND '2026-06-01'
        AND amount_cents NOT IN (2147483647, -2147483648)
), buyers AS (
    SELECT recipient_id, min(month) AS cohort_month FROM sales WHERE amount_cents > 0 GROUP BY recipient_id
), months AS (
    SELECT *, unnest(range(datediff('month', cohort_month, DATE '2026-06-01') + 1))::INT AS month_no FROM buyers
), seen AS (
    SELECT *, month_no - datediff('month', cohort_month, month) AS months_ago FROM months JOIN sales USING (recipient_id)
)
SELECT cohort_month, month_no, count(DISTINCT recipient_id) AS cohort_buyers,
    count(DISTINCT recipient_id) FILTER (amount_cents > 0 AND months_ago = 0) AS active_buyers,
    cohort_buyers
        - count(DISTINCT recipient_id) FILTER (amount_cents > 0 AND months_ago BETWEEN 0 AND 2) AS churned_buyers,
    coalesce(sum(amount_cents) FILTER (months_ago = 0), 0)::BIGINT AS revenue_cents,
    sum(amount_cents) FILTER (months_ago BETWEEN 0 AND month_no) / cohort_buyers AS lifetime_value_cents
FROM seen
GROUP BY cohort_month, month_no
