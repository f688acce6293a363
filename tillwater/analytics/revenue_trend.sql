WITH daily AS (
    SELECT currency, transaction_date, CAST(sum(amount) AS DECIMAL(20, 2)) AS revenue
    FROM timed_payments WHERE is_successful AND amount IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT today.*, past.revenue AS past_revenue, today.transaction_date - past.transaction_date AS days_ago
    FROM daily AS today
    JOIN daily AS past ON past.currency IS NOT DISTINCT FROM today.currency
        AND past.transaction_date <= today.transaction_date
)
SELECT currency, transaction_date, revenue,
    CAST(sum(past_revenue) FILTER (days_ago < 7) AS DECIMAL(20, 2)) AS revenue_7d,
    CAST(sum(past_revenue) FILTER (days_ago < day(transaction_date)) AS DECIMAL(20, 2)) AS month_to_date,
    max((revenue - past_revenue) / nullif(past_revenue, 0)) FILTER (days_ago = 7) AS weekly_growth
FROM pairs
GROUP BY currency, transaction_date, revenue
