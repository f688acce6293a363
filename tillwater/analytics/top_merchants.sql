WITH merchants AS (
    SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, currency, merchant_category,
        merchant_name, CAST(sum(amount) AS DECIMAL(20, 2)) AS revenue, count(*) AS transactions
    FROM timed_payments
    WHERE is_successful AND amount IS NOT NULL AND merchant_name IS NOT NULL
    GROUP BY ALL
)
SELECT month_start, currency, merchant_category,
    CAST(row_number() OVER (market ORDER BY revenue DESC, merchant_name) AS INTEGER) AS merchant_rank,
    merchant_name, revenue, transactions, revenue / nullif(sum(revenue) OVER market, 0) AS share
FROM merchants
WINDOW market AS (PARTITION BY month_start, currency, merchant_category)
QUALIFY merchant_rank <= 10
