WITH daily AS (
    SELECT merchant_name, transaction_date, count(*) AS transactions, count(*) FILTER (is_fraud = 1) AS fraud_count
    FROM timed_payments WHERE merchant_name IS NOT NULL GROUP BY ALL
)
SELECT today.*, today.fraud_count / today.transactions AS fraud_rate,
    sum(past.fraud_count) / sum(past.transactions) AS baseline_rate
FROM daily AS today
LEFT JOIN daily AS past
    ON past.merchant_name = today.merchant_name AND today.transaction_date - past.transaction_date BETWEEN 1 AND 28
WHERE today.fraud_count >= 3 AND today.fraud_count * 10 > today.transactions
GROUP BY 1, 2, 3, 4
HAVING coalesce(2 * sum(past.fraud_count) * today.transactions <= today.fraud_count * sum(past.transactions), true)
