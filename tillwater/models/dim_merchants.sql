SELECT merchant_id, merchant_name, merchant_category,
    count(*) AS total_transactions,
    CAST(sum(amount) AS DECIMAL(20, 2)) AS total_revenue,
    CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_transaction_amount,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    count(*) FILTER (is_successful) AS successful_count,
    floor(successful_count * 10000 / count(*) + 0.5) / 100 AS success_rate,
    floor(fraud_count * 10000 / count(*) + 0.5) / 100 AS fraud_rate
FROM copies
GROUP BY merchant_id, merchant_name, merchant_category
