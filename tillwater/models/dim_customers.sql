SELECT customer_id, customer_name, customer_email,
    count(*) AS total_transactions,
    CAST(sum(amount) AS DECIMAL(20, 2)) AS total_spent,
    CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_transaction_amount,
    max(amount) AS max_transaction_amount,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    count(*) FILTER (is_successful) AS successful_count,
    min(transaction_timestamp) AS first_transaction_date,
    max(transaction_timestamp) AS last_transaction_date,
    fraud_count > 0 AS has_fraud_history,
    floor(successful_count * 10000 / count(*) + 0.5) / 100 AS success_rate
FROM copies
GROUP BY customer_id, customer_name, customer_email
