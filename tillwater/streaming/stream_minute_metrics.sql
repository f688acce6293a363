SELECT strftime(kafka_timestamp, '%Y-%m-%d %H:%M') AS minute, count(*) AS total_transactions,
    count(*) FILTER (is_valid) AS valid_transactions, count(*) FILTER (NOT is_valid) AS invalid_transactions,
    sum(sent_amount) AS total_amount, avg(sent_amount) AS avg_amount,
    count(*) FILTER (is_fraud = 1) AS fraud_transactions,
    valid_transactions / count(*) AS valid_rate, fraud_transactions / count(*) AS fraud_rate
FROM messages
GROUP BY 1
