SELECT date_trunc('hour', transaction_timestamp) AS hour_start, currency, count(*) AS messages,
    count(*) FILTER (is_successful) AS successful_count,
    CAST(coalesce(sum(amount) FILTER (is_successful), 0) AS DECIMAL(20, 2)) AS successful_amount,
    count(*) FILTER (is_fraud = 1) AS fraud_count, fraud_count * 10 > count(*) AS fraud_alert
FROM timely_messages
GROUP BY 1, 2
