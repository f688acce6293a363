SELECT currency, CAST(grouping(merchant_category, payment_method, device_type, state) AS INTEGER) AS level_id,
    merchant_category, payment_method, device_type, state, count(*) AS transactions,
    count(*) FILTER (is_successful) AS successful_count, count(*) FILTER (is_fraud = 1) AS fraud_count,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(20, 2)) AS total_amount,
    CAST(coalesce(sum(amount) FILTER (is_successful), 0) AS DECIMAL(20, 2)) AS successful_amount
FROM payments
GROUP BY currency, CUBE (merchant_category, payment_method, device_type, state)
