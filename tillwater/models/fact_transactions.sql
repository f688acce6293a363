SELECT transaction_id, customer_id, merchant_id, amount, is_fraud, is_successful, payment_method,
    transaction_size, time_of_day, city, state, country, transaction_timestamp, transaction_date,
    transaction_hour, day_of_week, ingestion_timestamp
FROM payments
