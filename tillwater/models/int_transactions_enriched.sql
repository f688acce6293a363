SELECT transaction_id, customer_id, customer_name, customer_email, merchant_name, merchant_category, amount,
    payment_method, status, failure_reason, city, state, country, currency, device_type, ip_address, is_fraud,
    transaction_timestamp, ingestion_timestamp, is_successful, transaction_size,
    year AS partition_year, month AS partition_month, day AS partition_day,
    merchant_id, transaction_hour, day_of_week, transaction_date, time_of_day
FROM copies
