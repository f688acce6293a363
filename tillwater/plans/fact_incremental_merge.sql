WITH runs (run_date) AS (VALUES (DATE '2024-12-28'), (DATE '2024-12-29'), (DATE '2024-12-30'))
SELECT transaction_id, customer_id, merchant_id, amount, is_fraud, is_successful, payment_method,
    transaction_size, time_of_day, city, state, country, transaction_timestamp, transaction_date,
    transaction_hour, day_of_week, ingestion_timestamp
FROM copies
JOIN runs ON ingestion_timestamp < run_date
WHERE transaction_id IS NOT NULL AND (run_date = DATE '2024-12-28' OR transaction_date >= run_date - 3)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY run_date DESC, arrival DESC) = 1
