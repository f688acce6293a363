WITH earlier AS (
    SELECT * FROM copies WHERE transaction_id IS NOT NULL AND ingestion_timestamp < DATE '2024-12-23'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrival DESC) = 1
),
changed AS (
    SELECT transaction_id, customer_id, merchant_id, amount, is_fraud, is_successful, payment_method,
        transaction_size, city, state, country, transaction_timestamp, transaction_date
    FROM payments
    EXCEPT
    SELECT transaction_id, customer_id, merchant_id, amount, is_fraud, is_successful, payment_method,
        transaction_size, city, state, country, transaction_timestamp, transaction_date
    FROM earlier
)
SELECT transaction_id, if(earlier.origin IS NULL, 'insert', 'update') AS change_type,
    earlier.is_successful AS old_is_successful, changed.is_successful AS new_is_successful,
    earlier.amount AS old_amount, changed.amount AS new_amount,
    earlier.is_fraud AS old_is_fraud, changed.is_fraud AS new_is_fraud,
    earlier.transaction_date AS old_transaction_date, changed.transaction_date AS new_transaction_date
FROM changed LEFT JOIN earlier USING (transaction_id)
