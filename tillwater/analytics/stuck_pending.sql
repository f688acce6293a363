SELECT transaction_id, customer_id, merchant_name, payment_method, currency, amount, transaction_date,
    CAST(DATE '2024-12-30' - transaction_date AS INTEGER) AS age_days,
    EXISTS (
        FROM copies WHERE copies.transaction_id = payments.transaction_id AND copies.status IN ('SUCCESS', 'FAILED')
    ) AS was_settled
FROM payments
WHERE status = 'PENDING' AND age_days > 3
