SELECT merchant_name, bank.currency, count(DISTINCT transaction_id) AS payments,
    count(DISTINCT transaction_id) FILTER (bank.amount < 0) AS refunded_payments,
    refunded_payments / count(DISTINCT transaction_id) AS refund_rate,
    CAST(sum(greatest(bank.amount, 0)) AS DECIMAL(20, 2)) AS credited,
    CAST(sum(greatest(-bank.amount, 0)) AS DECIMAL(20, 2)) AS refunded
FROM payments JOIN bank_settlements AS bank USING (transaction_id)
WHERE merchant_name IS NOT NULL AND bank.amount IS NOT NULL
GROUP BY merchant_name, bank.currency
