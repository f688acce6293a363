WITH credited AS (
    SELECT payment_method, CAST(min(settled_date) - transaction_date AS INTEGER) AS days_to_settle
    FROM timed_payments JOIN bank_settlements AS bank USING (transaction_id)
    WHERE is_successful AND bank.amount > 0 AND settled_date IS NOT NULL
    GROUP BY transaction_id, payment_method, transaction_date
)
SELECT payment_method, days_to_settle, count(*) AS payments,
    sum(count(*)) OVER (PARTITION BY payment_method ORDER BY days_to_settle)
        / sum(count(*)) OVER (PARTITION BY payment_method) AS cumulative_share
FROM credited
GROUP BY payment_method, days_to_settle
