WITH compared AS (
    SELECT transaction_id, is_successful, payments.amount AS booked_amount,
        CAST(sum(bank.amount) AS DECIMAL(20, 2)) AS bank_amount, count(settlement_id) AS bank_lines,
        bool_or(bank.currency IS DISTINCT FROM payments.currency) AS other_currency
    FROM payments FULL JOIN (FROM bank_settlements WHERE transaction_id IS NOT NULL) AS bank USING (transaction_id)
    GROUP BY ALL
)
SELECT transaction_id,
    CASE WHEN is_successful IS NULL THEN 'unknown_payment' WHEN bank_lines = 0 THEN 'unsettled'
        WHEN NOT is_successful THEN 'status_mismatch' WHEN other_currency THEN 'currency_mismatch'
        WHEN bank_amount = booked_amount THEN 'matched' ELSE 'amount_mismatch' END AS outcome,
    booked_amount, bank_amount, CAST(bank_amount - booked_amount AS DECIMAL(21, 2)) AS difference, bank_lines
FROM compared
WHERE is_successful OR bank_lines > 0
