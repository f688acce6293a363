WITH results (relation, column_name, test_name, failures) AS (
    SELECT 'raw_transactions', 'transaction_id', 'not_null', count(*) - count(transaction_id) FROM raw_transactions
    UNION ALL
    SELECT 'raw_transactions', 'customer_id', 'not_null', count(*) - count(customer_id) FROM raw_transactions
    UNION ALL
    SELECT 'raw_transactions', 'amount', 'not_null', count(*) - count(amount) FROM raw_transactions
    UNION ALL
    SELECT 'raw_transactions', 'transaction_id', 'unique', count(transaction_id)
    FROM (SELECT transaction_id FROM raw_transactions GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'fact_transactions', 'transaction_id', 'not_null', count(*) - count(transaction_id) FROM payments
    UNION ALL
    SELECT 'fact_transactions', 'amount', 'not_null', count(*) - count(amount) FROM payments
    UNION ALL
    SELECT 'fact_transactions', 'merchant_id', 'not_null', count(*) - count(merchant_id) FROM payments
    UNION ALL
    SELECT 'fact_transactions', 'transaction_id', 'unique', count(transaction_id)
    FROM (SELECT transaction_id FROM payments GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'fact_transactions', 'merchant_id', 'relationships', count(merchant_id)
    FROM payments ANTI JOIN copies USING (merchant_id)
)
SELECT *, failures = 0 AS passed FROM results
