WITH totals (relation, row_count, transactions, total_amount) AS (
    SELECT 'stg_transactions', count(*), count(*), sum(amount) FROM copies
    UNION ALL
    SELECT 'stg_merchants', count(DISTINCT (merchant_name, merchant_category)), NULL, NULL
    FROM raw_transactions WHERE merchant_name IS NOT NULL
    UNION ALL
    SELECT 'int_transactions_enriched', count(*), count(*), sum(amount) FROM copies
    UNION ALL
    SELECT 'fact_transactions', count(*), count(*), sum(amount) FROM payments
    UNION ALL
    SELECT 'dim_customers', count(DISTINCT (customer_id, customer_name, customer_email)), count(*), sum(amount)
    FROM copies
    UNION ALL
    SELECT 'dim_merchants', count(DISTINCT (merchant_name, merchant_category)), count(*), sum(amount) FROM copies
    UNION ALL
    SELECT 'daily_revenue_summary', count(DISTINCT [transaction_date]), count(*), sum(amount) FROM copies
)
SELECT * REPLACE (CAST(total_amount AS DECIMAL(20, 2)) AS total_amount) FROM totals
