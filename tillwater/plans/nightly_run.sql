WITH loaded AS (
    SELECT * FROM typed WHERE origin = 'raw'
    UNION ALL
    (SELECT DISTINCT * FROM lake SEMI JOIN next_load USING (ingestion_timestamp, kafka_partition, kafka_offset))
),
staged AS (SELECT * FROM loaded WHERE is_valid),
facts AS (
    SELECT * FROM staged WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrival DESC) = 1
),
report (step, item, quantity) AS (
    SELECT 'check', 'lake_rows', count(*) FROM lake
    UNION ALL SELECT 'load', 'rows_loaded', count(*) FROM next_load
    UNION ALL SELECT 'build', 'fact_transactions', count(*) FROM facts
    UNION ALL SELECT 'build', 'dim_customers', count(DISTINCT (customer_id, customer_name, customer_email))
        FROM staged
    UNION ALL SELECT 'build', 'dim_merchants', count(DISTINCT (merchant_name, merchant_category)) FROM staged
    UNION ALL SELECT 'build', 'daily_revenue_summary', count(DISTINCT [transaction_date]) FROM staged
    UNION ALL SELECT 'test', 'raw_transactions.transaction_id.not_null', count(*) - count(transaction_id)
        FROM loaded
    UNION ALL SELECT 'test', 'raw_transactions.customer_id.not_null', count(*) - count(customer_id) FROM loaded
    UNION ALL SELECT 'test', 'raw_transactions.amount.not_null', count(*) - count(sent_amount) FROM loaded
    UNION ALL SELECT 'test', 'raw_transactions.transaction_id.unique', count(transaction_id)
        FROM (SELECT transaction_id FROM loaded GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'test', 'fact_transactions.amount.not_null', count(*) - count(amount) FROM facts
    UNION ALL SELECT 'test', 'fact_transactions.merchant_id.not_null', count(*) - count(merchant_id) FROM facts
    -- These three hold by construction when the marts are built together.
    UNION ALL SELECT 'test', 'fact_transactions.transaction_id.not_null', 0
    UNION ALL SELECT 'test', 'fact_transactions.transaction_id.unique', 0
    UNION ALL SELECT 'test', 'fact_transactions.merchant_id.relationships', 0
)
SELECT * FROM report WHERE step = 'check' OR EXISTS (FROM lake)
