WITH assigned AS (
    SELECT *, (SELECT min(id) FROM loads WHERE loaded_through >= partition_date) AS load_id
    FROM typed WHERE origin = 'raw'
)
SELECT load_id, rows_loaded AS audited_rows, count(*) AS stored_rows,
    count(*) FILTER (NOT is_valid) AS invalid_rows,
    count(transaction_id) - count(DISTINCT transaction_id) AS surplus_rows,
    count(*) FILTER (is_fraud = 1) AS fraud_count, fraud_count / stored_rows AS fraud_rate,
    fraud_count * 10 > stored_rows AS fraud_alert
FROM assigned LEFT JOIN loads ON id = load_id
GROUP BY load_id, rows_loaded
