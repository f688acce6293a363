WITH layers (table_name, row_count, newest_ingestion) AS (
    SELECT 'lake_transactions', count(*), max(ingestion_timestamp) FROM lake_transactions
    UNION ALL SELECT 'dead_letters', count(*), max(ingestion_timestamp) FROM dead_letters
    UNION ALL SELECT 'raw_transactions', count(*), max(ingestion_timestamp) FROM raw_transactions
)
SELECT table_name, row_count, row_count > 0 AS has_data, newest_ingestion,
    date_diff('microseconds', newest_ingestion, TIMESTAMP '2025-01-06 01:00:00') / 1e6 AS age_seconds,
    coalesce(age_seconds > 7200, true) AS is_stale
FROM layers
