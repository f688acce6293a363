WITH cells AS (
    -- The row of weight 0 keeps every column in the profile of an empty table.
    FROM (SELECT *, 1 AS weight FROM raw_transactions UNION ALL BY NAME SELECT 0 AS weight)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        transaction_id, customer_id, customer_name, customer_email, merchant_name, merchant_category,
        payment_method, status, failure_reason, timestamp, city, state, country, currency, device_type, ip_address
    ))
),
frequencies AS (SELECT column_name, cell, CAST(sum(weight) AS BIGINT) AS frequency FROM cells GROUP BY ALL)
SELECT column_name, CAST(sum(frequency) AS BIGINT) AS row_count,
    max(frequency) FILTER (cell IS NULL) AS null_count,
    coalesce(max(frequency) FILTER (cell = ''), 0) AS empty_count,
    count(cell) AS distinct_count, CAST(max(length(cell)) AS INTEGER) AS max_length,
    first(cell ORDER BY frequency DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
    coalesce(max(frequency) FILTER (cell IS NOT NULL), 0) AS top_count
FROM frequencies
GROUP BY column_name
