WITH split AS (
    SELECT line_no, [
        nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS cells
    FROM card_history
),
mapped AS (
    SELECT line_no, 'TXN_' || line_no || '_1735689600' AS transaction_id,
        coalesce(cells[2], 'UNKNOWN') AS customer_id,
        trim(concat(cells[6], ' ', cells[7]), ' ') AS customer_name,
        lower(coalesce(cells[6], 'user') || '.' || coalesce(cells[7], 'example')) || '@email.com' AS customer_email,
        coalesce(cells[3], 'Unknown Merchant') AS merchant_name,
        coalesce(cells[4], 'misc_net') AS merchant_category,
        try_cast(coalesce(cells[5], '0') AS DOUBLE) AS amount,
        'Card' AS payment_method, 'SUCCESS' AS status, CAST(NULL AS VARCHAR) AS failure_reason,
        cells[1] AS timestamp, coalesce(cells[8], 'Unknown') AS city, coalesce(cells[9], 'Unknown') AS state,
        'USA' AS country, 'USD' AS currency, 'Mobile' AS device_type, '192.168.1.1' AS ip_address,
        try_cast(coalesce(cells[10], '0') AS INTEGER) AS is_fraud,
        CASE WHEN regexp_full_match(cells[1], '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN try_cast(cells[1] AS TIMESTAMP) END AS paid_at
    FROM split
    WHERE len(cells) = 10
)
SELECT * EXCLUDE (csv_line, paid_at), coalesce(timestamp IS NOT NULL AND amount > 0, false) AS is_valid,
    CAST(year(paid_at) AS INTEGER) AS year, CAST(month(paid_at) AS INTEGER) AS month,
    CAST(day(paid_at) AS INTEGER) AS day
FROM card_history LEFT JOIN mapped USING (line_no)
