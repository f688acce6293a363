WITH days AS (
    SELECT DISTINCT CAST(ingestion_timestamp AS DATE) + back AS day FROM copies, (VALUES (0), (-1)) AS steps (back)
),
entries AS (
    SELECT day, transaction_id, transaction_date, currency, amount
    FROM (
        SELECT days.day, copies.* EXCLUDE (day)
        FROM days JOIN copies ON CAST(ingestion_timestamp AS DATE) <= days.day AND transaction_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY days.day, transaction_id ORDER BY arrival DESC) = 1
    )
    WHERE is_successful AND amount IS NOT NULL
),
carried AS (SELECT * REPLACE (day + 1 AS day) FROM entries),
lines AS (
    SELECT true AS is_booking, * FROM (FROM entries EXCEPT FROM carried)
    UNION ALL
    SELECT false, * FROM (FROM carried EXCEPT FROM entries)
)
SELECT day AS posting_date, transaction_date, currency,
    count(*) FILTER (is_booking) AS bookings, count(*) FILTER (NOT is_booking) AS reversals,
    CAST(sum(if(is_booking, amount, 0)) AS DECIMAL(20, 2)) AS booked_amount,
    CAST(sum(if(is_booking, 0, amount)) AS DECIMAL(20, 2)) AS reversed_amount,
    CAST(booked_amount - reversed_amount AS DECIMAL(21, 2)) AS net_amount
FROM lines
WHERE day IN (SELECT CAST(ingestion_timestamp AS DATE) FROM copies)
GROUP BY day, transaction_date, currency
