WITH marked AS (
    SELECT *, transaction_id IS NOT NULL
        AND row_number() OVER (PARTITION BY transaction_id ORDER BY arrival DESC) = 1 AS is_fact
    FROM copies
)
SELECT transaction_date, currency, count(*) AS summary_rows, count(*) FILTER (is_fact) AS fact_rows,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(20, 2)) AS summary_amount,
    CAST(coalesce(sum(amount) FILTER (is_fact), 0) AS DECIMAL(20, 2)) AS fact_amount,
    count(*) FILTER (NOT is_fact) AS surplus_rows,
    CAST(coalesce(sum(amount) FILTER (NOT is_fact), 0) AS DECIMAL(21, 2)) AS surplus_amount
FROM marked
GROUP BY transaction_date, currency
