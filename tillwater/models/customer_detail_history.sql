WITH marked AS (
    SELECT *, row_number() OVER in_order = 1
        OR customer_name IS DISTINCT FROM lag(customer_name) OVER in_order
        OR customer_email IS DISTINCT FROM lag(customer_email) OVER in_order AS starts
    FROM timed_payments
    WHERE customer_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY transaction_timestamp, transaction_id)
),
numbered AS (
    SELECT *, CAST(count(*) FILTER (starts) OVER (
        PARTITION BY customer_id ORDER BY transaction_timestamp, transaction_id
    ) AS INTEGER) AS version_no
    FROM marked
)
SELECT customer_id, version_no, customer_name, customer_email, min(transaction_timestamp) AS valid_from,
    lead(min(transaction_timestamp)) OVER (PARTITION BY customer_id ORDER BY version_no) AS valid_to,
    valid_to IS NULL AS is_current, count(*) AS transactions
FROM numbered
GROUP BY customer_id, version_no, customer_name, customer_email
