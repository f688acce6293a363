WITH reasons AS (
    SELECT payment_method,
        coalesce(nullif(lower(trim(split_part(failure_reason, chr(10), 1), ' ')), ''), 'unknown') AS reason,
        count(*) AS failures
    FROM payments WHERE status = 'FAILED' GROUP BY ALL
)
SELECT payment_method, CAST(row_number() OVER (method ORDER BY failures DESC, reason) AS INTEGER) AS reason_rank,
    reason, failures, failures / sum(failures) OVER method AS share
FROM reasons
WINDOW method AS (PARTITION BY payment_method)
QUALIFY reason_rank <= 5
