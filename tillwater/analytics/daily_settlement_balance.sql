WITH sales AS (FROM timed_payments WHERE is_successful AND amount > 0),
lines AS (
    SELECT bank.currency, settled_date, transaction_date, greatest(bank.amount, 0) AS credit,
        greatest(-bank.amount, 0) AS refund,
        CASE WHEN sales.amount IS NULL THEN 'unmatched'
            WHEN bank.currency IS DISTINCT FROM sales.currency THEN 'other_currency' ELSE 'own' END AS kind,
        sum(credit) OVER (
            PARTITION BY transaction_id, bank.currency ORDER BY settled_date NULLS FIRST, settlement_id
        ) AS so_far,
        if(kind = 'own', least(so_far, sales.amount) - least(so_far - credit, sales.amount), 0) AS applied
    FROM bank_settlements AS bank LEFT JOIN sales USING (transaction_id)
),
movements AS (
    SELECT currency, transaction_date AS balance_date, amount AS sale FROM sales
    UNION ALL BY NAME
    SELECT currency, greatest(settled_date, transaction_date) AS balance_date, applied FROM lines WHERE applied > 0
    UNION ALL BY NAME
    SELECT currency, settled_date AS balance_date, kind, credit - applied AS rest, refund FROM lines
)
SELECT currency, balance_date,
    CAST(coalesce(sum(sale), 0) AS DECIMAL(20, 2)) AS booked,
    CAST(coalesce(sum(applied), 0) AS DECIMAL(20, 2)) AS paid_out,
    CAST(sum(if(kind = 'own', rest, 0)) AS DECIMAL(20, 2)) AS excess_credits,
    CAST(sum(if(kind = 'other_currency', rest, 0)) AS DECIMAL(20, 2)) AS other_currency_credits,
    CAST(sum(if(kind = 'unmatched', rest, 0)) AS DECIMAL(20, 2)) AS unmatched_credits,
    CAST(coalesce(sum(refund), 0) AS DECIMAL(20, 2)) AS refunded,
    CAST(sum(booked - paid_out) OVER (PARTITION BY currency ORDER BY balance_date) AS DECIMAL(20, 2)) AS outstanding
FROM movements
WHERE balance_date IS NOT NULL
GROUP BY currency, balance_date
