WITH unsettled AS (FROM payments ANTI JOIN bank_settlements USING (transaction_id) WHERE is_successful),
strays AS (FROM bank_settlements ANTI JOIN payments USING (transaction_id) WHERE amount > 0),
pairs AS (
    SELECT settlement_id, unsettled.transaction_id AS candidate, count(*) OVER (PARTITION BY candidate) AS claims
    FROM strays JOIN unsettled USING (amount, currency)
    WHERE settled_date - transaction_date BETWEEN 1 AND 3
)
SELECT settlement_id, settled_date, amount, currency, count(candidate) AS candidates,
    CASE WHEN candidates = 0 THEN 'unmatched' WHEN sum(claims) = 1 THEN 'matched' ELSE 'ambiguous' END AS outcome,
    if(outcome = 'matched', min(candidate), NULL) AS matched_id
FROM strays LEFT JOIN pairs USING (settlement_id)
GROUP BY settlement_id, settled_date, amount, currency
