WITH quartiles AS (
    SELECT merchant_name, currency, list(amount ORDER BY amount)[(count(*) + 3) // 4] AS lower_quartile,
        list(amount ORDER BY amount)[(3 * count(*) + 3) // 4] AS upper_quartile, count(*) AS group_size
    FROM payments WHERE amount IS NOT NULL GROUP BY merchant_name, currency
)
SELECT transaction_id, merchant_name, currency, amount, lower_quartile, upper_quartile, group_size
FROM payments JOIN quartiles USING (merchant_name, currency)
WHERE group_size >= 20 AND amount > upper_quartile + 3 * (upper_quartile - lower_quartile)
