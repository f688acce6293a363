WITH habits AS (
    SELECT customer_id, max({'uses': uses, 'state': state, 'device_type': device_type})
        FILTER (state IS NOT NULL AND device_type IS NOT NULL) AS usual
    FROM (
        SELECT customer_id, state, device_type, count(*) AS uses
        FROM timed_payments WHERE transaction_date < DATE '2024-12-16' GROUP BY ALL
    )
    GROUP BY customer_id HAVING sum(uses) >= 3
),
observed AS (
    FROM (
        SELECT transaction_date, json_array(payment_method, currency) AS feature_method,
            json_array(merchant_category) AS feature_category, json_array(device_type) AS feature_device,
            json_array(transaction_hour // 3) AS feature_time,
            json_array(payment_method, transaction_hour // 6) AS feature_method_by_time,
            json_array(currency, floor(ln(if(amount > 0, amount + 1, NULL)))) AS feature_size,
            json_array(state <> usual.state) AS feature_new_state,
            json_array(device_type <> usual.device_type) AS feature_new_device_type
        FROM timed_payments LEFT JOIN habits USING (customer_id)
    ) UNPIVOT (value FOR feature IN (COLUMNS('feature_.*')))
),
earlier AS (
    SELECT feature, value, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
    FROM observed WHERE transaction_date < DATE '2024-12-16'
    GROUP BY feature, value
),
later AS (
    SELECT CAST(date_trunc('week', transaction_date) AS DATE) AS week_start, feature, value, count(*) AS size,
        count(*) / sum(count(*)) OVER (PARTITION BY week_start, feature) AS share
    FROM observed WHERE transaction_date >= DATE '2024-12-16'
    GROUP BY week_start, feature, value
)
SELECT week_start, later.feature, CAST(sum(size) AS BIGINT) AS payments,
    sum(greatest(later.share - coalesce(earlier.share, 0), 0)) AS drift
FROM later LEFT JOIN earlier ON earlier.feature = later.feature AND earlier.value IS NOT DISTINCT FROM later.value
GROUP BY ALL
