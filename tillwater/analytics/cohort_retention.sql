WITH weeks AS (
    SELECT customer_id, CAST(date_trunc('week', transaction_date) AS DATE) AS week,
        min(week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM timed_payments
    WHERE is_successful AND customer_id IS NOT NULL
),
cohorts AS (SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM weeks GROUP BY ALL)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM weeks JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_size
