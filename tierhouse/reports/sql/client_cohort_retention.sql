WITH placed AS (
    SELECT
        client.id AS client_id,
        date_trunc('month', min(order_date) OVER (PARTITION BY client.id))::DATE AS cohort_month,
        order_date,
        cost
    FROM current_orders
    WHERE client.id IS NOT NULL AND order_date IS NOT NULL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
    count(DISTINCT client_id) AS active_clients,
    count(*) AS orders,
    sum(cost)::DECIMAL(18, 2) AS revenue,
    count(DISTINCT client_id) / any_value(cohort_size) AS retention
FROM placed
JOIN (SELECT cohort_month, count(DISTINCT client_id) AS cohort_size FROM placed GROUP BY ALL) USING (cohort_month)
GROUP BY ALL
