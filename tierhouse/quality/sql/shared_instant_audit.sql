WITH inflated AS (
    SELECT
        deliveryman_id,
        year(delivered)::SMALLINT AS year,
        month(delivered)::SMALLINT AS month,
        count(*) AS inflated_orders,
        CASE
            WHEN sum(cost) IS NULL THEN NULL
            WHEN avg(rating) < 8 THEN greatest(sum(cost) * 0.05, 400)
            WHEN avg(rating) >= 10 THEN least(sum(cost) * 0.10, 1000)
            ELSE sum(cost) * 0.05
        END::DECIMAL(18, 2) AS inflated_income
    FROM valid_deliveries
    JOIN current_orders USING (order_id)
    JOIN (SELECT created FROM valid_deliveries) AS time_rows USING (created)
    GROUP BY ALL
)
SELECT deliveryman_id, year, month, orders_amount, inflated_orders, deliveryman_order_income AS income, inflated_income
FROM statements JOIN inflated USING (deliveryman_id, year, month)
WHERE basis = 'full' AND inflated_orders > orders_amount
