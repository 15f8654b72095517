WITH tiers AS (
    SELECT
        basis,
        deliveryman_id,
        year(delivered)::SMALLINT AS year,
        month(delivered)::SMALLINT AS month,
        CASE WHEN avg(rating) < 8 THEN 'low' WHEN avg(rating) >= 10 THEN 'top' ELSE 'standard' END AS tier,
        (sum(cost) * CASE WHEN avg(rating) >= 10 THEN 0.10 ELSE 0.05 END)::DECIMAL(18, 2) AS unbounded
    FROM paid_deliveries
    WHERE basis = 'full'
    GROUP BY ALL
)
SELECT
    year,
    month,
    tier,
    count(*) AS couriers,
    count(*) FILTER (deliveryman_order_income <> unbounded) AS bounded_couriers,
    sum(orders_total_cost)::DECIMAL(18, 2) AS turnover,
    sum(company_commission)::DECIMAL(18, 2) AS company_commission,
    sum(deliveryman_order_income)::DECIMAL(18, 2) AS payouts,
    sum(deliveryman_order_income - unbounded)::DECIMAL(18, 2) AS bound_effect
FROM statements JOIN tiers USING (basis, deliveryman_id, year, month)
GROUP BY ALL
