SELECT
    deliveryman_id,
    year,
    month,
    coalesce(earlier.orders_amount, 0) AS old_orders,
    coalesce(later.orders_amount, 0) AS new_orders,
    earlier.deliveryman_order_income AS old_income,
    later.deliveryman_order_income AS new_income,
    (coalesce(new_income, 0) - coalesce(old_income, 0))::DECIMAL(18, 2) AS adjustment
FROM (FROM statements WHERE basis = 'second load') AS earlier
FULL JOIN (FROM statements WHERE basis = 'full') AS later USING (deliveryman_id, year, month)
WHERE old_orders <> new_orders OR old_income IS DISTINCT FROM new_income
