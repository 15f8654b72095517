SELECT deliveryman_id, year, month, orders_amount, orders_total_cost, deliveryman_order_income
FROM statements
WHERE basis = 'streamed'
