SELECT
    order_id,
    count(delivery_id) AS deliveries,
    any_value(final_status) AS final_status,
    any_value(cost) AS cost,
    CASE
        WHEN count(current_orders.load_no) = 0 THEN 'no_order'
        WHEN count(delivery_id) = 0 THEN 'no_delivery'
        WHEN count(delivery_id) = 1 THEN 'matched'
        ELSE 'several_deliveries'
    END AS verdict
FROM current_orders FULL JOIN valid_deliveries USING (order_id)
GROUP BY ALL
