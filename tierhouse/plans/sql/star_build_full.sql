-- Every column but the two surrogate ids.
SELECT
    delivery_id,
    client.id AS client_id,
    restaurant.id AS restaurant_id,
    deliveryman_id,
    order_id,
    created AS valid_from,
    NULL::TIMESTAMP AS valid_to,
    created AS time_mark
FROM valid_deliveries JOIN current_orders USING (order_id)
